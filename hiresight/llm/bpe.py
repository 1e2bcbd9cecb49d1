"""BPE encoding and decoding with a lexicon of frequent words.

Frequent words and their ids are compiled into a minimal acyclic transducer: an automaton
that shares prefixes and suffixes, where the outputs along a path add up to the word's entry.
Executors map its file into memory. Words it lacks are merged exactly, pair by pair.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import mmap
import os
import tempfile
import unicodedata
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTPUTS = {
    "ids": "array<int>",
    "decoded": "string",
    "n_tokens": "long",
    "ids_sha256": "string",
    "decoded_sha256": "string",
}
ARROW = {
    "ids": pa.list_(pa.int32()),
    "decoded": pa.string(),
    "n_tokens": pa.int64(),
    "ids_sha256": pa.string(),
    "decoded_sha256": pa.string(),
}
MAX_REMEMBERED = 400_000
LONG_WORD = 500
#: Ids and ranks take less than this many bits.
SHIFT = 24
MASK = (1 << SHIFT) - 1
NEVER = 1 << 60
#: White space as the tokenizer's patterns have it, for a character class.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Letters and digits of Unicode 17, which the tokenizer takes for symbols, for a character class.
NEWER = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    r"\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    r"\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    r"\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    r"\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    r"\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168"
    r"\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    r"\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    r"\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    r"\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
#: Small letters of capitals that Unicode 16 and 17 added, which Python may not know yet.
NEW_CAPITALS = {
    0x1C89: 0x1C8A,
    0xA7CB: 0x0264,
    0xA7CC: 0xA7CD,
    0xA7CE: 0xA7CF,
    0xA7D2: 0xA7D3,
    0xA7D4: 0xA7D5,
    0xA7DA: 0xA7DB,
    0xA7DC: 0x019B,
    **{c: c + 0x20 for c in range(0x10D50, 0x10D66)},
    **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)},
}
SPACES = regex.compile(f"[{WHITE}]+")
#: Controls at which Python's split() cuts as well, but the tokenizer does not.
CONTROLS = ("\x1c", "\x1d", "\x1e", "\x1f")


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if visible, else one from 256 upwards."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class WordBpe:
    """The tokenizer of a ``tokenizers`` JSON file: BPE with word ends over lower-cased words.

    Handles files whose text is put in composed form and lower case and cut by one pattern.
    """

    def __init__(self, definition: str):
        file = json.loads(definition)
        model, steps = file["model"], file["pre_tokenizer"]["pretokenizers"]
        self.ids = model["vocab"] | {t["content"]: t["id"] for t in file["added_tokens"]}
        self.tokens = {str(i): token for token, i in self.ids.items()}
        #: By the ids of two neighbours, one number with the pair's rank and then its id.
        self.joined: dict[int, int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.joined[self.ids[left] << SHIFT | self.ids[right]] = rank << SHIFT | self.ids[left + right]
        self.special = {t["content"] for t in file["added_tokens"]}
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        pattern = steps[0]["pattern"]["Regex"].replace(r"\s", WHITE)
        self.ascii_pattern = regex.compile(pattern)
        for kind in (r"\p{L}", r"\p{N}"):
            pattern = pattern.replace(kind, f"[{kind}--[{NEWER}]]")
        self.pattern = regex.compile(pattern, regex.V1)
        letters = _byte_letters()
        self.inner = [self.ids[letter] for letter in letters]
        self.final = [self.ids[letter + model["end_of_word_suffix"]] for letter in letters]

    def words(self, chunk: str) -> Iterator[str]:
        """The words of a piece of text without white space; special tokens stay whole."""
        for part in self.cut_special.split(chunk) if "<|" in chunk else (chunk,):
            if part in self.special:
                yield part
            else:
                pattern = self.ascii_pattern
                if not part.isascii():
                    pattern = self.pattern
                    # Small sigma is chosen letter by letter, whatever its place in the word.
                    part = unicodedata.normalize("NFC", part).replace("Σ", "σ").translate(NEW_CAPITALS)
                part = part.lower()
                if part.isalpha():
                    yield part
                else:
                    yield from pattern.findall(part)

    def merge(self, word: str) -> list[int]:
        """Ids of one word: always join the pair that was learned first, leftmost first."""
        if word in self.special:
            return [self.ids[word]]
        data, inner, joined = word.encode(), self.inner, self.joined.get
        parts = [inner[byte] for byte in data]
        parts[-1] = self.final[data[-1]]
        if len(parts) > LONG_WORD:
            return self._merge_long(parts)
        found = [joined(a << SHIFT | b, NEVER) for a, b in zip(parts, parts[1:])]
        while found and (first := min(found)) < NEVER:
            at = found.index(first)
            parts[at] = whole = first & MASK
            del parts[at + 1], found[at]
            if at:
                found[at - 1] = joined(parts[at - 1] << SHIFT | whole, NEVER)
            if at < len(found):
                found[at] = joined(whole << SHIFT | parts[at + 1], NEVER)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges from a heap, as scanning a long word for each would take too long."""
        joined, end = self.joined, len(parts)
        after, before = [*range(1, end + 1)], [*range(-1, end - 1)]
        waiting: list[tuple[int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < end and (found := joined.get(parts[left] << SHIFT | parts[right])):
                heapq.heappush(waiting, (found, left))

        for at in range(end - 1):
            offer(at, at + 1)
        while waiting:
            found, at = heapq.heappop(waiting)
            other = after[at]
            # A part that was joined to the one before it is -1 and pairs with nothing.
            if parts[at] < 0 or other == end or joined.get(parts[at] << SHIFT | parts[other]) != found:
                continue
            parts[at], parts[other] = found & MASK, -1
            after[at] = after[other]
            if after[at] < end:
                before[after[at]] = at
            offer(before[at], at)
            offer(at, after[at])
        return [part for part in parts if part >= 0]

    def decode(self, ids: Iterable[str]) -> str:
        """The tokens of ``ids``, given as decimals, with a space between; word ends and special
        tokens are included."""
        tokens = self.tokens
        return " ".join([tokens[i] for i in ids])


class Lexicon:
    """A minimal acyclic transducer from words to ids, read from a memory-mapped file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        sizes = memoryview(self.map)[:48].cast("q")
        at, parts = 48, []
        for size in sizes:
            parts.append(memoryview(self.map)[at : at + 4 * size].cast("i"))
            at += 4 * size
        self.first, self.accepts, self.target, self.output, self.start, self.ids = parts
        self.labels = at

    @staticmethod
    def write(path: str, entries: dict[str, list[int]]) -> None:
        """Compile ``entries``. Words are added in order; a finished state is replaced by an
        equal one that exists, so every suffix is stored once."""
        words = sorted((word.encode(), ids) for word, ids in entries.items())
        # A state is [accepts, [(byte, target), ...]]; the open ones lie on the last word's path.
        states: list[tuple] = []
        known: dict[tuple, int] = {}
        opened: list[list] = [[False, []]]
        last = b""

        def close(depth: int) -> None:
            while len(opened) > depth + 1:
                accepts, edges = opened.pop()
                state = (accepts, tuple(edges))
                if state not in known:
                    known[state] = len(states)
                    states.append(state)
                opened[-1][1][-1] = (opened[-1][1][-1][0], known[state])

        for word, _ in words:
            shared = len(os.path.commonprefix([word, last]))
            close(shared)
            for byte in word[shared:]:
                opened[-1][1].append((byte, -1))
                opened.append([False, []])
            opened[-1][0] = True
            last = word
        close(0)
        states.append((opened[0][0], tuple(opened[0][1])))

        accepted: list[int] = []
        first, final, target, output, labels = array("i", [0]), array("i"), array("i"), array("i"), bytearray()
        for accepts, edges in states:  # targets come before the states that lead to them
            total = int(accepts)
            for byte, to in edges:
                labels.append(byte)
                target.append(to)
                output.append(total)
                total += accepted[to]
            accepted.append(total)
            first.append(len(labels))
            final.append(accepts)
        start, ids = array("i", [0]), array("i")
        for _, of_word in words:
            ids.extend(of_word)
            start.append(len(ids))
        parts = [first, final, target, output, start, ids]
        with open(path, "wb") as file:
            file.write(array("q", map(len, parts)).tobytes())
            for part in parts:
                file.write(part.tobytes())
            file.write(labels)

    def get(self, word: str) -> list[int] | None:
        """Ids of ``word``, or None if the lexicon lacks it."""
        first, labels, find = self.first, self.labels, self.map.find
        state, entry, data = len(self.accepts) - 1, 0, word.encode()
        for at in range(len(data)):
            edge = find(data[at : at + 1], labels + first[state], labels + first[state + 1]) - labels
            if edge < 0:
                return None
            entry += self.output[edge]
            state = self.target[edge]
        return self.ids[self.start[entry] : self.start[entry + 1]].tolist() if self.accepts[state] else None


def frequent_words(docs: DataFrame, most: int, text_col: str = "text") -> list[str]:
    """Up to ``most`` pieces between white space, most frequent first, counted in all texts.

    A piece that makes up the share 1 / ``most`` of a corpus does so in one of its partitions
    at least, so partitions pass on only pieces above that share.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        total = 0
        for batch in batches:
            for text in batch.column("text"):
                words = text.as_py().split()
                total += len(words)
                found.update(words)
        kept = [(w, n) for w, n in found.items() if n * most >= total]
        if kept:
            yield pa.record_batch([pa.array(c) for c in zip(*kept)], ["word", "n"])

    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))
    counts = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [row.word for row in counts.orderBy(F.desc("n"), "word").limit(most).collect()]


class Remembered(dict):
    """Results of ``work`` by argument, emptied when it has grown large."""

    def __init__(self, work):
        super().__init__()
        self.work = work

    def __missing__(self, key):
        if len(self) > MAX_REMEMBERED:
            self.clear()
        self[key] = value = self.work(key)
        return value


class Encoder:
    """Encodes whole texts, with every piece between white space worked out once."""

    def __init__(self, bpe: WordBpe, lexicon: Lexicon):
        self.bpe, self.lexicon = bpe, lexicon
        self.ids = Remembered(self._chunk)
        self.words = Remembered(self._word)

    def _word(self, word: str) -> str:
        known = self.lexicon.get(word)
        return " ".join(map(str, self.bpe.merge(word) if known is None else known))

    def _chunk(self, chunk: str) -> str:
        return " ".join([self.words[word] for word in self.bpe.words(chunk)])

    def encode(self, text: str) -> list[str]:
        """Ids of the text, as decimals in one string for each piece between white space."""
        if any(control in text for control in CONTROLS):
            return [self.ids[chunk] for chunk in SPACES.split(text) if chunk]
        return [self.ids[chunk] for chunk in text.split()]


_encoders: dict[str, Encoder] = {}
_written: list[tempfile.TemporaryDirectory] = []


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    outputs: tuple[str, ...] = ("ids",),
    lexicon_size: int = 50_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: ``doc_id`` and the chosen ``outputs`` for the whole text.

    ``ids`` are the token ids and ``decoded`` the text they decode to. The digests are SHA-256
    of the ids as decimals with a space between, and of the decoded text. Special tokens that
    a text spells out are encoded as such. A null text counts as empty and has no tokens.
    Repeated rows are encoded again; other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    bpe = WordBpe(definition)
    words = {word for chunk in frequent_words(docs, lexicon_size, text_col) for word in bpe.words(chunk)}
    folder = tempfile.TemporaryDirectory(prefix="lexicon-")
    _written.append(folder)  # executors may fetch the file until the process ends
    name = os.path.basename(folder.name)
    path = os.path.join(os.path.realpath(folder.name), name)
    Lexicon.write(path, {word: bpe.merge(word) for word in words})
    context.addFile(path)
    shared = context.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _encoders:  # a worker process goes on with what it has learned
            _encoders.clear()
            _encoders[name] = Encoder(WordBpe(shared.value), Lexicon(SparkFiles.get(name)))
        encoder = _encoders[name]
        for batch in batches:
            rows = [_outputs(encoder, text.as_py(), outputs) for text in batch.column("text")]
            columns = [pa.array(column, ARROW[o]) for o, column in zip(outputs, zip(*rows))]
            if rows:
                yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", *outputs])

    schema = ", ".join(["doc_id long", *[f"{o} {OUTPUTS[o]}" for o in outputs]])
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(encode, schema)


def _outputs(encoder: Encoder, text: str, outputs: tuple[str, ...]) -> list:
    pieces = encoder.encode(text)
    made = {"joined": " ".join(pieces)}
    if "decoded" in outputs or "decoded_sha256" in outputs:
        made["decoded"] = encoder.bpe.decode(made["joined"].split())
    if "ids" in outputs:
        made["ids"] = [int(i) for i in made["joined"].split()]
    made["n_tokens"] = made["joined"].count(" ") + 1 if pieces else 0
    made["ids_sha256"] = hashlib.sha256(made["joined"].encode()).hexdigest()
    if "decoded_sha256" in outputs:
        made["decoded_sha256"] = hashlib.sha256(made["decoded"].encode()).hexdigest()
    return [made[o] for o in outputs]
