"""Token counts under a unigram model, with a trie that shares the work of common prefixes.

The best segmentation of a word is found by dynamic programming over its prefixes. Distinct
words go into a trie whose nodes keep the forward score of their prefix, so a prefix is scored
once for all words that begin with it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_START = "▁"
MAX_NODES = 400_000


def unigram_scores(model_file: str) -> dict[str, float]:
    """Log probability of each piece of a SentencePiece vocabulary.

    The file ranks its pieces by the order in which they were merged; by Zipf's law the
    probability of rank r is taken as proportional to 1 / (r + 2.7). Control and byte pieces
    are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    plain = [
        (-model.get_score(i), i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    ranked = [model.id_to_piece(i) for _, i in sorted(plain)]
    total = sum(1 / (r + 2.7) for r in range(len(ranked)))
    return {piece: -math.log((r + 2.7) * total) for r, piece in enumerate(ranked)}


class UnigramTrie:
    """Token counts of words, with one forward score for each distinct prefix.

    Every word is read with a word-start mark before it.
    A character that is no piece costs as many tokens as it has UTF-8 bytes, each as unlikely
    as the rarest piece. Of equally likely segmentations the one with fewer tokens counts.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.rarest = min(scores.values(), default=-1.0)
        self.clear()

    def clear(self) -> None:
        #: Child by its parent's number and the letter between them, in one number.
        self.children: dict[int, int] = {}
        #: Forward score and number of tokens of each node's prefix.
        self.forward, self.tokens = [0.0], [0]
        self.terminals: dict[str, int] = {}

    def count_all(self, words: list[str]) -> int:
        """Number of tokens of all ``words``; words counted before are looked up."""
        known = self.terminals
        for word in set(words).difference(known):
            known[word] = self._insert(word)
        total = sum([known[word] for word in words])
        if len(self.forward) > MAX_NODES:
            self.clear()
        return total

    def _insert(self, word: str) -> int:
        word = WORD_START + word
        path, children, forward, tokens = [0], self.children, self.forward, self.tokens
        score_of, longest = self.scores.get, self.longest
        for end, letter in enumerate(word, 1):
            place = path[-1] << 21 | ord(letter)
            node = children.get(place)
            if node is None:
                best, fewest = float("-inf"), 0
                for start in range(max(0, end - longest), end):
                    score = score_of(word[start:end])
                    if score is not None:
                        before = path[start]
                        score += forward[before]
                        if score > best or score == best and tokens[before] + 1 < fewest:
                            best, fewest = score, tokens[before] + 1
                if letter not in self.scores:
                    size = len(letter.encode("utf-8", "surrogatepass"))
                    score = forward[path[-1]] + size * self.rarest
                    if score > best:
                        best, fewest = score, tokens[path[-1]] + size
                node = children[place] = len(forward)
                forward.append(best)
                tokens.append(fewest)
            path.append(node)
        return tokens[path[-1]]


def count_tokens(
    docs: DataFrame, scores: dict[str, float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``doc_id, words, tokens`` over the whole text.

    Words are divided by white space and begin with a word-start mark. A null or blank text
    has no words. Repeated rows are counted again; other columns are ignored. Each task keeps
    a trie of bounded size, so nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = UnigramTrie(shared.value)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("text"):
                found = text.as_py().split()
                words.append(len(found))
                tokens.append(trie.count_all(found))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "words", "tokens"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(count, "doc_id long, words long, tokens long")
