"""Operators on documents against brute force over the same rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from hiresight.llm import bpe, exact_dedup, licenses, mixing, near_duplicates, quality, sharding, token_counts

WHITE = r"[\x20\x09-\x0D]+"


def last(value):
    """Sort key that puts None last."""
    return (value is None, value or 0)


def test_exact_copies(made_up, nothing):
    rows, docs = made_up
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(WHITE, " ", text or "")].append(doc_id)
    expected = Counter((i, min(ids, key=last), len(ids)) for ids in groups.values() for i in ids)
    found = exact_dedup.find_copies(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.find_copies(nothing).count() == exact_dedup.drop_copies(nothing).count() == 0


def shingles(text: str | None) -> frozenset:
    words = [w for w in re.split(WHITE, text or "") if w]
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_similar_documents(made_up, nothing):
    rows, docs = made_up
    sets = [shingles(text) for _, text, *_ in rows]
    group, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) / len(a | b) >= 0.8:
                links[i] += 1
                links[j] += 1
                group = [group[i] if g == group[j] else g for g in group]
    smallest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g), key=last) for g in group}
    expected = Counter((row[0], smallest[group[i]], links[i]) for i, row in enumerate(rows))
    found = near_duplicates.link_similar(docs).collect()
    assert Counter((r.doc_id, r.class_id, r.links) for r in found) == expected
    assert near_duplicates.link_similar(nothing).count() == 0


def test_blocks_of_a_large_group_lose_no_link(spark, monkeypatch):
    """With tiny blocks every pair must still meet exactly once."""
    monkeypatch.setattr(near_duplicates, "BUCKET_BLOCK", 3)
    monkeypatch.setattr(near_duplicates, "GROUP_BLOCK", 3)
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join([*words[:i], "other", *words[i + 1 :]]) for i in range(20)]
    found = near_duplicates.link_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    sets = [shingles(t) for t in texts]
    expected = {i: sum(len(a & b) / len(a | b) >= 0.8 for b in sets) - 1 for i, a in enumerate(sets)}
    assert {r.doc_id: r.links for r in found.collect()} == expected
    assert found.select("class_id").distinct().count() == 1


def test_shards(made_up, nothing):
    rows, docs = made_up
    weights = [1.0, 2.0, 1.0]
    found = sharding.shard_records(docs, weights).collect()
    sizes = Counter((i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == sizes
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 3)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = sharding.shard_records(docs.repartition(2), weights).collect()
    assert {(r.doc_id, r.shard) for r in again} == {(r.doc_id, r.shard) for r in found}
    assert sharding.shard_records(nothing, weights).count() == 0


def test_shards_follow_their_weights(spark):
    placed = sharding.shard_records(spark.range(8_000).selectExpr("id AS doc_id", "'' AS text"), [1.0, 3.0])
    assert 5_700 < placed.where("shard = 1").count() < 6_300


def targets_by_rounds(sizes: dict) -> dict:
    """Share out by weight and share the excess again until no source is over its limit."""
    weight = {s: (3, 1, 2)[n % 3] for n, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, left, open_ = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values()), set(sizes)
    while left > 1e-6 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0.0, target[s] - 2 * sizes[s]) for s in open_)
        for s in [s for s in open_ if target[s] >= 2 * sizes[s]]:
            target[s] = 2.0 * sizes[s]
            open_.discard(s)
    return target


def test_mix(made_up, nothing):
    rows, docs = made_up
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len([w for w in re.split(WHITE, text or "") if w])
    expected = targets_by_rounds(sizes)
    found = mixing.mix_sources(docs).collect()
    assert len(found) == len(rows)
    taken = Counter()
    for r in found:
        assert r.source_size == sizes[r.source] and r.taken <= 2 * r.size
        assert r.target == pytest.approx(expected[r.source])
        taken[r.source] += r.taken
    # The very long text is too large to be half taken.
    assert all(abs(taken[s] - expected[s]) <= max(60, 0.02 * sizes[s]) for s in sizes if sizes[s] < 30_000)
    again = mixing.mix_sources(docs.repartition(3)).collect()
    assert Counter((r.doc_id, r.taken) for r in again) == Counter((r.doc_id, r.taken) for r in found)
    assert mixing.mix_sources(nothing).count() == 0 and mixing.apply_mix(nothing).columns == docs.columns


def test_mix_fills_the_room_that_long_documents_leave(spark, monkeypatch):
    """With small slices the sample must still be that of one walk down the whole ranking."""
    monkeypatch.setattr(mixing, "SLICE_ROWS", 10)
    lengths = [200 if i % 7 == 0 else 1 + i * i % 13 for i in range(3_000)]
    rows = [(i, "word " * n, f"source {i % 10}") for i, n in enumerate(lengths)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    draw = mixing.uniform(mixing.F.lit(17), mixing.F.col("doc_id"))
    draws = dict(docs.select("doc_id", draw).collect())
    found = {r.doc_id: r for r in mixing.mix_sources(docs, weights=(1,), share=0.5).collect()}
    assert len({r.chance for r in found.values()}) >= 3
    room = {r.source: r.target for r in found.values()}

    def rank(doc_id: int) -> float:
        u, chance = draws[doc_id], found[doc_id].chance
        return u / (1 - u) / (chance / (1 - chance))

    for doc_id in sorted(draws, key=rank):
        source, fits = found[doc_id].source, lengths[doc_id] <= room[found[doc_id].source]
        assert found[doc_id].copies == fits
        room[source] -= fits * lengths[doc_id]


def test_documents_appear_as_often_as_their_chances_say(spark):
    """Over many seeds; sources meet their targets each time."""
    lengths = [1 + 37 * i % 8 if i % 3 else 10 + 37 * i % 80 for i in range(600)]
    rows = [(i, "word " * n, f"source {i % 2}") for i, n in enumerate(lengths)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").cache()
    runs, seen = 12, Counter()
    for seed in range(runs):
        found = mixing.mix_sources(docs, share=0.9, seed=seed).collect()
        taken = Counter()
        for r in found:
            seen[r.source, r.size < 10] += r.copies
            taken[r.source] += r.taken
        assert all(abs(taken[r.source] - r.target) <= 3 for r in found)
    for source in taken:
        counts = Counter((r.size < 10) for r in found if r.source == source)
        per_short, per_long = (seen[source, short] / runs / counts[short] for short in (True, False))
        assert per_long / per_short == pytest.approx(1.25, abs=0.06)


@pytest.fixture(scope="module")
def word_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_bpe_agrees_with_the_tokenizers_library(spark, made_up, nothing, word_file):
    rows, _ = made_up
    odd = ["ΑΣ Σ, İ é", "a<|endoftext|>b <|x", "it's 12½\x1ca\x85b​", "中文 \U0001f642!!!", "l" * 700, "a\u1c89b \u088fx \U00010d50 \U00012550!"]
    texts = [text for _, text, *_ in rows if text is None or len(text) < 5_000] + odd
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(word_file)
    found = {r.doc_id: r for r in bpe.encode_texts(docs, word_file, ("ids", "decoded", "n_tokens")).collect()}
    assert len(found) == len(texts)
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (found[doc_id].ids, found[doc_id].n_tokens) == (ids, len(ids))
        assert found[doc_id].decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(nothing, word_file).count() == 0


def test_lexicon_shares_suffixes_and_knows_its_words_only(tmp_path):
    entries = {w: [n, n + 1] for n, w in enumerate(["walked", "talked", "walk", "talk", "é", "stalked"])}
    bpe.Lexicon.write(str(tmp_path / "lexicon"), entries)
    lexicon = bpe.Lexicon(str(tmp_path / "lexicon"))
    assert all(lexicon.get(word) == ids for word, ids in entries.items())
    assert [lexicon.get(word) for word in ("", "wal", "walks", "x", "walkedd")] == [None] * 5
    # The smallest automaton for these words has 13 states; a trie would need 22.
    assert len(lexicon.accepts) == 13


def segmentations(word: str, pieces: dict):
    """Every way to cut ``word`` into pieces, with its score and number of tokens."""
    if not word:
        yield 0.0, 0
    for end in range(1, len(word) + 1):
        if word[:end] in pieces:
            for score, tokens in segmentations(word[end:], pieces):
                yield pieces[word[:end]] + score, tokens + 1


def test_token_counts(made_up, nothing):
    pieces = {"a": -3.0, "b": -3.0, "ab": -4.0, "aba": -8.5, "bb": -7.0, "▁": -1.0, "▁a": -3.5}
    trie = token_counts.UnigramTrie(pieces)
    for word in ("abab", "aba", "bbabba", "a", ""):
        score, tokens = max(segmentations("▁" + word, pieces), key=lambda s: (round(s[0], 9), -s[1]))
        assert trie.count_all([word]) == tokens
    assert trie.count_all(["é", "é"]) == 6
    rows, docs = made_up
    found = token_counts.count_tokens(docs, pieces).collect()
    expected = Counter((i, len((t or "").split()), trie.count_all((t or "").split())) for i, t, *_ in rows)
    assert Counter(tuple(r) for r in found) == expected
    assert token_counts.count_tokens(nothing, pieces).count() == 0


def test_license_notices(spark, made_up, nothing):
    texts = {
        1: "Some é words. Released under the MIT License. More words.",
        2: "licensed under the   APACHE license version 2.0",
        3: "Licensed under CC BY-NC 4.0. and then: This work is licensed under the GNU General Public License, version 3.",
        4: "A license to drive, version 3 of the general idea.",
        5: licenses.TEMPLATES["MIT text"].replace("free of charge", "free of any charge"),
        6: None,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = defaultdict(list)
    for r in licenses.scan_licenses(docs).collect():
        found[r.doc_id].append((r.license, texts[r.doc_id][r.start : r.end]))
    assert found[1] == [("MIT", "Released under the MIT License")]
    assert found[2] == [("Apache-2.0", texts[2])]
    assert [name for name, _ in sorted(found[3])] == ["CC-BY-NC-4.0", "GPL-3.0"]
    assert [name for name, _ in found[5]] == ["MIT text"] and set(found) == {1, 2, 3, 5}
    assert licenses.scan_licenses(made_up[1]).count() == licenses.scan_licenses(nothing).count() == 0


def test_every_license_template_is_found(spark):
    """Each notice and whole text stands between other words, with a name put into long ones."""
    texts = []
    for text in licenses.TEMPLATES.values():
        words = text.split()
        if len(words) > 100:
            words[50:50] = "a name of six more words".split()
        texts.append(f"Words before it. {' '.join(words)} Words after it.")
    texts.append(f"{texts[-1]} {texts[-1]}")
    found = defaultdict(list)
    for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        found[r.doc_id].append(r.license)
    names = list(licenses.TEMPLATES)
    assert {"All rights reserved", "LGPL-3.0", "AGPL-3.0 whole text", "ISC whole text", "Unlicense"} <= set(names)
    assert [found[n] for n in range(len(names))] == [[name] for name in names]
    assert found[len(names)] == [names[-1]] * 2


def test_alignment_finds_as_many_words_as_a_plain_one():
    """Against the longest common subsequence of templates and copies with a few changed words."""
    rng = random.Random(6)

    def plain(a: list, b: list) -> int:
        row = [0] * (len(b) + 1)
        for x in a:
            above, row = row, [0]
            for j, y in enumerate(b):
                row.append(above[j] + 1 if x == y else max(above[j + 1], row[j]))
        return row[-1]

    for _ in range(200):
        template = [f"w{rng.randrange(40)}" for _ in range(rng.randint(5, 250))]
        copy = list(template)
        for _ in range(len(copy) // 20):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randint(0, 2)] = ["new"] * rng.randint(0, 2)
        text = ["before"] * 7 + copy + ["after"] * 5
        found = licenses.LicenseIndex({"t": " ".join(template)}).scan(" ".join(text).encode(), 0.0)
        best = max(found, key=lambda span: span[2])
        assert best[2] <= plain(template, text)
        assert best[2] >= plain(template, text) - 1 - len(template) // 50
        assert "before" not in " ".join(text)[best[3] : best[4]] and "after" not in " ".join(text)[best[3] : best[4]]


def test_quality_on_held_out_documents(spark, data_dir, made_up, nothing):
    from hiresight.llm import jobs

    scored = jobs.document_quality(spark, f"{data_dir}/sf0.1")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held = scored.where("held_out").join(labels, "doc_id").toPandas()
    assert (held.predicted == held.quality).mean() > 0.95
    assert held[held.quality == 1].predicted.mean() > 0.97
    model = quality.fit_quality(nothing, labels)
    scores = [r[0] for r in made_up[1].select(quality.quality_score(made_up[1], model)).collect()]
    assert len(scores) == len(made_up[0]) and all(0 <= s <= 1 for s in scores)
