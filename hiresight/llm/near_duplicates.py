"""Similarity join on word shingles with Bayesian pruning.

1. Every text becomes its set of five-word shingles; texts with equal sets form one class.
2. Classes whose MinHash values agree in a whole band are compared further, a few values at a
   time. A pair is dropped as soon as the posterior probability that its Jaccard similarity
   reaches the threshold falls below the tolerance.
3. Classes joined by surviving pairs form a candidate group. Within it the similarity is
   computed exactly, from the shingles themselves.

Pairs are counted and linked inside a task and never written out. Large buckets and groups are
cut into blocks and every two blocks meet in a task of their own, so each task's memory is
bounded and no pair is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.llm.components import connected_components, local_roots
from hiresight.llm.hashing import mix, shingle_hashes, word_hashes
from hiresight.llm.tables import stored

#: A pair at the threshold of 0.8 agrees in some band with a probability of 0.9998.
BANDS, BAND_ROWS = 30, 6
HASHES = BANDS * BAND_ROWS
#: MinHash values compared before the posterior is looked at again.
STEP = 20
#: Rows of one side of a task: classes of a bucket, texts of a group.
BUCKET_BLOCK, GROUP_BLOCK = 512, 256
PAIRS_AT_ONCE = 500_000

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_FLIPS = mix(np.arange(1001, HASHES + 1001, dtype=np.uint64)).astype(np.uint32)

SIGNED = "doc_id long, mark long, class long, shingles long, bands array<long>, signature binary"


def link_similar(
    docs: DataFrame,
    threshold: float = 0.8,
    words: int = 5,
    tolerance: float = 1e-4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: ``doc_id, class_id, links, copy_of, shingles``.

    Words are divided by ASCII white space and compared as written; a text of fewer words than
    a shingle is one shingle. ``links`` counts the other rows whose Jaccard similarity is at
    least ``threshold``, ``class_id`` is the smallest id reachable over such links, and
    ``copy_of`` the smallest id with the same shingles. Null and blank texts have no shingles
    and no links and stand alone. Repeated rows link each other. Null ids are passed over when
    a smallest id is sought. An empty table gives no rows; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("mark"), text.alias("text"))
    signed = stored(rows.mapInArrow(lambda batches: _sign(batches, words), SIGNED), "signatures")
    classes = stored(
        signed.where("shingles > 0")
        .groupBy("class")
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("copy_of"),
            F.min(F.struct("doc_id", "mark")).alias("bearer"),
            F.first("bands").alias("bands"),
            F.first("signature").alias("signature"),
        ),
        "classes",
    )
    groups = connected_components(_surviving_links(classes, threshold, tolerance))
    links = stored(_exact_links(rows, classes, groups, threshold, words), "exact-links")

    joined = connected_components(links.select(F.col("class").alias("a"), F.col("root").alias("b")))
    named = joined.join(classes.select(F.col("class").alias("node"), "copy_of"), "node")
    smallest = named.groupBy("component").agg(F.min("copy_of").alias("class_id"))
    of_class = (
        classes.select("class", "copies", "copy_of")
        .join(links.groupBy("class").agg(F.sum("links").alias("others")), "class", "left")
        .join(joined.join(smallest, "component").select(F.col("node").alias("class"), "class_id"), "class", "left")
    )
    # Read from files, the classes are shuffled for this join alone, so Spark can split the rows of
    # a class with very many copies over several tasks.
    of_class = stored(of_class, "linked-classes")
    return signed.select("doc_id", "class", "shingles").join(of_class, "class", "left").select(
        "doc_id",
        F.coalesce("class_id", "copy_of", "doc_id").alias("class_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("others", F.lit(0))).alias("links"),
        F.coalesce("copy_of", "doc_id").alias("copy_of"),
        "shingles",
    )


def drop_similar(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each group of linked ones, the one with the smallest id.

    Columns are unchanged. Rows without an id stay.
    """
    linked = link_similar(docs, id_col=id_col, **options)
    dropped = linked.where("doc_id <> class_id").select("doc_id")
    return docs.join(dropped, docs[id_col] == dropped["doc_id"], "left_anti")


def _sign(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The shingle set of each text as one hash, and its MinHash values.

    Bands keep all bits of the values, the signature one byte of each.
    """
    numbers = np.arange(1, BANDS + 1, dtype=np.uint64)
    for batch in batches:
        n = len(batch)
        classes, sizes = np.zeros(n, np.int64), np.zeros(n, np.int64)
        bands, signatures = np.zeros((n, BANDS), np.int64), [b""] * n
        for i, text in enumerate(batch.column("text")):
            shingles = np.unique(shingle_hashes(word_hashes(text.as_py())[0], words))
            sizes[i] = len(shingles)
            if not len(shingles):
                continue
            classes[i] = mix(mix(shingles).sum(keepdims=True)).view(np.int64)[0]
            least = _min_hashes((shingles >> np.uint64(32)).astype(np.uint32))
            bands[i] = mix(_row_hashes(least.reshape(BANDS, BAND_ROWS)) + numbers).view(np.int64)
            signatures[i] = (mix(least.astype(np.uint64)) & np.uint64(255)).astype(np.uint8).tobytes()
        lists = pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), bands.ravel())
        columns = [batch.column("doc_id"), batch.column("mark"), pa.array(classes), pa.array(sizes), lists]
        yield pa.record_batch([*columns, pa.array(signatures, pa.binary())], _names(SIGNED))


def _min_hashes(shingles: np.ndarray) -> np.ndarray:
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for at in range(0, len(shingles), 1024):  # pieces that stay in the processor's cache
        piece = shingles[at : at + 1024]
        np.minimum(least, ((piece ^ _FLIPS[:, None]) * _FACTORS[:, None]).min(1), out=least)
    return least


def _row_hashes(values: np.ndarray) -> np.ndarray:
    """One hash for each row of ``values``."""
    total = np.zeros(len(values), np.uint64)
    for column in values.T:
        total = mix(total + column)
    return total


def _blocks(rows: DataFrame, members: DataFrame, group: str, size: int) -> DataFrame:
    """Deal each ``group`` of classes into units in which every two of its blocks meet.

    Adds ``unit``, the row's own ``block`` and ``within``, true where a block meets itself.
    ``members`` holds the same groups as ``rows`` and is cheaper to count. Groups of one
    class are left out.
    """
    counted = members.groupBy(group).agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / size).cast("int")
    own, other = F.col("block"), F.col("other")
    return (
        rows.join(counted, group)
        .withColumn("block", F.pmod(F.xxhash64("class"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("unit", F.xxhash64(group, F.least(own, other), F.greatest(own, other)))
        .withColumn("within", own == other)
        .drop("n", "other", group)
    )


def _surviving_links(classes: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """``a, b``: links that join all pairs of classes which the Bayesian test lets through."""
    keys = classes.select("class", F.explode("bands").alias("band"))
    units = _blocks(keys, keys, "band", BUCKET_BLOCK).join(classes.select("class", "signature"), "class")
    return (
        units.repartition("unit")
        .sortWithinPartitions("unit")
        .mapInArrow(lambda batches: _prune(batches, needed_matches(threshold, tolerance)), "a long, b long")
        .distinct()
    )


def needed_matches(threshold: float, tolerance: float) -> list[int]:
    """For each number of compared values, the fewest matches that keep a pair alive.

    With a uniform prior the similarity after m matches in n values is Beta(m + 1, n - m + 1),
    which reaches the threshold t with the probability that n + 1 draws of chance t succeed
    at most m times.
    """
    needed = []
    for n in range(HASHES + 1):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed.append(m)
    return needed


def whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches of rows sorted by ``unit``, cut so that no unit is divided."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        units = batch.column("unit").to_numpy()
        cut = int(np.argmax(units == units[-1]))
        if held and held[0].column("unit")[0].as_py() != units[0]:
            yield pa.Table.from_batches(held)
            held = []
        if cut:
            yield pa.Table.from_batches([*held, batch[:cut]])
            held = []
        held.append(batch[cut:])
    if held:
        yield pa.Table.from_batches(held)


def _prune(batches: Iterator[pa.RecordBatch], needed: list[int]) -> Iterator[pa.RecordBatch]:
    for table in whole_units(batches):
        units, blocks = table["unit"].to_numpy(), table["block"].to_numpy()
        within, classes = table["within"].to_numpy(), table["class"].to_numpy()
        values = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, HASHES)
        found, waiting, size = [], [], 0
        for apart in range(1, len(units)):
            left = np.flatnonzero(units[apart:] == units[:-apart])
            if not len(left):
                break
            left = left[within[left] | (blocks[left] != blocks[left + apart])]
            waiting.append((left, left + apart))
            size += len(left)
            if size > PAIRS_AT_ONCE:
                found.append(_alive(values, waiting, needed))
                waiting, size = [], 0
        if waiting:
            found.append(_alive(values, waiting, needed))
        if found:
            left, right = (np.concatenate(side) for side in zip(*found))
            root = local_roots(len(units), left, right)
            moved = np.flatnonzero(root != np.arange(len(root)))
            yield pa.record_batch([pa.array(classes[moved]), pa.array(classes[root[moved]])], ["a", "b"])


def _alive(values: np.ndarray, waiting: list, needed: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs still able to reach the threshold after all values were compared in steps."""
    left, right = (np.concatenate(side) for side in zip(*waiting))
    matches = np.zeros(len(left), np.int64)
    for at in range(0, HASHES, STEP):
        matches += (values[left, at : at + STEP] == values[right, at : at + STEP]).sum(1)
        alive = matches >= needed[min(at + STEP, HASHES)]
        left, right, matches = left[alive], right[alive], matches[alive]
    return left, right


def _exact_links(rows: DataFrame, classes: DataFrame, groups: DataFrame, threshold: float, words: int) -> DataFrame:
    """``class, links, root``: similar rows of other classes, and links that join them all.

    One text of each class brings its shingles.
    """
    members = groups.select(F.col("node").alias("class"), F.col("component").alias("group"))
    wanted = members.join(classes, "class").select("class", "group", "copies", "bearer")
    bearer = rows["doc_id"].eqNullSafe(wanted["bearer.doc_id"]) & (rows["mark"] == wanted["bearer.mark"])
    texts = rows.join(wanted, bearer).select("class", "group", "copies", "text")
    sets = texts.mapInArrow(
        lambda batches: _shingle_sets(batches, words), "class long, group long, copies long, shingles binary"
    )
    return (
        _blocks(sets, members, "group", GROUP_BLOCK)
        .repartition("unit")
        .sortWithinPartitions("unit", "class")
        .mapInArrow(lambda batches: _compare(batches, threshold), "class long, links long, root long")
    )


def _shingle_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.unique(shingle_hashes(word_hashes(t.as_py())[0], words)).tobytes() for t in batch.column("text")]
        columns = [batch.column(name) for name in ("class", "group", "copies")]
        yield pa.record_batch([*columns, pa.array(sets, pa.binary())], ["class", "group", "copies", "shingles"])


def _compare(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Exact similarities of all pairs of each unit, summed up per class."""
    for table in whole_units(batches):
        units = table["unit"].to_numpy()
        starts = np.flatnonzero(np.diff(units, prepend=units[0] - 1))
        found = [_compare_unit(table[a:b], threshold) for a, b in zip(starts, [*starts[1:], len(units)])]
        classes, links, roots = (np.concatenate(part) for part in zip(*found))
        yield pa.record_batch([pa.array(classes), pa.array(links), pa.array(roots)], ["class", "links", "root"])


def _compare_unit(unit: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Repeated rows can bring one class twice.
    classes, first = np.unique(unit["class"].to_numpy(), return_index=True)
    block, copies = unit["block"].to_numpy()[first], unit["copies"].to_numpy()[first]
    sets = [np.frombuffer(unit["shingles"][int(i)].as_py(), np.uint64) for i in first]
    sizes = np.array([len(s) for s in sets])
    common = _intersections(sets, sizes)
    similar = common / (sizes[:, None] + sizes - common) >= threshold
    if unit["within"][0].as_py():
        np.fill_diagonal(similar, False)
    else:
        similar &= block[:, None] != block
    left, right = np.nonzero(np.triu(similar))
    return classes, similar @ copies, classes[local_roots(len(classes), left, right)]


def _intersections(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Number of shingles that each two sets share; those of one set alone are put aside."""
    n = len(sets)
    if n == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[sizes[0], both], [both, sizes[1]]], np.float64)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.where(shared, np.cumsum(shared) - 1, -1)[column]
    row = np.repeat(np.arange(n), sizes)
    row, place = row[place >= 0], place[place >= 0]
    order = np.argsort(place, kind="stable")
    row, place = row[order], place[order]
    common = np.zeros((n, n))
    width = 4096
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(place, [low, low + width])
        present = np.zeros((n, width), np.float32)
        present[row[a:b], place[a:b] - low] = 1
        common += present @ present.T
    return common


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]
