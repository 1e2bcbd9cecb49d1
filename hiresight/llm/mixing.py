"""Mixing sources to target weights by Pareto order sampling.

Every document has a number of copies to expect. It grows with the length, so that short texts are
left to fill a source up to its last words. Its whole copies are certain. The rest is its chance of one more:
documents are ranked by their random odds divided by the odds of that chance, and in that order
each that fits into the words still missing from its source is taken. All of it is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiresight.llm.tables import stored, uniform

SLICE_ROWS = 2_000


def count_words(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, source_rows, target`` from rows of ``source, size``.

    Sources in code-point order, null last, take ``weights`` in turn and divide ``share``
    times all words. No target exceeds ``most`` times its source; the excess goes to the
    others by weight. That level is found in one pass over the sources, fullest first.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    totals = totals.withColumn("weight", F.get(cycle, turn % len(weights))).withColumn(
        "cap", F.col("source_size") * float(most)
    )
    shared = share_out(totals, F.sum("source_size").over(Window.partitionBy()) * float(share))
    return shared.select("source", "source_size", "source_rows", "target")


def share_out(parts: DataFrame, total: Column, *within: str) -> DataFrame:
    """``parts`` with ``target``: their shares of ``total`` by ``weight``, none above its ``cap``.

    What exceeds a cap goes to the other parts of the same ``within`` by weight. The height up
    to which parts are filled is found in one pass over them, fullest first.
    """
    everything = Window.partitionBy(*within)
    fullest = everything.orderBy(F.col("cap") / F.col("weight"))
    from_here = fullest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    left = total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    heights = parts.withColumn("height", left / F.sum("weight").over(from_here)).withColumn(
        "full", F.col("cap") <= F.col("height") * F.col("weight")
    )
    shared = F.max(F.when(~F.col("full"), F.col("height"))).over(everything)
    target = F.when(F.col("full"), F.col("cap")).otherwise(shared * F.col("weight"))
    return heights.withColumn("target", target).drop("height", "full")


def expected_copies(sizes: DataFrame, targets: DataFrame, most: float, tenfold: float) -> DataFrame:
    """``of, level, rows, words, expected``: copies to expect by source and length level.

    Documents of ten times as many words expect ``tenfold`` as many copies, none more than
    ``most``, and in total each source gives the words of its target.
    """
    level = F.floor(F.log10("size"))
    levels = sizes.where("size > 0").groupBy("source", level.alias("level")).agg(
        F.sum("size").alias("words"), F.count("*").alias("rows")
    )
    of_source = targets.withColumnRenamed("source", "of")
    levels = levels.join(of_source.withColumnRenamed("target", "wanted"), levels["source"].eqNullSafe(F.col("of")))
    levels = levels.withColumn("weight", F.col("words") * F.pow(F.lit(tenfold), "level")).withColumn(
        "cap", F.col("words") * float(most)
    )
    shared = share_out(levels, F.col("wanted"), "of").withColumn("expected", F.col("target") / F.col("words"))
    return shared.select("of", "level", "rows", "words", "expected")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    tenfold: float = 1.25,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, chance, copies, taken``.

    ``copies`` says how often the mix repeats the document and ``taken`` its words in total;
    ``chance`` is the probability of the last copy. Targets are those of :func:`source_targets`,
    and expected copies those of :func:`expected_copies`. The choice depends on ids and ``seed``
    alone, so reruns agree. Null sources form a source of their own; a null or empty text has no
    words and no copies. An empty table gives no rows; other columns are ignored.
    """
    sizes = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            count_words(F.col(text_col)).alias("size"),
        ),
        "word-counts",
    )
    targets = stored(source_targets(sizes, weights, share, most), "source-targets")
    expected = stored(expected_copies(sizes, targets, most, tenfold), "expected-copies")
    odds = F.when(F.col("chance") < 1, F.col("chance") / (1 - F.col("chance")))
    parts = (
        expected.withColumn("chance", F.greatest(F.col("expected") - F.floor(F.col("expected") + 1e-12), F.lit(0.0)))
        .groupBy("of")
        .agg(
            F.collect_list(F.when(F.col("chance") > 0, F.struct("rows", odds.alias("odds")))).alias("parts"),
            F.map_from_entries(F.collect_list(F.struct("level", "expected"))).alias("copies_by_level"),
            F.sum(F.col("chance") * F.col("words")).alias("missing"),
        )
    )
    known = targets.join(parts, targets["source"].eqNullSafe(parts["of"]), "left").drop("of").withColumnRenamed("source", "of")
    rows = sizes.join(known, sizes["source"].eqNullSafe(known["of"]), "left").drop("of")
    copies = F.coalesce(F.try_element_at("copies_by_level", F.floor(F.log10(F.greatest("size", F.lit(1))))), F.lit(0.0))
    drawn, chance, rank = F.col("drawn"), F.col("chance"), F.col("rank")
    # The share of a source's ranking that lies before a rank; so its slices have equal numbers of rows.
    before = F.aggregate("parts", F.lit(0.0), lambda sum_, p: sum_ + p["rows"] * rank * p["odds"] / (1 + rank * p["odds"]))
    ranked = (
        rows.withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0.0))
        .withColumn("whole", F.floor(F.col("copies") + 1e-12))
        .withColumn("chance", F.greatest(F.col("copies") - F.col("whole"), F.lit(0.0)))
        .withColumn("drawn", uniform(F.lit(seed), F.col("doc_id")))
        .withColumn("rank", F.when(chance > 0, drawn / (1 - drawn) / (chance / (1 - chance))))
        .withColumn("slice", F.floor(before / SLICE_ROWS))
        .drop("parts", "copies_by_level", "copies", "drawn", "source_rows")
    )
    mixed = _sample(ranked)
    copies = F.col("whole") + F.col("sampled").cast("long")
    return mixed.withColumn("copies", copies).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "chance",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def _sample(ranked: DataFrame) -> DataFrame:
    """``ranked`` with ``sampled``: by rank, each document that fits into the words still missing.

    A pass takes documents up to the slice where the missing words end, and fills that slice.
    What a long document left open there is offered to all that are still small enough, in
    further passes over those alone, until none of them fits.
    """
    fits = (F.col("chance") > 0) & (F.col("size") > 0) & (F.col("size") <= F.col("missing"))
    settled, waiting = ranked.where(~fits).withColumn("sampled", F.lit(False)), ranked.where(fits)
    while True:
        tried = stored(_take(waiting), "sampled-documents")
        taken = F.when(F.col("sampled"), F.col("size")).otherwise(0)
        used = tried.groupBy(F.col("source").alias("of")).agg(F.sum(taken).alias("used"))
        tried = tried.join(used, tried["source"].eqNullSafe(used["of"]), "left").drop("of")
        tried = tried.withColumn("missing", F.col("missing") - F.col("used")).drop("used")
        again = ~F.col("sampled") & (F.col("size") <= F.col("missing"))
        settled, waiting = settled.unionByName(tried.where(~again)), tried.where(again).drop("sampled")
        if waiting.isEmpty():
            return settled


def _take(ranked: DataFrame) -> DataFrame:
    """One pass over documents that each fit into the ``missing`` words of their source."""
    so_far = Window.partitionBy("in_source").orderBy("in_slice")
    slices = (
        ranked.groupBy(F.col("source").alias("in_source"), F.col("slice").alias("in_slice"))
        .agg(F.sum("size").alias("words"), F.first("missing").alias("wanted"))
        .withColumn("after", F.sum("words").over(so_far))
        .select("in_source", "in_slice", (F.col("wanted") - F.col("after") + F.col("words")).alias("room"), "words")
    )
    here = ranked["source"].eqNullSafe(slices["in_source"]) & (ranked["slice"] == slices["in_slice"])
    sliced = ranked.join(slices, here).drop("in_source", "in_slice")
    partly = (F.col("room") > 0) & (F.col("room") < F.col("words"))
    whole_slices = sliced.where(~partly).withColumn("sampled", F.col("room") >= F.col("words"))
    return whole_slices.unionByName(_fill(sliced.where(partly))).drop("room", "words")


def _fill(rows: DataFrame) -> DataFrame:
    """Fill ``room`` words of the one slice per source where the missing words end.

    A walk down the ranking takes each document that fits into what is left. A slice has some
    thousands of rows at most, whatever the size of the source.
    """
    columns = [c for c in rows.columns if c != "sampled"]
    one = F.struct("rank", "doc_id", "size", *[c for c in columns if c not in ("rank", "doc_id", "size")])
    slices = rows.groupBy("source").agg(F.sort_array(F.collect_list(one)).alias("ranking"), F.first("room").alias("left"))
    walk = F.expr(
        """aggregate(ranking, named_struct('left', double(left), 'taken', cast(array() as array<boolean>)),
        (so_far, row) -> named_struct(
            'left', if(row.size <= so_far.left, so_far.left - row.size, so_far.left),
            'taken', array_append(so_far.taken, row.size <= so_far.left)),
        so_far -> so_far.taken)"""
    )
    walked = slices.select(F.explode(F.arrays_zip("ranking", walk.alias("sampled"))).alias("row"))
    return walked.select(*[F.col("row.ranking")[c].alias(c) for c in columns], F.col("row.sampled").alias("sampled"))


def apply_mix(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` as the mix holds them: each row as often as its copies say, columns unchanged.

    Rows that share an id share the largest number of copies among them.
    """
    mix = mix_sources(docs, id_col=id_col, **options).where("copies > 0")
    copies = mix.groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies"))
    every = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    chosen = docs.select(every, docs[id_col].alias("id")).join(copies, F.col("id").eqNullSafe(copies["doc_id"]))
    repeated = chosen.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("row.*")
