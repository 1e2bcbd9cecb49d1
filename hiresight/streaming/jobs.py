"""Streaming jobs.

Each job reads a table as a stream (any order, any batching), keeps its progress and
state in a checkpoint folder so a restart neither loses nor double-counts rows, and
writes updates to an append-only sink (see ``sinks``). No watermark is set: a row that
arrives long after its month still counts. State is keyed by month or by skill name, and
partitioned across executors by that key; counts of bridge pairs are stored in Parquet.

``run_to_end`` processes everything available and stops, which makes a stream usable as
a restartable batch job; a long-running deployment calls ``start_*`` with a
processing-time trigger instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hiresight.functions.dates import date_of, month_of
from hiresight.sources.tables import role_is
from hiresight.streaming.sinks import BATCH, append_batch, read_latest_per_key, read_latest_snapshot, read_snapshot

MONTHLY_SCHEMA = T.StructType([T.StructField("month_posted", T.DateType()), T.StructField("job_count", T.LongType())])
DEMAND_SCHEMA = T.StructType([T.StructField("skills", T.StringType()), T.StructField("demand_count", T.LongType())])
REPEATS_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("skill_id", T.LongType()),
        T.StructField("repetitions", T.LongType()),
    ]
)
TOP_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("job_title_short", T.StringType()),
        T.StructField("job_location", T.StringType()),
        T.StructField("job_schedule_type", T.StringType()),
        T.StructField("salary_year_avg", T.DecimalType(18, 6)),
        T.StructField("job_posted_date", T.TimestampNTZType()),
    ]
)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _writer(df: DataFrame, checkpoint: str, available_now: bool, mode: str = "update"):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")


def start_monthly_demand(
    postings: DataFrame, checkpoint: str, sink: str, role: str | None = "Data Scientist", available_now: bool = True
) -> StreamingQuery:
    """Keep monthly in-scope posting counts current as postings arrive.

    ``postings`` is a streaming DataFrame with the postings columns. Updated months are
    appended to ``sink`` each micro-batch.
    """
    counts = (
        postings.where(role_is(role))
        .groupBy(month_of("job_posted_date").alias("month_posted"))
        .agg(F.count("job_id").alias("job_count"))
    )
    return _writer(counts, checkpoint, available_now).foreachBatch(lambda df, i: append_batch(df, i, sink)).start()


def monthly_demand_view(spark: SparkSession, sink: str) -> DataFrame:
    """Current monthly counts held by the sink."""
    return read_latest_per_key(spark, sink, ["month_posted"], MONTHLY_SCHEMA).orderBy(F.asc_nulls_last("month_posted"))


def start_skill_demand(
    links: DataFrame,
    scoped: DataFrame,
    catalog: DataFrame,
    checkpoint: str,
    sink: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep distinct in-scope postings per skill name current as bridge rows arrive.

    ``links`` is a streaming bridge. ``scoped`` holds the ``job_id`` of the postings in scope
    and ``catalog`` the skill names. Both are read again for every micro-batch, so ``scoped``
    should be a stored table of ids and not a filter over all postings. Each (posting, name) is counted once however many ids or repeated rows
    connect them, also when the second arrives in a later batch: the stream keeps the
    seen pairs as state.
    """
    named = links.join(scoped.select("job_id"), "job_id").join(catalog.select("skill_id", "skills"), "skill_id")
    counts = (
        named.select("job_id", "skills")
        .dropDuplicates(["job_id", "skills"])
        .groupBy("skills")
        .agg(F.count("*").alias("demand_count"))
    )
    return _writer(counts, checkpoint, available_now).foreachBatch(lambda df, i: append_batch(df, i, sink)).start()


def skill_demand_view(spark: SparkSession, sink: str) -> DataFrame:
    """Current demand per skill name held by the sink."""
    return read_latest_per_key(spark, sink, ["skills"], DEMAND_SCHEMA)


def start_duplicate_links(
    links: DataFrame, checkpoint: str, quarantine: str, available_now: bool = True
) -> StreamingQuery:
    """Detect bridge pairs that arrive more than once, however late the copy.

    Each micro-batch stores how often it holds each pair, in Parquet under ``checkpoint``: kept as
    streaming state, the pairs of a large bridge would fill the executors' memory. Later batches
    look up their own pairs there. Whenever a pair's count over all batches is above one, its row is
    appended to the ``quarantine`` sink.
    """
    pair, stored = ["job_id", "skill_id"], f"{checkpoint}/pairs"

    def write(df: DataFrame, batch_id: int) -> None:
        reader = df.sparkSession.read.schema(T.StructType([*REPEATS_SCHEMA.fields, T.StructField(BATCH, T.LongType())]))
        counts = df.groupBy(*pair).agg(F.count("*").alias("repetitions"))
        counts.write.mode("append").parquet(f"{stored}/{BATCH}={batch_id}")
        new = reader.parquet(stored).where(F.col(BATCH) == batch_id)
        if batch_id > 0:
            # A batch that ran twice stored its rows twice, so repeats of a row count once.
            known = reader.parquet(stored).where(F.col(BATCH) < batch_id)
            known = known.join(new, _same(known, new, pair), "left_semi").distinct()
            before = known.groupBy(*pair).agg(F.sum("repetitions").alias("before"))
            new = new.join(before, _same(new, before, pair), "left").select(
                *[new[name] for name in pair], (F.col("repetitions") + F.coalesce("before", F.lit(0))).alias("repetitions")
            )
        append_batch(new.where("repetitions > 1").select(*pair, "repetitions").distinct(), batch_id, quarantine)

    return _writer(links, checkpoint, available_now, mode="append").foreachBatch(write).start()


def _same(left: DataFrame, right: DataFrame, names: list[str]) -> Column:
    """Whether the columns ``names`` of both sides are equal, null to null."""
    return reduce(Column.__and__, [left[name].eqNullSafe(right[name]) for name in names])


def duplicate_links_view(spark: SparkSession, quarantine: str) -> DataFrame:
    """Current repeated pairs held by the quarantine sink."""
    return read_latest_per_key(spark, quarantine, ["job_id", "skill_id"], REPEATS_SCHEMA)


def start_top_paying(
    postings: DataFrame,
    checkpoint: str,
    sink: str,
    role: str | None = "Data Scientist",
    location: str = "Anywhere",
    k: int = 10,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the ``k`` best-paid postings at ``location`` current as postings arrive.

    Each micro-batch merges its own best ``k`` with the snapshot of the batch before (``k`` rows)
    and appends the new snapshot, which replaces the old one for readers. State is
    therefore ``k`` rows however long the stream runs.
    """
    picked = postings.where(
        role_is(role) & (F.col("job_location") == F.lit(location)) & F.col("salary_year_avg").isNotNull()
    ).select(*[f.name for f in TOP_SCHEMA.fields])
    order = [F.desc("salary_year_avg"), F.asc("job_id")]

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        previous = read_snapshot(spark, sink, TOP_SCHEMA, batch_id - 1)
        merged = df.orderBy(*order).limit(k).unionByName(previous).distinct().orderBy(*order).limit(k)
        append_batch(merged, batch_id, sink)

    return _writer(picked, checkpoint, available_now, mode="append").foreachBatch(write).start()


def top_paying_view(spark: SparkSession, sink: str) -> DataFrame:
    """The current best-paid postings held by the sink, in rank order."""
    snap = read_latest_snapshot(spark, sink, TOP_SCHEMA)
    return snap.orderBy(F.desc("salary_year_avg"), F.asc("job_id")).select(
        "job_id",
        "job_title_short",
        "job_location",
        "job_schedule_type",
        F.round("salary_year_avg", 0).cast("long").alias("avg_yearly_salary"),
        date_of("job_posted_date").alias("job_posted_date"),
    )
