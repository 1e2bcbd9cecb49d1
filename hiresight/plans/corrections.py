"""A stored table of skill demand that stays right while postings are corrected or withdrawn.

Postings arrive in batches of numbered versions, and a posting's highest version counts. A batch
takes back what the earlier version of each of its postings had added to the counts, then adds what
the new one asks for; a version that arrives after a higher one changes nothing.

Each merge writes a run of its own: the batch's versions with what they replace, the skill names of
that time, the whole table of counts, and the list of batches merged so far. Versions hold skill ids,
which move in fewer bytes than names. The counts are few beside the postings. Readers see a run once it is
complete, so a merge that stopped half-way leaves no trace, and its batch can be merged again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiresight.functions.dates import month_of
from hiresight.sources.store import ResultStore

GROUP = ["job_title_short", "month_posted", "skills"]


class SkillDemandStore:
    """Postings per role, month and skill name, stored under ``root``; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = ResultStore(spark, root)

    def merged_batches(self) -> dict[str, str]:
        """The run in which each batch was merged, by the batch's id."""
        if self.store.latest_run() is None:
            return {}
        return {row["batch"]: row["run"] for row in self.store.read("batches").collect()}

    def demand(self) -> DataFrame:
        """The current table: ``job_title_short, month_posted, skills, demand_count``."""
        if self.store.latest_run() is None:
            return self.spark.createDataFrame([], "job_title_short string, month_posted date, skills string, demand_count long")
        return self.store.read("demand")

    def merge(self, batch: DataFrame, batch_id: str, catalog: DataFrame) -> bool:
        """Merge one batch of posting versions; return False when it was merged before.

        ``batch`` has ``job_id, version, withdrawn, job_title_short, job_posted_date, skill_ids``.
        Ids missing from ``catalog`` add nothing, and a name counts once per posting whatever ids
        carry it. Names are those of the catalogue at the time of the merge. Null roles, months and
        names are groups of their own.
        """
        merged = self.merged_batches()
        if batch_id in merged:
            return False
        run = self.store.begin()
        named = catalog.withColumn("lowest", F.min("skill_id").over(Window.partitionBy("skills")))
        versions = _last_versions(batch, named.select("skill_id", "lowest"), len(merged))
        names = named.where("skill_id = lowest").select(F.lit(len(merged)).alias("merge"), "skill_id", "skills").distinct()
        names = run.write("names", names)
        earlier = versions.select("job_id", "posting").limit(0)
        if merged:
            runs = [f"{self.store.root}/{name}" for name in merged.values()]
            earlier = self.spark.read.schema(earlier.schema).parquet(*[f"{path}/versions" for path in runs])
            names = names.unionByName(self.spark.read.schema(names.schema).parquet(*[f"{path}/names" for path in runs]))
        # Stored together, so that the counts need no join of their own.
        old = earlier.repartition("job_id").groupBy("job_id").agg(F.max("posting").alias("old"))
        newer = F.col("old").isNull() | (F.col("posting.version") > F.col("old.version"))
        pairs = versions.join(old, "job_id", "left").withColumn("counts", newer)
        new = run.write("versions", pairs.withColumn("old", F.when(newer, F.col("old")))).where("counts")
        replaced = new.where("old is not null").select(F.col("old").alias("posting"))
        changes = _counted(new, names, 1).unionByName(_counted(replaced, names, -1))
        counts = self.demand().unionByName(changes).groupBy(*GROUP).agg(F.sum("demand_count").alias("demand_count"))
        run.write("demand", counts.where("demand_count > 0"))
        rows = [*merged.items(), (batch_id, run.run_id)]
        run.write("batches", self.spark.createDataFrame(rows, "batch string, run string").coalesce(1))
        run.commit()
        return True


def _last_versions(batch: DataFrame, lowest: DataFrame, merge: int) -> DataFrame:
    """``job_id, posting``: the highest version of each posting in ``batch``, with the lowest id of each skill name.

    The batch is dealt out by ``job_id`` once; taking the highest version and the ids needs no more.
    """
    kept = ["version", "withdrawn", "job_title_short", "month_posted"]
    fields = F.struct(*kept[:3], month_of("job_posted_date").alias("month_posted"), "skill_ids")
    last = batch.repartition("job_id").groupBy("job_id").agg(F.max(fields).alias("last")).select("job_id", "last.*")
    ids = last.select("job_id", *kept, F.explode_outer("skill_ids").alias("skill_id")).join(lowest, "skill_id", "left")
    postings = ids.groupBy("job_id", *kept).agg(F.collect_set("lowest").alias("skill_ids"))
    return postings.select("job_id", F.struct(*kept, "skill_ids", F.lit(merge).alias("merge")).alias("posting"))


def _counted(versions: DataFrame, names: DataFrame, sign: int) -> DataFrame:
    """What the postings of ``versions`` add to the counts, or take away with the sign -1.

    ``names`` has the name of each skill id as it was at each ``merge``. A name can have several rows.
    """
    asked = versions.where("not posting.withdrawn").select("posting.*").withColumn("skill_id", F.explode("skill_ids"))
    counts = asked.groupBy("job_title_short", "month_posted", "merge", "skill_id").agg((sign * F.count("*")).alias("demand_count"))
    return counts.join(names, ["merge", "skill_id"]).select(*GROUP, "demand_count")
