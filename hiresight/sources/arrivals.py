"""Which files of a table a job has taken in, so that it goes on with the files added since.

A growing table gains files. What was computed from the earlier ones stays right as long as they
are unchanged; once one of them is replaced or removed, a job has to start anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiresight.sources.tables import SCHEMAS, table_path

FILE = ["path", "length", "modificationTime"]
RECORD = "path string, length long, modificationTime timestamp, start long, arrival long"


class Arrivals:
    """The files of ``<base_dir>/<table>.parquet`` in the order of their arrival.

    The record lies under ``root``. Files that :meth:`update` finds together are one arrival. They
    are recorded before a job takes them in, so a job that stopped in between finds the same
    arrivals again. One writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, base_dir: str, table: str, root: str):
        self.spark, self.table, self.record = spark, table, f"{root.rstrip('/')}/files"
        self.path = table_path(base_dir, table)

    def _recorded(self) -> DataFrame:
        try:
            known = self.spark.read.schema(RECORD).parquet(self.record)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err):
                return self.spark.createDataFrame([], RECORD)
            raise
        return known.join(known.agg(F.max("start").alias("start")), "start", "left_semi").select(*FILE, "start", "arrival")

    def update(self) -> int:
        """Record new files; return the number of the start that they belong to.

        The number changes when a recorded file was replaced or removed. State that a job keeps
        under it is then left behind, and all files count as new.
        """
        files = self.spark.read.format("binaryFile").load(self.path).select(*FILE)
        known = self._recorded()
        start, arrival = known.agg(F.max("start"), F.max("arrival")).first()
        if start is None or not known.select(*FILE).exceptAll(files).isEmpty():
            start, arrival, added = (start or 0) + 1, 0, files
        else:
            added = files.exceptAll(known.select(*FILE))
            arrival += 1
            if added.isEmpty():
                return start
        numbered = added.withColumn("start", F.lit(start).cast("long")).withColumn("arrival", F.lit(arrival).cast("long"))
        numbered.coalesce(1).write.mode("append").parquet(self.record)
        return start

    def numbers(self) -> list[int]:
        """The arrivals since the current start."""
        return [row[0] for row in self._recorded().select("arrival").distinct().orderBy("arrival").collect()]

    def read(self, arrival: int, schema: T.StructType | None = None) -> DataFrame:
        """The rows of one arrival; no other file is read."""
        paths = [row["path"] for row in self._recorded().where(F.col("arrival") == arrival).collect()]
        return self.spark.read.schema(schema or SCHEMAS[self.table]).parquet(*paths)
