"""Where jobs write their results, and how a rerun replaces earlier results.

Results go under a shared folder that every executor can reach: the session's
``spark.checkpoint.dir`` unless the caller names another. A job never deletes what an
earlier run wrote. Each run writes into a fresh folder and, once all its tables are
written, appends one row to the store's run log; readers resolve the latest committed
run. A rerun therefore replaces earlier results for every reader, and a run that died
half-way is never visible.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_LOG = "_runs"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``)."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for results")
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A folder for one job under the shared folder."""
    return "/".join([shared_dir(spark), "hiresight", job, *parts])


class ResultStore:
    """Versioned result tables under ``root``: one folder per run plus an append-only log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def begin(self) -> "Run":
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return Run(self, f"{stamp}-{uuid.uuid4().hex[:8]}")

    def latest_run(self) -> str | None:
        """Id of the last committed run, or None when nothing was committed."""
        try:
            log = self.spark.read.parquet(f"{self.root}/{RUN_LOG}")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        row = log.agg(F.max_by("run_id", "committed_at").alias("run_id")).first()
        return row["run_id"] if row else None

    def read(self, name: str, run_id: str | None = None) -> DataFrame:
        """A result table of the given run (the latest committed one by default)."""
        run_id = run_id or self.latest_run()
        if run_id is None:
            raise FileNotFoundError(f"no committed run under {self.root}")
        return self.spark.read.parquet(f"{self.root}/{run_id}/{name}")


class Run:
    """One run of a job: tables written into a new folder, made visible by ``commit``."""

    def __init__(self, store: ResultStore, run_id: str):
        self.store = store
        self.run_id = run_id
        self.path = f"{store.root}/{run_id}"
        self.tables: list[str] = []

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and return it read back."""
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(self.table_path(name))
        self.tables.append(name)
        return self.store.spark.read.parquet(self.table_path(name))

    def commit(self) -> None:
        """Record the run in the log; from now on readers see its tables."""
        spark = self.store.spark
        entry = spark.createDataFrame(
            [(self.run_id, datetime.now(timezone.utc).replace(tzinfo=None), ",".join(self.tables))],
            "run_id string, committed_at timestamp_ntz, tables string",
        )
        entry.coalesce(1).write.mode("append").parquet(f"{self.store.root}/{RUN_LOG}")
