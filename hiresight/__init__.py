"""Job-market analytics on Spark.

Three tables describe the market: a postings fact table, a skill catalogue and a
many-to-many bridge between them. The package turns them into demand trends, skill
rankings and co-occurrence, pay by skill, and data-quality reports, each as a lazy
Spark DataFrame built from built-in operators.

Layout:

* ``hiresight.sources``   -- schemas, table loading and validation, result stores
* ``hiresight.functions`` -- column helpers for exact rounding and calendar months
* ``hiresight.operators`` -- the analyses, one function per result, DataFrame in and out
* ``hiresight.plans``     -- runnable jobs: read tables from a folder, run, write results
* ``hiresight.streaming`` -- the incremental (Structured Streaming) versions
"""

from hiresight.sources.tables import JobTables, read_job_tables, tables_from_frames

__all__ = ["JobTables", "read_job_tables", "tables_from_frames"]
