"""Runnable jobs: read the tables from a folder, run analyses, write results.

``hiresight.plans.jobs`` has one function per result taking ``(spark, base_dir)``,
where ``base_dir`` holds ``job_postings_fact.parquet``, ``skills_dim.parquet`` and
``skills_job_dim.parquet``.
"""
