"""Side outputs that queries record while they run: change-log rows, issue
tables, chart metadata and audit tables, written below the shared folder."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from scour.session import run_dir, shared_dir


def write(spark: SparkSession, job: str, tables: dict[str, DataFrame], mode: str = "errorifexists") -> str:
    """Write each table to <shared folder>/scour/<job>/<run>/<name>; returns the run folder."""
    out = run_dir(spark, job)
    for name, df in tables.items():
        df.write.mode(mode).parquet(f"{out}/{name}")
    return out


def log_table(spark: SparkSession, log: str) -> str:
    """Folder of a log that all jobs append to, a table partitioned by job and run."""
    return f"{shared_dir(spark)}/scour/logs/{log}"


def append(spark: SparkSession, log: str, job: str, rows: DataFrame) -> str:
    """Add rows to a log; returns the folder of their partition. Every run writes one of its
    own, so that jobs running at the same time can append to the same log."""
    out = f"{log_table(spark, log)}/job={job}/run={uuid.uuid4()}"
    rows.write.parquet(out)
    return out


def record_changes(spark: SparkSession, job: str, records: list[DataFrame]) -> str:
    """Append change-log rows (operation, column, affected count, decision) of a transform."""
    return append(spark, "change_log", job, reduce(DataFrame.unionByName, records))
