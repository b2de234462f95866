"""Shared steps of the corpus operators: reading a corpus table, storing an
intermediate result where every executor finds it again, and broadcasting a
table only after its size was checked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.session import stored

__all__ = ["BROADCAST_ROWS", "lookup", "read_corpus", "stored"]

# Rows of a lookup table that still fit comfortably in every executor
# (at some tens of bytes a row, below 50 MB). Larger tables are joined by shuffle.
BROADCAST_ROWS = 500_000


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def lookup(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else as it
    is, so that a join with it shuffles. Pass a stored table: it is counted."""
    return F.broadcast(df) if df.count() <= rows else df
