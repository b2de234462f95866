"""Current-state tables built from append-only exports: latest version per
key, merged batch by batch, plus the arrival-lateness report.

A merge keeps, per key, the row with the greatest version (``max_by`` over a
struct of version columns). That rule is associative, commutative and
idempotent, so merging files in any order or grouping, or merging a file
twice, gives the same table; and as an aggregate it is pre-combined map-side,
so a key with many versions never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scour.functions import text as X


def latest_per_key(df: DataFrame, key: list[str], version: list[str]) -> DataFrame:
    """One row per key: all columns of the row with the greatest ``version``."""
    others = [c for c in df.columns if c not in key]
    g = df.groupBy(*key).agg(F.max_by(F.struct(*others), F.struct(*version)).alias("__row"))
    return g.select(*key, "__row.*").select(*df.columns)


def merge(current: DataFrame | None, incoming: DataFrame, key: list[str], version: list[str]) -> DataFrame:
    """Merge ``incoming`` rows into the ``current`` table by ``key``; an older
    version never replaces a newer one."""
    rows = incoming if current is None else current.unionByName(incoming)
    return latest_per_key(rows, key, version)


def order_day(order_date) -> "F.Column":
    """The order date as a DATE (free-form text read month-first), null when
    the text is not a date."""
    return X.parse_date_text(order_date)


def late_arrivals(export: DataFrame, days: int = 30) -> DataFrame:
    """Per export file: dated lines, lines loaded more than ``days`` after
    their order date, and the largest lateness in days."""
    d = order_day(F.col("order_date"))
    lateness = F.datediff(F.to_date("loaded_at"), d)
    t = export.where(d.isNotNull()).select("source_file", lateness.alias("late"))
    return t.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("dated_lines"), F.count_if(F.col("late") > days).alias("late_lines"),
        F.max("late").cast("int").alias("max_lateness_days"))


def daily_totals(export: DataFrame) -> DataFrame:
    """Lines, lines with an amount and total parsed amount per order day."""
    amount = X.parse_currency("amount")
    t = export.select(order_day(F.col("order_date")).alias("order_day"), amount.alias("amount")).where(
        F.col("order_day").isNotNull())
    return t.groupBy("order_day").agg(F.count(F.lit(1)).alias("lines"),
                                      F.count("amount").alias("amount_lines"),
                                      F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"))
