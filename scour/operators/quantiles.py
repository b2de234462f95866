"""Exact quantiles and most frequent values of groups of any size.

The built-in exact percentile keeps every distinct value of a group in one task.
Here an approximate percentile first brackets each wanted rank. Values below a
bracket and above it are only counted, keeping the one next to it; values inside it are
counted per value. What meets in one place is a sliver of the group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Ranks are bracketed to within 1 / ACCURACY of the group.
ACCURACY = 10_000


def quantiles(df: DataFrame, keys: list[str], value: str, shares: dict[str, float], few: bool = False,
              count: str | None = None) -> DataFrame:
    """One row per group of ``keys`` with any value: the keys and, per entry of
    ``shares`` (output name -> share), the quantile with linear interpolation between
    neighbouring ranks. Nulls are left out; without keys there is one row, of nulls if
    there is no value. ``few`` says that the number of groups does not grow with the rows, as
    for one group per column: the values then stay where they are instead of meeting by group. ``count`` names a
    column with the number of values."""
    names = list(shares)
    rows = df.select(*keys, F.col(value).cast("double").alias("__v")).where(F.col("__v").isNotNull())
    reach = 1.5 / ACCURACY
    ends = [min(1.0, max(0.0, shares[n] + d)) for n in names for d in (-reach, reach)]
    around = rows.groupBy(*keys).agg(F.count("__v").alias("__n"), F.percentile_approx("__v", ends, ACCURACY).alias("__ends"))
    brackets = around.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)], "__n", F.posexplode(F.array(*[
        F.struct(F.get("__ends", F.lit(2 * i)).alias("low"), F.get("__ends", F.lit(2 * i + 1)).alias("high"),
                 ((F.col("__n") - 1) * F.lit(shares[n])).alias("rank")) for i, n in enumerate(names)])).alias("__q", "__b"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)], F.lit(True))
    if few or not keys:
        brackets = F.broadcast(brackets)
    v = F.col("__v")
    cell = F.when(v < F.col("__b.low"), F.lit(float("-inf"))).when(v > F.col("__b.high"), F.lit(float("inf"))).otherwise(v)
    counts = rows.join(brackets, same).groupBy(*keys, "__q", "__b.rank", cell.alias("__cell")).agg(
        F.count("__v").alias("__count"), F.when(F.col("__cell") == float("-inf"), F.max("__v")).otherwise(F.min("__v"))
        .alias("__nearest"))
    upto = F.sum("__count").over(W.partitionBy(*keys, "__q").orderBy("__cell"))
    ranked = counts.withColumn("__upto", upto)
    at = lambda rank: F.min(F.when(F.col("__upto") > rank, F.col("__nearest")))
    low, high = F.floor("rank"), F.ceil("rank")
    found = ranked.groupBy(*keys, "__q").agg(at(low).alias("a"), at(high).alias("b"), F.first(F.col("rank") - low).alias("part"),
                                            F.sum("__count").alias("__n"))
    exact = found.withColumn("__value", F.when(F.col("a") == F.col("b"), F.col("a")).otherwise(
        F.col("a") + F.col("part") * (F.col("b") - F.col("a"))))
    size = [F.max("__n").alias(count)] if count else []
    return exact.groupBy(*keys).agg(*size, *[F.max(F.when(F.col("__q") == i, F.col("__value"))).alias(n) for i, n in enumerate(names)])


def most_frequent(df: DataFrame, value: str) -> DataFrame:
    """One row: the most frequent present ``value``, of equally frequent ones the smallest."""
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    return counts.agg(F.min_by(value, F.struct(-F.col("__n"), F.col(value))).alias(value))
