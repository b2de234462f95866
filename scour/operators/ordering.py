"""Order-dependent primitives that never put a whole group into one task.

A window ``partitionBy(g).orderBy(o)`` sends every row of group ``g`` to one
task; when one group holds a third of the table that task is the job. The
helpers here range-partition on (group, order) instead, work inside each range
partition, and stitch partitions together with a small table of per-partition
totals (the distributed form of ``zipWithIndex``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from scour.session import shared_dir


def running_sums(df: DataFrame, group_cols: list[str], order_cols: list, weights: dict[str, Column],
                 tie_break: bool = True) -> DataFrame:
    """Add, per entry of ``weights`` (output name -> whole number), the inclusive running
    sum within each group, in ``order_cols`` order.

    Rows that tie on the order columns are ordered by a per-row id, unless ``tie_break`` is
    off. Works by range partitioning on (group, order, id): each range partition computes
    local running sums; the per-(partition, group) totals (at most partitions + groups rows)
    give every partition its carry-in. The partition-tagged rows are checkpointed so both
    uses agree on the partition ids."""
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    number = {out: f"__w{i}" for i, out in enumerate(weights)}
    t = df.withColumns({number[out]: w.cast("long") for out, w in weights.items()})
    if tie_break:
        t = t.withColumn("__rid", F.monotonically_increasing_id())
        order_exprs = order_exprs + [F.col("__rid")]
    keys = [F.col(c) for c in group_cols] + order_exprs
    # No fixed partition count: adaptive execution coalesces the range shuffle
    # into contiguous ranges, few for small inputs and many for large ones.
    r = t.repartitionByRange(*keys).withColumn("__pid", F.spark_partition_id())
    # Both the local sums and the per-partition totals must see the same
    # partition ids; a recomputed range partitioning may sample other bounds,
    # so the tagged rows are written once to the shared checkpoint folder.
    shared_dir(df.sparkSession)
    r = r.checkpoint(eager=True)
    upto = W.partitionBy("__pid", *group_cols).orderBy(*order_exprs).rowsBetween(W.unboundedPreceding, W.currentRow)
    local = r.withColumns({f"__local{w}": F.sum(w).over(upto) for w in number.values()})
    totals = r.groupBy("__pid", *group_cols).agg(*[F.sum(w).alias(f"__total{w}") for w in number.values()])
    earlier = W.partitionBy(*group_cols).orderBy("__pid").rowsBetween(W.unboundedPreceding, -1)
    carry = totals.select("__pid", *group_cols, *[
        F.coalesce(F.sum(f"__total{w}").over(earlier), F.lit(0)).alias(f"__carry{w}") for w in number.values()])
    joined = local.join(carry, on=["__pid", *group_cols], how="inner")
    return joined.select(*[c for c in df.columns if c not in weights],
                         *[(F.col(f"__carry{w}") + F.col(f"__local{w}")).alias(out) for out, w in number.items()])


def running_sum(df: DataFrame, group_cols: list[str], order_cols: list, weight: Column | None = None,
                out: str = "running", tie_break: bool = True) -> DataFrame:
    """One running sum, see ``running_sums``. With the default weight of 1 it is the
    1-based position of each row in its group."""
    return running_sums(df, group_cols, order_cols, {out: F.lit(1) if weight is None else weight}, tie_break)


def average_ranks(df: DataFrame, group_cols: list[str], value_col: str, out: str = "rank") -> DataFrame:
    """Rank table of ``value_col`` within each group: one row per (group, value)
    with ``count`` and ``out`` = its average rank (1 = smallest, ties share the
    mean of their positions). Values are first counted, so a value repeated
    billions of times is one row."""
    counts = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("count"))
    ranked = running_sum(counts, group_cols, [value_col], F.col("count"), out="__cum", tie_break=False)
    return ranked.withColumn(out, F.col("__cum") - (F.col("count") - 1) / 2.0).drop("__cum")


def rank_rows(df: DataFrame, order_cols: list, out: str = "rank") -> DataFrame:
    """1-based rank over the whole DataFrame in ``order_cols`` order (ties by
    the order columns must be broken by the caller)."""
    return running_sum(df, [], order_cols, None, out=out, tie_break=True).withColumn(
        out, F.col(out).cast("int"))


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list, k: int,
                    out: str = "rank", buckets: int = 16) -> DataFrame:
    """The first ``k`` rows of every group in ``order_cols`` order, numbered
    1..k in ``out``. A group is first split into ``buckets`` salted parts and
    each part keeps only its own first ``k`` rows, so the final per-group
    window sees at most ``buckets * k`` rows however large the group is."""
    order_exprs = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    t = df.withColumn("__salt", salt)
    local = t.withColumn("__r", F.row_number().over(
        W.partitionBy(*group_cols, "__salt").orderBy(*order_exprs))).where(F.col("__r") <= k)
    final = local.withColumn(out, F.row_number().over(
        W.partitionBy(*group_cols).orderBy(*order_exprs)))
    return final.where(F.col(out) <= k).drop("__salt", "__r").withColumn(out, F.col(out).cast("int"))
