"""How strongly categories go together: contingency tables of category columns with Cramer's V."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scour.functions.stats import chi_squared_tail

PAIR = ["column1", "column2"]


def category_associations(df: DataFrame, columns: list[str]) -> DataFrame:
    """For each pair of text ``columns``, over the rows that have both: one row per combination of their values, with
    the rows that have both (observed) and the number to expect if the columns were independent. Repeated on all rows
    of a pair: cramers_v, from 0 (independent) to 1, and the p-value of the chi-squared test.

    Rows are counted once per combination; all that follows works on these counts."""
    pairs = F.array(*[F.struct(F.lit(a).alias("column1"), F.col(a).alias("value1"), F.lit(b).alias("column2"), F.col(b).alias("value2"))
                      for a, b in combinations(columns, 2)])
    seen = df.groupBy(*columns).agg(F.count("*").alias("n")).select("n", F.explode(pairs).alias("pair")).select("n", "pair.*").where(
        "value1 IS NOT NULL AND value2 IS NOT NULL").groupBy(*PAIR, "value1", "value2").agg(F.sum("n").alias("observed"))
    of = lambda value: seen.groupBy(*PAIR, value).agg(F.sum("observed").alias(f"n_{value}"))
    # the values of one column meet those of the other, because combinations without rows count too
    cells = of("value1").join(of("value2"), PAIR).join(seen, [*PAIR, "value1", "value2"], "left").withColumn(
        "observed", F.coalesce("observed", F.lit(0)))
    sizes = seen.groupBy(*PAIR).agg(F.sum("observed").alias("n"), F.count_distinct("value1").alias("k1"), F.count_distinct("value2").alias("k2"))
    cells = cells.join(sizes, PAIR).withColumn("expected", F.col("n_value1") * F.col("n_value2") / F.col("n"))
    k = F.least("k1", "k2")
    strength = cells.groupBy(*PAIR, "n", "k1", "k2").agg(F.sum((F.col("observed") - F.col("expected")) ** 2 / F.col("expected")).alias("x")).select(
        *PAIR, F.when(k > 1, F.sqrt(F.col("x") / (F.col("n") * (k - 1)))).otherwise(0.0).alias("cramers_v"),
        F.when(k > 1, chi_squared_tail("x", (F.col("k1") - 1) * (F.col("k2") - 1))).otherwise(1.0).alias("p_value"))
    return cells.join(strength, PAIR).select("column1", "value1", "column2", "value2", "observed", "expected", "cramers_v", "p_value")
