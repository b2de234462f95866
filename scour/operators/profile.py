"""Column profiles and the three semantic type classifiers.

All per-column facts come from one aggregate over the table (counts, distinct
values, how many values look like booleans, dates or numbers, numeric and
length statistics), reshaped to one row per column. The classifiers are
``CASE`` expressions over that small table, so classifying a table costs a
single scan however many classifiers run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scour.functions import text as X
from scour.operators.quantiles import quantiles

_INTEGER = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType)
_TEMPORAL = (T.DateType, T.TimestampType, T.TimestampNTZType)


def kind_of(dt: T.DataType) -> str:
    """Storage kind of a Spark type: integer, floating, decimal, temporal,
    boolean, string or other."""
    if isinstance(dt, _INTEGER):
        return "integer"
    if isinstance(dt, _FLOATING):
        return "floating"
    if isinstance(dt, T.DecimalType):
        return "decimal"
    if isinstance(dt, _TEMPORAL):
        return "temporal"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if isinstance(dt, T.StringType):
        return "string"
    return "other"


def column_kinds(df: DataFrame) -> list[tuple[str, int, str]]:
    """(name, ordinal from 1, storage kind) for every column, in table order."""
    return [(f.name, i, kind_of(f.dataType)) for i, f in enumerate(df.schema.fields, start=1)]


def present(df: DataFrame, name: str) -> Column:
    """The column with NaN read as null for floating columns."""
    c = F.col(name)
    if kind_of(df.schema[name].dataType) == "floating":
        return F.nanvl(c, F.lit(None).cast("double"))
    return c


def string_columns(df: DataFrame) -> list[str]:
    return [n for n, _, k in column_kinds(df) if k == "string"]


def numeric_columns(df: DataFrame) -> list[str]:
    return [n for n, _, k in column_kinds(df) if k in ("integer", "floating", "decimal")]


_FACT_FIELDS = [
    ("column_name", T.StringType()), ("ordinal", T.IntegerType()), ("kind", T.StringType()),
    ("rows", T.LongType()), ("non_null", T.LongType()), ("distinct_count", T.LongType()),
    ("n_bool", T.LongType()), ("n_dp1", T.LongType()), ("n_dp2", T.LongType()),
    ("n_dp3", T.LongType()), ("n_float", T.LongType()), ("n_date", T.LongType()),
    ("n_anum", T.LongType()),
    ("num_min", T.DoubleType()), ("num_max", T.DoubleType()), ("num_mean", T.DoubleType()),
    ("num_median", T.DoubleType()), ("num_std", T.DoubleType()), ("num_count", T.LongType()),
    ("len_min", T.LongType()), ("len_max", T.LongType()), ("len_mean", T.DoubleType()),
]


def _null(t: T.DataType) -> Column:
    return F.lit(None).cast(t)


def digest(cols: list[str]) -> Column:
    """128-bit digest of the values of ``cols``: equal for rows that are equal in all of them (nulls equal,
    NaN equal). Comparing whole rows by it moves two numbers per row instead of the row."""
    # the hash passes over nulls, so where they are is hashed too
    values = [*map(F.col, cols), *[F.isnull(c) for c in cols]]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def long_cells(df: DataFrame, keys: list[str] = (), all_texts: bool = True) -> DataFrame:
    """Every cell as (``keys``, column_name, ordinal, kind, missing, text, number): text is the
    value as a string (NaN read as null), number the value of numeric columns. Without
    ``all_texts`` only text columns have a text, which saves writing out numbers and times.
    Evaluating per-column facts on this long form keeps one copy of each
    expression in the generated code however wide the table is. What is the same for a whole
    column is looked up by its position, which keeps the code for each column short."""
    cells = []
    kinds = column_kinds(df)
    for name, _, kind in kinds:
        v = present(df, name)
        num = v.cast("double") if kind in ("integer", "floating", "decimal") else _null(T.DoubleType())
        text = v.cast("string") if all_texts or kind == "string" else _null(T.StringType())
        cells.append(F.struct(v.isNull().alias("missing"), text.alias("text"), num.alias("number")))
    return df.select(*keys, F.posexplode(F.array(*cells)).alias("__at", "__cell")).select(
        *keys, *[by_position(values).alias(out) for out, values in zip(("column_name", "ordinal", "kind"), zip(*kinds))], "__cell.*")


def by_position(values) -> Column:
    """The entry of ``values`` for the position that ``posexplode`` gave as __at."""
    return F.get(F.array(*map(F.lit, values)), F.col("__at"))


def _text_tests(v: Column) -> dict[str, Column]:
    """What the classifiers ask of a text value: does it read as a boolean, a date or a number?"""
    bare, bare_percent = X.strip_number_text, lambda x: X.strip_number_text(x, percent=True)
    return {"n_bool": F.lower(X.trim_space(v)).isin(X.BOOLEAN_WORDS),
            **{f"n_dp{i}": X.figure_like(v, p) for i, p in enumerate(X.CLEANING_DATE_PREFIXES, start=1)},
            "n_float": X.figure_like(v, X.DECIMAL_RE, bare) | bare(v).rlike(X.FLOAT_WORDS_RE), "n_date": X.parse_date_text(v).isNotNull(),
            "n_anum": X.figure_like(v, X.DECIMAL_RE, bare_percent)}


def column_facts(df: DataFrame, exact_distinct: bool = True, numbers: bool = False) -> DataFrame:
    """One row per column with the facts every classifier and the profile
    need: rows, non-null and distinct values, how many values read as
    booleans, dates or numbers, and (with ``numbers``) numeric and length
    statistics. The exact distinct counts need every column's values counted; the
    tests then run on those counted values, so each distinct value is tested once."""
    cells = long_cells(df)
    v = F.col("text")
    is_str = F.col("kind") == "string"
    counted = cells.withColumn("n", F.lit(1))
    if exact_distinct:
        counted = cells.groupBy("column_name", "ordinal", "kind", "text").agg(F.count(F.lit(1)).alias("n"))
    total = lambda test: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0))
    facts = counted.groupBy("column_name", "ordinal", "kind").agg(
        F.sum("n").alias("rows"),
        total(v.isNotNull()).alias("non_null"),
        (F.count(v) if exact_distinct else F.approx_count_distinct(v, 0.02)).alias("distinct_count"),
        *[total(is_str & test).alias(name) for name, test in _text_tests(v).items()])
    if numbers:
        stripped = X.strip_number_text(v)
        num = F.when(is_str, F.when(X.is_decimal_text(stripped), stripped.try_cast("double"))).otherwise(
            F.col("number"))
        ln = F.when(is_str, F.length(v))
        measured = cells.groupBy("column_name").agg(
            F.min(num).alias("num_min"), F.max(num).alias("num_max"),
            F.round(F.avg(num), 2).alias("num_mean"),
            F.round(F.coalesce(F.stddev_samp(num), F.lit(0.0)), 2).alias("num_std"),
            F.count(num).alias("num_count"), F.min(ln).cast("long").alias("len_min"),
            F.max(ln).cast("long").alias("len_max"), F.round(F.avg(ln), 1).alias("len_mean"))
        medians = quantiles(cells.select("column_name", num.alias("value")), ["column_name"], "value", {"num_median": 0.5}, few=True)
        facts = facts.join(measured, "column_name").join(medians, "column_name", "left")
    return facts.select(*[(F.col(f) if f in facts.columns else _null(t)).cast(t).alias(f)
                          for f, t in _FACT_FIELDS]).orderBy("ordinal")


def text_facts(cells: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The facts that the classifiers need for many text columns at once, one per group of
    ``keys`` in a table of cells. Each distinct value is tested once and weighted by how
    often it occurs."""
    counted = cells.groupBy(*keys, F.col(value).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    v, n = F.col("__v"), F.col("__n")
    tests = {"non_null": v.isNotNull(), **_text_tests(v)}
    return counted.groupBy(*keys).agg(
        F.sum(n).alias("rows"), F.count(v).alias("distinct_count"),
        *[F.sum(F.when(test, n).otherwise(0)).alias(name) for name, test in tests.items()]).withColumn("kind", F.lit("string"))


def cleaning_type() -> Column:
    """Cleaning-stage type over a facts row: numeric, text, date, boolean or mixed."""
    k = F.col("kind")
    best_prefix = F.greatest(F.col("n_dp1"), F.col("n_dp2"), F.col("n_dp3"))
    return (F.when(k.isin("integer", "floating", "decimal"), "numeric")
            .when(k == "temporal", "date").when(k == "boolean", "boolean")
            .when(k != "string", "mixed")
            .when(F.col("non_null") == 0, "text")
            .when(F.col("n_bool") == F.col("non_null"), "boolean")
            .when(best_prefix >= 0.8 * F.col("non_null"), "date")
            .when(F.col("n_float") >= 0.8 * F.col("non_null"), "numeric")
            .otherwise("text"))


def analysis_type() -> Column:
    """Analysis-stage type: numeric, categorical, date, text, boolean or unknown."""
    k = F.col("kind")
    return (F.when(F.col("non_null") == 0, "unknown")
            .when(k == "temporal", "date").when(k == "boolean", "boolean")
            .when(k.isin("integer", "floating", "decimal"), "numeric")
            .when(k != "string", "unknown")
            .when(F.col("n_bool") == F.col("non_null"), "boolean")
            .when(F.col("n_date") == F.col("non_null"), "date")
            .when(F.col("n_anum") >= 0.8 * F.col("non_null"), "numeric")
            .when((F.col("distinct_count") / F.col("non_null") < 0.5)
                  | (F.col("distinct_count") <= 50), "categorical")
            .otherwise("text"))


def chart_class() -> Column:
    """Chart-stage class: numeric, categorical, datetime or text."""
    k = F.col("kind")
    return (F.when(k == "temporal", "datetime")
            .when((k == "string") & (F.col("n_date") == F.col("non_null"))
                  & (F.col("n_date") > 0.8 * F.col("rows")), "datetime")
            .when(k.isin("integer", "floating", "decimal", "boolean"), "numeric")
            .when((F.col("distinct_count") <= 20)
                  | (F.try_divide(F.col("distinct_count"), F.col("rows")) < 0.05), "categorical")
            .otherwise("text"))


def classify_cleaning(df: DataFrame) -> DataFrame:
    return column_facts(df).select("column_name", "ordinal", cleaning_type().alias("inferred_type"))


def classify_analysis(df: DataFrame) -> DataFrame:
    return column_facts(df).select("column_name", analysis_type().alias("inferred_type"),
                                   "distinct_count")


def classify_charts(df: DataFrame) -> DataFrame:
    return column_facts(df).select("column_name", chart_class().alias("chart_class"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Column profile: counts, exact distinct values, cleaning type, and the
    numbers that fit the type (numeric statistics or text lengths)."""
    facts = column_facts(df, numbers=True).withColumn("inferred_type", cleaning_type())
    is_num = F.col("inferred_type") == "numeric"
    is_text = F.col("inferred_type") == "text"
    has_num = is_num & (F.col("num_count") > 0)
    return facts.select(
        "column_name", F.col("rows").alias("total_count"),
        (F.col("rows") - F.col("non_null")).alias("missing_count"), "distinct_count",
        "inferred_type",
        *[F.when(has_num, F.col(c)).alias(c) for c in
          ("num_min", "num_max", "num_mean", "num_median", "num_std")],
        *[F.when(is_text, F.col(c)).alias(c) for c in ("len_min", "len_max", "len_mean")],
    )


def missing_cells(df: DataFrame) -> Column:
    """Aggregate: null cells plus NaN cells of floating columns."""
    total = F.lit(0).cast("long")
    for n, _, _k in column_kinds(df):
        total = total + F.count_if(present(df, n).isNull())
    return total


def profile_table(df: DataFrame, lineage: list[str]) -> DataFrame:
    """One-row table profile: rows, columns, repeated rows over all columns and
    over the content columns (all but ``lineage``), missing cells, names.

    Repeats are counted from digests by two grouped aggregates: distinct whole rows, then
    distinct contents among those (content is a subset of the row, so the
    second aggregate runs on the already-reduced table)."""
    content = [c for c in df.columns if c not in lineage]
    whole = df.select(digest(df.columns).alias("row"), digest(content).alias("content")).distinct()
    by_content = whole.select("content").distinct()
    base = df.agg(F.count(F.lit(1)).alias("rows"), missing_cells(df).alias("missing_cells"))
    d_whole = whole.agg(F.count(F.lit(1)).alias("distinct_rows"))
    d_content = by_content.agg(F.count(F.lit(1)).alias("distinct_contents"))
    return base.crossJoin(d_whole).crossJoin(d_content).select(
        "rows", F.lit(len(df.columns)).alias("columns"),
        (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        (F.col("rows") - F.col("distinct_contents")).alias("duplicate_content_rows"),
        "missing_cells",
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"))


def date_formats(df: DataFrame) -> DataFrame:
    """Date formats present in each string column and how many values use each."""
    cols = string_columns(df)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), X.date_format_label(c).alias("format"))
        for c in cols])).alias("x")).select("x.*")
    return (long.where(F.col("format").isNotNull())
            .groupBy("column_name", "format").agg(F.count(F.lit(1)).alias("value_count")))


DATE_NAME_WORDS = ["date", "time", "timestamp", "created", "updated"]


def date_column_scores(df: DataFrame) -> DataFrame:
    """Score every column as the table's date axis; exactly the best one (score
    above 0, ties to the lowest ordinal) is chosen.

    Text counts as a date as in ``analysis_type``: if all values are dates. That takes two counts
    per column, so one scan is enough and no value moves."""
    facts = long_cells(df, all_texts=False).groupBy("column_name", "ordinal", "kind").agg(
        F.count("text").alias("texts"), F.count(X.parse_date_text("text")).alias("dates"))
    all_dates = (F.col("texts") > 0) & (F.col("dates") == F.col("texts"))
    name = F.lower(F.col("column_name"))
    name_hit = F.lit(False)
    for w in DATE_NAME_WORDS:
        name_hit = name_hit | F.contains(name, F.lit(w))
    score = F.when(F.col("kind") == "temporal", 100).otherwise(
        F.when(name_hit, 30).otherwise(0) + F.when(all_dates, 50).otherwise(0))
    scored = facts.select("column_name", "ordinal", score.cast("int").alias("score"))
    best = scored.where(F.col("score") > 0).agg(
        F.min_by(F.col("ordinal"), F.struct(-F.col("score"), F.col("ordinal"))).alias("best"))
    return scored.crossJoin(best).select(
        "column_name", "ordinal", "score",
        F.coalesce(F.col("ordinal") == F.col("best"), F.lit(False)).alias("chosen"))


def distinct_counts_approx(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct non-null values per column (HyperLogLog++, relative
    standard deviation ``rsd``) with exact non-null counts; no value is shuffled."""
    structs = [F.struct(F.lit(n).alias("column_name"),
                        F.approx_count_distinct(present(df, n), rsd).alias("distinct_approx"),
                        F.count(present(df, n)).alias("non_null_count"))
               for n, _, _k in column_kinds(df)]
    return df.agg(F.array(*structs).alias("a")).select(F.inline("a"))


def describe_approx(df: DataFrame, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and median (Greenwald-Khanna sketches, rank error
    about 1/accuracy of the count) with exact count, min and max, in one pass."""
    structs = []
    for c in cols:
        v = present(df, c).cast("double")
        q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
        structs.append(F.struct(F.lit(c).alias("column_name"), F.count(v).alias("count"),
                                F.min(v).alias("min"), q[0].alias("q25"), q[1].alias("median"),
                                q[2].alias("q75"), F.max(v).alias("max")))
    return df.agg(F.array(*structs).alias("a")).select(F.inline("a"))


def dominant_values(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Most frequent value of each string column (ties to the smallest value),
    its count and share of the non-null values; dominant when the share > 0.9."""
    cols = cols if cols is not None else string_columns(df)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("x")).select("x.*").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    top = counts.groupBy("column_name").agg(
        F.min_by(F.struct("value", "n"), F.struct(-F.col("n"), F.col("value"))).alias("top"),
        F.sum("n").alias("total"))
    share = F.col("top.n") / F.col("total")
    return top.select("column_name", F.col("top.value").alias("top_value"),
                      F.col("top.n").alias("top_count"), share.alias("share"),
                      (share > 0.9).alias("dominant"))
