"""Quality checks of the cleaning stage.

Count-type checks (missing values, white space, mis-decoded text, currency
text, ambiguous-date gates) are fused into single aggregates over all columns;
outlier checks need bounds first, so they take one aggregate for the bounds
and one for the counts (the one-row bounds table is broadcast). Duplicates are
found with a grouped aggregate (partial aggregation keeps a hot group cheap)
and a join of each row to its group's first row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from scour.functions import text as X
from scour.operators.profile import digest, long_cells, present, string_columns
from scour.operators.quantiles import quantiles
from scour.session import stored


def column_checks(df: DataFrame) -> DataFrame:
    """Per column, from one grouped aggregate over the long cell table: rows,
    non-null and missing values (NaN counts as missing), and for string
    columns the values with edge white space, mis-decoded text, currency text
    and a leading date. The code for each check exists once, not per column."""
    cells = long_cells(df, all_texts=False)
    v = F.col("text")
    return cells.groupBy("column_name", "ordinal", "kind").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("missing")).alias("non_null"),
        F.count_if("missing").alias("missing_count"),
        F.count_if(X.has_edge_space(v)).alias("whitespace"),
        F.count_if(X.has_mojibake(v)).alias("mojibake"),
        F.count_if(X.is_currency_text(v)).alias("currency"),
        F.count_if(X.figure_like(v, "|".join(X.CHECK_DATE_PREFIXES))).alias("dated"))


def missing_values(df: DataFrame) -> DataFrame:
    """Missing values per column (null, or NaN in floating columns); severity
    critical above 50% of rows, warning above 10%, else info."""
    pct = F.lit(100.0) * F.col("missing_count") / F.col("rows")
    return column_checks(df).where(F.col("missing_count") > 0).select(
        "column_name", "missing_count", pct.alias("missing_pct"),
        F.when(pct > 50, "critical").when(pct > 10, "warning").otherwise("info").alias("severity"))


def whitespace_issues(df: DataFrame) -> DataFrame:
    """Values whose first or last character is Unicode white space, per string column."""
    return column_checks(df).where(F.col("whitespace") > 0).select(
        "column_name", F.col("whitespace").alias("affected_count"))


def encoding_issues(df: DataFrame) -> DataFrame:
    """Values showing UTF-8 text mis-read as a single-byte encoding, per string column."""
    return column_checks(df).where(F.col("mojibake") > 0).select(
        "column_name", F.col("mojibake").alias("affected_count"))


def currency_values(df: DataFrame) -> DataFrame:
    """Per string column: non-null values, values that look like money with a
    currency symbol, and whether at least half of them do."""
    c = column_checks(df).where(F.col("kind") == "string")
    return c.select("column_name", F.col("non_null").alias("non_null_count"),
                    F.col("currency").alias("matching_count"),
                    ((F.col("non_null") > 0) & (F.col("currency") >= 0.5 * F.col("non_null"))).alias("flagged"))


def ambiguous_dates(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rows whose value could be read month/day or day/month, in string columns
    where at least half of the non-null values start like a date. Every such
    row is listed (keys, column, original value)."""
    cols = string_columns(df)
    gate = column_checks(df).where((F.col("kind") == "string") & (F.col("non_null") > 0)
                                   & (F.col("dated") >= 0.5 * F.col("non_null"))).select("column_name")
    long = df.select(*key_cols, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("x")
    ).select(*key_cols, "x.*").where(X.is_ambiguous_date(F.col("value")))
    # the gate table has one row per string column: broadcasting it is bounded by the schema
    return long.join(F.broadcast(gate), "column_name").select(*key_cols, "column_name", "value")


def _number() -> Column:
    """Value of a long cell read as a number: text only if it is a plain decimal number."""
    text = F.col("text")
    return F.when(F.col("kind") == "string", F.when(X.figure_like(text, X.PADDED_DECIMAL_RE, lambda x: x), X.trim_space(text).try_cast("double"))).otherwise(F.col("number"))


def numeric_cells(df: DataFrame) -> DataFrame:
    """(column_name, value) for the checked numeric columns: integer and
    floating columns (NaN as null) and string columns whose trimmed values are
    plain decimal numbers; other values are dropped."""
    cells = long_cells(df, all_texts=False).where(F.col("kind").isin("integer", "floating", "decimal", "string"))
    return cells.select("column_name", _number().alias("value")).where(F.col("value").isNotNull())


def _outliers(values: DataFrame, bounds: DataFrame) -> DataFrame:
    """Count values strictly outside each column's bounds (bounds table: one
    row per column, broadcast)."""
    j = values.join(F.broadcast(bounds), "column_name")
    counts = j.groupBy("column_name").agg(F.count_if(
        (F.col("value") < F.col("lower_bound")) | (F.col("value") > F.col("upper_bound"))).alias("outlier_count"))
    return bounds.join(counts, "column_name").where(F.col("outlier_count") > 0).select(
        "column_name", "lower_bound", "upper_bound", "outlier_count")


def outliers_iqr(df: DataFrame, factor: float = 1.5, min_values: int = 10) -> DataFrame:
    """Per checked numeric column with at least ``min_values`` values: fences
    q1 - f*IQR and q3 + f*IQR (linear-interpolation quartiles) and the number
    of values strictly outside; only columns with outliers are returned.

    Quartiles and counts read the values several times, so they are taken out of the table once."""
    values = stored(numeric_cells(df), "numeric_cells")
    b = quantiles(values, ["column_name"], "value", {"q1": 0.25, "q3": 0.75}, few=True, count="n")
    iqr = F.col("q3") - F.col("q1")
    bounds = b.where(F.col("n") >= min_values).select(
        "column_name", (F.col("q1") - factor * iqr).alias("lower_bound"),
        (F.col("q3") + factor * iqr).alias("upper_bound"))
    return _outliers(values, bounds)


def outliers_zscore(df: DataFrame, threshold: float = 3.0, min_values: int = 10) -> DataFrame:
    """Per checked numeric column: mean +- threshold x sample std and the number
    of values farther than that; columns with a zero std are skipped."""
    values = numeric_cells(df)
    b = values.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                                          F.stddev_samp("value").alias("s"))
    bounds = b.where((F.col("n") >= min_values) & (F.col("s") > 0)).select(
        "column_name", (F.col("mean") - threshold * F.col("s")).alias("lower_bound"),
        (F.col("mean") + threshold * F.col("s")).alias("upper_bound"))
    # |v - mean| / s > t  <=>  v outside (mean - t s, mean + t s)
    return _outliers(values, bounds)


def column_name_issues(df: DataFrame) -> list[str]:
    """Names that break the ^[a-z][a-z0-9_]*$ rule (schema metadata, checked on the driver)."""
    import re
    return [c for c in df.columns if not re.match(r"^[a-z][a-z0-9_]*$", c)]


# ------------------------------------------------------------- duplicates ---

def first_of_groups(df: DataFrame, content: list[str], order: list[str], keep: list[str]) -> DataFrame:
    """One row per distinct content (nulls equal, NaN equal): the content plus
    the ``keep`` columns of the group's first row by ``order``. A grouped
    aggregate with ``min_by``, so a hot group is pre-aggregated map-side."""
    return df.groupBy(*content).agg(
        F.min_by(F.struct(*keep), F.struct(*order)).alias("__first")).select(*content, "__first.*")


def mark_first_rows(df: DataFrame, content: list[str], order: list[str], keep: list[str]) -> DataFrame:
    """Every row of ``df`` with ``__is_first`` (exactly one row per content
    group is first: the smallest by ``order``; of rows that agree in content and
    order, any one) and ``first_<k>`` for the ``keep`` columns of its group's first row.

    Only values of the rows decide, so the result does not depend on the order in which
    rows are read. Copies of one line are numbered among themselves, which are few. The
    first rows are found by a grouped ``min_by`` aggregate and joined back to all rows on
    the content's digest; adaptive execution splits a hot content group across tasks in that join."""
    return _with_first_rows(df.withColumn("__content", digest(content)), order, keep)


def _with_first_rows(marked: DataFrame, order: list[str], keep: list[str]) -> DataFrame:
    """See ``mark_first_rows``; ``marked`` has the digest of each row's content as __content."""
    base = marked.withColumn("__copy", F.row_number().over(W.partitionBy(*order, "__content").orderBy(*order)))
    firsts = marked.groupBy("__content").agg(
        F.min_by(F.struct(F.struct(*keep).alias("keep"), F.struct(*order).alias("line")), F.struct(*order)).alias("__first"))
    j = base.alias("l").join(firsts.alias("r"), (F.col("l.__content.a") == F.col("r.__content.a"))
                             & (F.col("l.__content.b") == F.col("r.__content.b")))
    same_line = F.struct(*[F.col(f"l.{c}") for c in order]).eqNullSafe(F.col("r.__first.line"))
    return j.select(*[F.col(f"l.{c}") for c in marked.columns if c != "__content"], (same_line & (F.col("l.__copy") == 1)).alias("__is_first"),
                    *[F.col(f"r.__first.keep.{k}").alias(f"first_{k}") for k in keep])


def dedup(df: DataFrame, content: list[str], order: list[str], keep: str | bool = "first") -> DataFrame:
    """Remove repeated contents keeping the first or last row by ``order``, or
    none of a repeated group (``keep`` = 'none' or False). 'first'/'last' are
    grouped aggregates; 'none' keeps contents seen once."""
    others = [c for c in df.columns if c not in content]
    if keep in ("first", "last"):
        pick = F.min_by if keep == "first" else F.max_by
        g = df.groupBy(*content).agg(pick(F.struct(*others), F.struct(*order)).alias("__row"))
        return g.select(*content, "__row.*").select(*df.columns)
    if keep in ("none", False):
        counts = df.groupBy(*content).agg(F.count(F.lit(1)).alias("__n"), F.first(F.struct(*others)).alias("__row"))
        return counts.where(F.col("__n") == 1).select(*content, "__row.*").select(*df.columns)
    raise ValueError("keep must be 'first', 'last' or 'none'")


def duplicate_groups(df: DataFrame, content: list[str], order: list[str]) -> DataFrame:
    """Contents found in two rows or more: file and line of the first row by ``order``,
    number of rows, first and last load, and the files involved in name order."""
    g = df.groupBy(*content).agg(
        F.min_by(F.struct("source_file", "row_no"), F.struct(*order)).alias("first"),
        F.count(F.lit(1)).alias("group_size"), F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"), F.array_sort(F.collect_set("source_file")).alias("source_files"))
    return g.where(F.col("group_size") > 1).select(
        F.col("first.source_file").alias("first_source_file"), F.col("first.row_no").alias("first_row_no"), "group_size",
        "first_loaded_at", "last_loaded_at", F.size("source_files").cast("long").alias("file_count"), "source_files")


def file_quality(export: DataFrame) -> DataFrame:
    """Per export file: lines, missing cells, text cells with edge white space or
    mis-decoded text, amounts that are no money and order dates that are no date. Counts
    only, so that it also runs on a stream."""
    cells = F.array(*[present(export, c).cast("string") for c in export.columns])
    texts = F.array(*string_columns(export))
    among = lambda values, test: F.size(F.filter(values, lambda v: F.coalesce(test(v), F.lit(False))))
    unread = lambda c, parse: (F.col(c).isNotNull() & parse(c).isNull()).cast("int")
    marked = export.select(
        "source_file", among(cells, lambda v: v.isNull()).alias("missing_values"),
        among(texts, X.has_edge_space).alias("padded_values"), among(texts, X.has_mojibake).alias("misread_values"),
        unread("amount", X.parse_currency).alias("unread_amounts"),
        unread("order_date", X.parse_date_text).alias("unread_dates"))
    return marked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), *[F.sum(c).alias(c) for c in marked.columns[1:]])


def require_columns(df: DataFrame, columns: list[str]) -> None:
    """Raise ``ValueError`` naming the columns ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")


def repeated_rows(df: DataFrame, content: list[str], order: list[str], keys: list[str]) -> DataFrame:
    """Rows that repeat an earlier row's content (a group of n rows gives n-1): their ``keys`` and
    ``order`` columns and, as first_<key>, the keys of their group's first row.

    Digests are counted first. Only rows whose content occurs again are then ordered and
    compared, so the work beyond the count follows the number of repeats."""
    lines = df.select(*dict.fromkeys([*keys, *order]), digest(content).alias("__content"))
    parts = [F.col("__content.a").alias("__a"), F.col("__content.b").alias("__b")]
    again = lines.select(*parts).groupBy("__a", "__b").agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").drop("__n")
    repeated = stored(lines.select("*", *parts).join(again, ["__a", "__b"], "left_semi").drop("__a", "__b"), "repeated_lines")
    marked = _with_first_rows(repeated, order, keys)
    return marked.where(~F.col("__is_first")).drop("__is_first")


def duplicate_rows(df: DataFrame, content: list[str], order: list[str], keys: list[str]) -> DataFrame:
    """``repeated_rows`` with only the ``keys`` of the duplicate and of its group's first row."""
    return repeated_rows(df, content, order, keys).select(*keys, *[f"first_{k}" for k in keys])


ISSUE_COLUMNS = ["issue_type", "column_name", "severity", "affected_count", "auto_fixable"]


def _issues(df: DataFrame, issue: str, severity, count_col: str, fixable: bool) -> DataFrame:
    sev = F.col(severity) if severity in df.columns else F.lit(severity)
    return df.select(F.lit(issue).alias("issue_type"), F.col("column_name").cast("string"),
                     sev.alias("severity"), F.col(count_col).cast("long").alias("affected_count"),
                     F.lit(fixable).alias("auto_fixable"))


def _local(spark, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def all_issues(df: DataFrame, content: list[str], order: list[str], keys: list[str],
               duplicate_count: int | None = None, outliers: DataFrame | None = None) -> DataFrame:
    """All checks combined into one issue table (type, column, severity,
    affected rows, whether the cleaning job fixes it automatically).

    The per-column counts are computed once and read on the driver (one row
    per column, so its size is set by the schema, not the data); the missing,
    white-space, encoding, currency and date-gate parts are derived from that
    small table, and the ambiguous-date scan unpivots only the columns that
    passed the gate. ``duplicate_count`` reuses a count of repeated contents
    already known (the table profile's), saving the duplicate join; ``outliers`` reuses a
    result of ``outliers_iqr``."""
    spark = df.sparkSession
    summary = column_checks(df).collect()
    rows = []
    for r in summary:
        if r.missing_count > 0:
            p = 100.0 * r.missing_count / r.rows
            rows.append(("missing_values", r.column_name,
                         "critical" if p > 50 else "warning" if p > 10 else "info", r.missing_count, False))
        if r.kind == "string":
            if r.non_null > 0 and r.currency >= 0.5 * r.non_null:
                rows.append(("currency_values", r.column_name, "info", r.currency, True))
            if r.whitespace > 0:
                rows.append(("whitespace", r.column_name, "info", r.whitespace, True))
            if r.mojibake > 0:
                rows.append(("encoding_issues", r.column_name, "warning", r.mojibake, True))
    rows += [("non_snake_case", c, "info", 0, True) for c in column_name_issues(df)]
    gated = [r.column_name for r in summary
             if r.kind == "string" and r.non_null > 0 and r.dated >= 0.5 * r.non_null]
    schema = "issue_type string, column_name string, severity string, affected_count bigint, auto_fixable boolean"
    parts = [_local(spark, rows, schema)]
    if duplicate_count is None:
        # every row of a group but its first is a repeat
        dups = df.groupBy(digest(content)).agg(F.count(F.lit(1)).alias("size")).agg(
            F.sum(F.col("size") - 1).alias("n")).where(F.col("n") > 0)
        parts.append(_issues(dups.select(F.lit(None).cast("string").alias("column_name"), "n"),
                             "duplicate_rows", "warning", "n", False))
    elif duplicate_count > 0:
        parts.append(_local(spark, [("duplicate_rows", None, "warning", duplicate_count, False)], schema))
    if gated:
        long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                             for c in gated])).alias("x")).select("x.*")
        dates = long.where(X.is_ambiguous_date(F.col("value"))).groupBy("column_name").agg(
            F.count(F.lit(1)).alias("n"))
        parts.append(_issues(dates, "inconsistent_dates", "warning", "n", False))
    parts.append(_issues(outliers_iqr(df) if outliers is None else outliers, "outliers", "warning", "outlier_count", False))
    return reduce(DataFrame.unionByName, parts)


def issue_rows(df: DataFrame, issues: DataFrame, outliers: DataFrame, content: list[str], order: list[str],
               keys: list[str]) -> DataFrame:
    """Every row and value that an issue of ``all_issues`` counts: issue_type, column_name, severity,
    ``keys``, and the value at fault as text_value (text columns, as stored) or number_value (numeric columns).
    ``outliers`` has the bounds that the issues were found with.

    One scan finds all of them: a cell meets the issues of its column and is kept for those whose
    test it fails. The issue table has a few rows per column, so it is broadcast."""
    found = issues.select("issue_type", "column_name", "severity").join(
        outliers.select("column_name", "lower_bound", "upper_bound"), "column_name", "left")
    text, number = F.col("text"), _number()
    tests = {"missing_values": F.col("missing"), "inconsistent_dates": X.is_ambiguous_date(text), "currency_values": X.is_currency_text(text),
             "whitespace": X.has_edge_space(text), "encoding_issues": X.has_mojibake(text),
             "outliers": (number < F.col("lower_bound")) | (number > F.col("upper_bound"))}
    at_fault = reduce(lambda rest, issue: F.when(F.col("issue_type") == issue, tests[issue]).otherwise(rest), tests, F.lit(False))
    cells = long_cells(df, keys, all_texts=False).join(F.broadcast(found), "column_name").where(at_fault).select(
        "issue_type", "column_name", "severity", *keys, text.alias("text_value"),
        F.col("number").alias("number_value"))
    none = F.lit(None)
    repeats = duplicate_rows(df, content, order, keys).select(
        F.lit("duplicate_rows").alias("issue_type"), none.cast("string").alias("column_name"), F.lit("warning").alias("severity"),
        *keys, none.cast("string").alias("text_value"), none.cast("double").alias("number_value"))
    return cells.union(repeats)


# Neighbouring numbers that are ranked together.
RANGE_BLOCK = 100_000


def line_ranges(rows: DataFrame, group: list[str], number: str) -> DataFrame:
    """Whole numbers of each group as compact ranges ('2-4, 7, 9-10'): the group, row_count and ranges.

    Consecutive numbers share their difference to their rank. Ranks are taken within blocks of
    RANGE_BLOCK numbers, so that no large group is sorted in one task; ranges that meet where two
    blocks do are then joined. The ranges of a group are few compared with its rows, and only they
    are put together."""
    ranked = rows.select(*group, number, F.floor(F.col(number) / RANGE_BLOCK).alias("block"))
    rank = F.dense_rank().over(W.partitionBy(*group, "block").orderBy(number))
    pieces = ranked.withColumn("rank", rank).groupBy(*group, "block", (F.col(number) - F.col("rank")).alias("g")).agg(
        F.min(number).alias("a"), F.max(number).alias("b"))
    in_order = W.partitionBy(*group).orderBy("a")
    new = pieces.withColumn("new", F.when(F.col("a") == F.lag("b").over(in_order) + 1, 0).otherwise(1))
    runs = new.withColumn("run", F.sum("new").over(in_order)).groupBy(*group, "run").agg(F.min("a").alias("a"), F.max("b").alias("b"))
    text = F.when(F.col("b") > F.col("a"), F.concat_ws("-", F.col("a"), F.col("b"))).otherwise(F.col("a").cast("string"))
    return runs.groupBy(*group).agg(F.sum(F.col("b") - F.col("a") + 1).alias("row_count"), F.array_sort(F.collect_list(F.struct("a", text.alias("t")))).alias("parts")).select(
        *group, "row_count", F.array_join(F.transform("parts", lambda p: p["t"]), ", ").alias("ranges"))


def severity_totals(issues: DataFrame) -> DataFrame:
    """Issues and affected rows per severity."""
    return issues.groupBy("severity").agg(F.count(F.lit(1)).alias("issues"),
                                          F.sum("affected_count").alias("affected_rows"))
