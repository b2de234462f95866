"""Cleaning-stage queries over the order export: profiles, classifiers,
quality checks and transforms, each a function of (spark, base_dir) that
returns a lazy DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.functions import text as X
from scour.operators import checks, clean, profile
from scour.plans import steps
from scour.sources.tables import EXPORT_CATEGORIES, EXPORT_LINEAGE, MONEY_COLUMNS, content_columns, read_table

# First row of a group of equal contents: earliest load, then file, then line.
FIRST_LOADED = ["loaded_at", "source_file", "row_no"]
KEYS = ["source_file", "row_no"]


def export(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_export")


# ------------------------------------------------------------- profiles ---

def profile_columns(spark, base_dir):
    return profile.profile_columns(export(spark, base_dir))


def profile_table(spark, base_dir):
    return profile.profile_table(export(spark, base_dir), EXPORT_LINEAGE)


def classify_cleaning(spark, base_dir):
    return profile.classify_cleaning(export(spark, base_dir))


def classify_analysis(spark, base_dir):
    return profile.classify_analysis(export(spark, base_dir))


def classify_charts(spark, base_dir):
    return profile.classify_charts(export(spark, base_dir))


def date_formats(spark, base_dir):
    return profile.date_formats(export(spark, base_dir))


def date_column_pick(spark, base_dir):
    return profile.date_column_scores(export(spark, base_dir))


def distinct_counts_approx(spark, base_dir):
    return profile.distinct_counts_approx(export(spark, base_dir))


def describe_approx(spark, base_dir):
    return profile.describe_approx(export(spark, base_dir), ["quantity", "unit_price", "discount"])


def dominant_value(spark, base_dir):
    return profile.dominant_values(export(spark, base_dir))


def value_counts(spark, base_dir):
    """Status values as typed, most frequent first (ties to the smaller value)."""
    from scour.operators.ordering import rank_rows
    df = export(spark, base_dir).where(F.col("status").isNotNull())
    counts = df.groupBy("status").agg(F.count(F.lit(1)).alias("rows"))
    return rank_rows(counts, [F.col("rows").desc(), F.col("status").asc()])


# --------------------------------------------------------------- checks ---

def check_missing(spark, base_dir):
    return checks.missing_values(export(spark, base_dir))


def check_whitespace(spark, base_dir):
    return checks.whitespace_issues(export(spark, base_dir))


def check_encoding(spark, base_dir):
    return checks.encoding_issues(export(spark, base_dir))


def check_currency(spark, base_dir):
    return checks.currency_values(export(spark, base_dir))


def check_dates(spark, base_dir):
    return checks.ambiguous_dates(export(spark, base_dir), KEYS)


def check_outliers_iqr(spark, base_dir):
    return checks.outliers_iqr(export(spark, base_dir), 1.5)


def check_outliers_zscore(spark, base_dir):
    return checks.outliers_zscore(export(spark, base_dir), 3.0)


def check_duplicates(spark, base_dir):
    df = export(spark, base_dir)
    return checks.repeated_rows(df, content_columns(df), FIRST_LOADED, KEYS).select(
        "source_file", "row_no", "loaded_at", "first_source_file", "first_row_no")


def duplicate_groups(spark, base_dir):
    """Groups of export lines with the same content, to judge how files are exported again."""
    df = export(spark, base_dir)
    return checks.duplicate_groups(df, content_columns(df), FIRST_LOADED)


def check_all(spark, base_dir):
    """All checks in one issue table; the table and its severity totals are written."""
    df = export(spark, base_dir)
    out = steps.write(spark, "check_all", {"issues": checks.all_issues(df, content_columns(df), FIRST_LOADED, KEYS)})
    issues = spark.read.parquet(f"{out}/issues")
    checks.severity_totals(issues).write.parquet(f"{out}/severity_totals")
    return issues


def row_ranges(spark, base_dir):
    """Ambiguous-date line numbers per file as compact ranges ('2-4, 7, 9-10')."""
    return checks.line_ranges(check_dates(spark, base_dir), ["source_file"], "row_no")


def issue_rows(spark, base_dir):
    """Worklist of all checks: every line that an issue affects, with the value at fault. The worklist, its
    issue table and the line numbers per issue and file are written."""
    df = export(spark, base_dir)
    content = content_columns(df)
    out = steps.write(spark, "issue_rows", {"outliers": checks.outliers_iqr(df)})
    outliers = spark.read.parquet(f"{out}/outliers")
    checks.all_issues(df, content, FIRST_LOADED, KEYS, outliers=outliers).write.parquet(f"{out}/issues")
    issues = spark.read.parquet(f"{out}/issues")
    checks.issue_rows(df, issues, outliers, content, FIRST_LOADED, KEYS).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    checks.line_ranges(rows.fillna("", ["column_name"]), ["issue_type", "column_name", "source_file"], "row_no").write.parquet(f"{out}/row_ranges")
    return rows


def standardize_categories(spark, base_dir):
    """Status, region and category with one spelling for all case and spacing variants of a value."""
    df = export(spark, base_dir)
    marked = clean.one_spelling(df, EXPORT_CATEGORIES)
    steps.record_changes(spark, "standardize_categories", [clean.change_records(marked, [
        ("standardize_case", c, ~F.col(c).eqNullSafe(F.col(f"{c}_spelling"))) for c in EXPORT_CATEGORIES])])
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"{c}_spelling")) for c in EXPORT_CATEGORIES])
    return marked.select(*KEYS, *[F.col(f"{c}_spelling").alias(c) for c in EXPORT_CATEGORIES], changed.alias("changed"))


# ----------------------------------------------------------- transforms ---

def trim_text(spark, base_dir):
    return clean.trim_strings(export(spark, base_dir))


def repair_text(spark, base_dir):
    df = clean.repair_strings(export(spark, base_dir))
    return df.select("source_file", "row_no", "first_name", "last_name", "notes")


def normalize_dates(spark, base_dir):
    """Free-form order dates as ISO dates, month first where ambiguous."""
    return _rewrite_dates(spark, base_dir, X.normalize_date_text("order_date"))


def dates_given_format(spark, base_dir, input_format: str = "day/month/year"):
    """Order dates that follow ``input_format`` as ISO dates; all other text stays."""
    iso = X.date_in_format("order_date", input_format).cast("string")
    return _rewrite_dates(spark, base_dir, F.coalesce(iso, "order_date"))


def _rewrite_dates(spark, base_dir, out):
    df = export(spark, base_dir)
    res = df.select("source_file", "row_no", F.col("order_date").alias("order_date_raw"),
                    out.alias("order_date"), (~out.eqNullSafe(F.col("order_date"))).alias("changed"))
    steps.record_changes(spark, "normalize_dates",
                         [clean.change_record(res, "normalize_dates", "order_date", F.col("changed"))])
    return res


def parse_currency(spark, base_dir):
    df = export(spark, base_dir)
    return df.select("source_file", "row_no", F.col("amount").alias("amount_raw"),
                     X.parse_currency("amount").alias("amount"))


def to_number(spark, base_dir):
    df = export(spark, base_dir)
    return df.select("source_file", "row_no", F.col("amount").alias("amount_raw"),
                     X.to_number("amount").alias("amount"))


def dedup_orders(spark, base_dir):
    """First loaded copy of every content (whole-row copies appear once)."""
    df = export(spark, base_dir)
    content = content_columns(df)
    firsts = checks.first_of_groups(df, content, FIRST_LOADED, EXPORT_LINEAGE).select(*df.columns)
    removed = df.agg(F.count(F.lit(1)).alias("n")).crossJoin(firsts.agg(F.count(F.lit(1)).alias("k")))
    steps.record_changes(spark, "dedup_orders", [removed.select(
        F.lit("remove_duplicates").alias("operation"), F.lit(None).cast("string").alias("column_name"),
        (F.col("n") - F.col("k")).alias("affected_count"), F.lit("user").alias("decision"))])
    return firsts


def flag_duplicates(spark, base_dir):
    df = export(spark, base_dir)
    marked = checks.mark_first_rows(df, content_columns(df), FIRST_LOADED, KEYS)
    return marked.select("source_file", "row_no", (~F.col("__is_first")).alias("is_duplicate"))


def drop_missing_customer(spark, base_dir):
    df = export(spark, base_dir)
    steps.record_changes(spark, "drop_missing_customer",
                         [clean.change_record(df, "drop_missing", "customer_ref", F.col("customer_ref").isNull())])
    return df.where(F.col("customer_ref").isNotNull())


def fill_mean_median(spark, base_dir):
    src = export(spark, base_dir)
    df = clean.fill_with_stats(src, "unit_price", {"unit_price_mean": "mean", "unit_price_median": "median"})
    missing = F.nanvl(F.col("unit_price"), F.lit(None).cast("double")).isNull()
    steps.record_changes(spark, "fill_mean_median", [
        clean.change_record(src, "fill_missing_mean", "unit_price", missing),
        clean.change_record(src, "fill_missing_median", "unit_price", missing)])
    return df.select("source_file", "row_no", "unit_price_mean", "unit_price_median")


def fill_mode_zero_custom(spark, base_dir):
    df = clean.fill_with_stats(export(spark, base_dir), "region", {"__region": "mode"})
    df = clean.fill_constant(df, {"quantity": 0, "status": "Unknown"})
    return df.select("source_file", "row_no", F.col("__region").alias("region"), "quantity", "status")


# Rows per block of the fill-down carry: bounds the rows one window task sorts.
FILL_BLOCK_ROWS = 100_000


def fill_down_region(spark, base_dir):
    df = export(spark, base_dir)
    filled = clean.fill_along(df, "region", ["source_file"], ["row_no"],
                              F.floor(F.col("row_no") / FILL_BLOCK_ROWS), forward=True,
                              out="__filled")
    return filled.select("source_file", "row_no", F.col("__filled").alias("region"),
                         (F.col("region").isNull() & F.col("__filled").isNotNull()).alias("was_filled"))


def change_log(spark, base_dir):
    return clean.change_log(export(spark, base_dir), MONEY_COLUMNS)


def cleaned_export(spark, base_dir):
    return clean.clean_automatic(export(spark, base_dir), MONEY_COLUMNS)


def before_after(spark, base_dir):
    df = export(spark, base_dir)
    return clean.before_after(df, clean.clean_automatic(df, MONEY_COLUMNS)).select(
        "metric", "before", "after", "change")


# ------------------------------------------------ store-figure transforms ---

STORE_KEYS = ["store_code", "day", "reported_at"]


def _stores(spark, base_dir):
    return read_table(spark, base_dir, "store_daily")


def fill_forward_backward(spark, base_dir):
    """Revenue gaps of each store filled from the nearest earlier (ffill) or
    later (bfill) report; blocks of one month carry values across months."""
    df = _stores(spark, base_dir)
    month = F.year("day") * 12 + F.month("day")
    f = clean.fill_gaps(df, "revenue", ["store_code"], ["day", "reported_at"], month,
                        forward="revenue_ffill", backward="revenue_bfill")
    return f.select(*STORE_KEYS, "revenue_ffill", "revenue_bfill")


def _record_outliers(spark, df, operation, bounds_of=clean.iqr_bounds):
    bounds = bounds_of(df, "revenue")
    marked = clean.with_bounds(df, bounds)
    steps.record_changes(spark, operation, [
        clean.change_record(marked, operation, "revenue", clean.is_outlier(df, "revenue"))])
    return bounds


def outlier_flag(spark, base_dir):
    df = _stores(spark, base_dir)
    bounds = _record_outliers(spark, df, "flag_outliers")
    return clean.flag_outliers(df, "revenue", bounds).select(*STORE_KEYS, "revenue", "revenue_is_outlier")


def store_zscore_flag(spark, base_dir):
    """Store revenue more than three standard deviations from its mean, flagged."""
    df = _stores(spark, base_dir)
    bounds = _record_outliers(spark, df, "flag_outliers", clean.zscore_bounds)
    return clean.flag_outliers(df, "revenue", bounds).select(*STORE_KEYS, "revenue", "revenue_is_outlier")


def outlier_remove(spark, base_dir):
    df = _stores(spark, base_dir)
    return clean.remove_outliers(df, "revenue", _record_outliers(spark, df, "remove_outliers"))


def outlier_cap(spark, base_dir):
    df = _stores(spark, base_dir)
    bounds = _record_outliers(spark, df, "cap_outliers")
    return clean.cap_outliers(df, "revenue", bounds).select(*STORE_KEYS, "revenue")


def user_change_log(spark, base_dir):
    """Change-log rows of the user-decision transforms (fills, outlier
    handling, de-duplication, dropped rows), as the cleaning report lists them."""
    ex, st = export(spark, base_dir), _stores(spark, base_dir)
    price = F.nanvl(F.col("unit_price"), F.lit(None).cast("double"))
    with_bounds = clean.with_bounds(st, clean.iqr_bounds(st, "revenue"))
    outlier = clean.is_outlier(st, "revenue")
    parts = [
        clean.change_record(ex, "fill_missing_mean", "unit_price", price.isNull()),
        clean.change_record(ex, "fill_missing_median", "unit_price", price.isNull()),
        clean.change_record(ex, "drop_missing", "customer_ref", F.col("customer_ref").isNull()),
        clean.change_record(with_bounds, "flag_outliers", "revenue", outlier),
        clean.change_record(with_bounds, "remove_outliers", "revenue", outlier),
        clean.change_record(with_bounds, "cap_outliers", "revenue", outlier),
        flag_duplicates(spark, base_dir).agg(F.count_if("is_duplicate").alias("affected_count")).select(
            F.lit("remove_duplicates").alias("operation"), F.lit(None).cast("string").alias("column_name"),
            "affected_count", F.lit("user").alias("decision")),
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("affected_count") > 0)
