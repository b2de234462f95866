"""The service's stage jobs end to end: cleaning, analysis, visualization,
report and summary, and the full run that chains them, records every stage
attempt and stops on a failure of a critical stage.

Jobs write their tables below the shared folder (``spark.checkpoint.dir``),
which also cuts the lineage between stages: each stage reads what the previous
one wrote rather than recomputing it.
"""

from __future__ import annotations

import datetime as dt
import itertools
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.functions import text as X
from scour.operators import analyze as AZ
from scour.operators import changes, chartdata, checks, clean, correlate, findings as FD, profile, segment, stats, trend
from scour.operators.runs import CRITICAL_STAGES, STAGES
from scour.plans.cleaning import FIRST_LOADED, KEYS
from scour.session import run_dir, shared_dir
from scour.sources import results as R
from scour.sources import uploads
from scour.sources.tables import EXPORT_CATEGORIES, EXPORT_LINEAGE, EXPORT_MEASURES, MONEY_COLUMNS, RUN_LOG, read_table


def _write(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


# ------------------------------------------------------------- cleaning ---

def run_cleaning(spark: SparkSession, export: DataFrame, out: str) -> dict[str, str]:
    """Profile, check and clean an export; write the cleaned table, the issue
    table and its severity totals, the change log and before/after metrics.
    The profile's count of repeated contents is reused by the issue table, and
    the before metrics come from the written profile."""
    content = [c for c in export.columns if c not in EXPORT_LINEAGE]
    paths = {"profile": _write(profile.profile_table(export, EXPORT_LINEAGE), f"{out}/profile_table")}
    prof = spark.read.parquet(paths["profile"]).collect()[0]
    issues = checks.all_issues(export, content, FIRST_LOADED, KEYS, duplicate_count=prof.duplicate_content_rows)
    paths["issues"] = _write(issues, f"{out}/issues")
    paths["severity"] = _write(checks.severity_totals(spark.read.parquet(paths["issues"])),
                               f"{out}/severity_totals")
    cleaned = clean.clean_automatic(export, MONEY_COLUMNS)
    paths["cleaned"] = _write(cleaned, f"{out}/cleaned")
    paths["change_log"] = _write(clean.change_log(export, MONEY_COLUMNS), f"{out}/change_log")
    before = clean.metrics_from_profile(spark.read.parquet(paths["profile"]))
    paths["before_after"] = _write(clean.before_after(export, spark.read.parquet(paths["cleaned"]), before),
                                   f"{out}/before_after")
    return paths


def clean_export_job(spark, base_dir):
    """Cleaning stage on the order export; returns the cleaned table as written."""
    out = run_dir(spark, "clean_export_job")
    paths = run_cleaning(spark, read_table(spark, base_dir, "order_export"), out)
    return spark.read.parquet(paths["cleaned"])


def run_all_fixes(spark: SparkSession, export: DataFrame, out: str) -> dict[str, str]:
    """Clean an export with every issue fixed: automatic fixes, ISO dates, missing categories
    named, repeated content removed, unusual amounts flagged. Writes the cleaned table, every
    changed value, one change log with the first values of each change, and before/after metrics."""
    fills = dict.fromkeys(EXPORT_CATEGORIES, "Unknown")
    cleaned = clean.clean_automatic(export, MONEY_COLUMNS)
    filled = spark.read.parquet(_write(clean.fill_constant(
        cleaned.withColumn("order_date", X.normalize_date_text("order_date")), fills), f"{out}/with_duplicates"))
    content = [c for c in filled.columns if c not in EXPORT_LINEAGE]
    kept = spark.read.parquet(_write(checks.first_of_groups(filled, content, FIRST_LOADED, EXPORT_LINEAGE).select(filled.columns),
                                     f"{out}/without_duplicates"))
    paths = {"cleaned": _write(clean.flag_outliers(kept, "amount", clean.iqr_bounds(kept, "amount")), f"{out}/cleaned")}
    fixed = spark.read.parquet(paths["cleaned"])
    repeats = checks.duplicate_rows(filled, content, FIRST_LOADED, KEYS)
    details = reduce(DataFrame.unionByName, [
        changes.value_changes(changes.text_cells(export, KEYS, MONEY_COLUMNS, ["order_date"], fills), KEYS),
        changes.row_changes(repeats, KEYS, "remove_duplicates"),
        changes.row_changes(fixed.where("amount_is_outlier"), KEYS, "flag_outliers", "amount", "amount")])
    paths["change_details"] = _write(details, f"{out}/change_details")
    paths["change_log"] = _write(changes.change_log(spark.read.parquet(paths["change_details"]), KEYS), f"{out}/change_log")
    paths["before_after"] = _write(clean.before_after(export, fixed), f"{out}/before_after")
    return paths


def fix_all_job(spark, base_dir):
    """Cleaning stage on the order export with every issue fixed; returns the cleaned table as written."""
    paths = run_all_fixes(spark, read_table(spark, base_dir, "order_export"), run_dir(spark, "fix_all_job"))
    return spark.read.parquet(paths["cleaned"])


def change_details(spark, base_dir):
    """Audit trail of the cleaning stage with every issue fixed: each changed value with its line."""
    paths = run_all_fixes(spark, read_table(spark, base_dir, "order_export"), run_dir(spark, "change_details"))
    return spark.read.parquet(paths["change_details"])


def clean_uploads_job(spark, base_dir):
    """Cleaning stage run unattended on all uploaded files, each with its own columns. Writes the cleaned
    cells, a change log per file and column, and each file's metrics before and after; returns the cells."""
    out = run_dir(spark, "clean_uploads_job")
    lines = read_table(spark, base_dir, "upload_lines")
    cells = spark.read.parquet(_write(uploads.cells(lines, ["csv"]), f"{out}/cells"))
    names = uploads.header_names(uploads.with_extension(lines, ["csv"])).select("file_name", "position", "final_name")
    cleaned = spark.read.parquet(_write(uploads.cleaned_cells(cells, names), f"{out}/cleaned"))
    line = ["file_name", "row_no", "position"]
    before = cells.select(*line, "value").join(cleaned.select(*line, "column_name", F.col("is_currency").alias("is_money")), line)
    steps = changes.value_changes(before.withColumns({"is_date": F.lit(False), "fill": F.lit(None).cast("string")}), ["file_name"])
    _write(changes.counted(steps, ["file_name"]), f"{out}/change_log")
    after = uploads.file_metrics(cleaned).select("file_name", *[F.col(c).alias(f"{c}_after") for c in ("rows", "columns", "missing_values", "duplicate_rows")])
    _write(uploads.file_metrics(cells).join(after, "file_name"), f"{out}/before_after")
    return cleaned


# ------------------------------------------------------------- analysis ---

def run_analysis(spark: SparkSession, df: DataFrame, out: str, run_id: int, source_file: str,
                 depth: str = "deep_dive", facts: DataFrame | None = None) -> str:
    """Analyse ``df`` and save the result set (saved_*.parquet) below ``out``. ``facts`` reuses the
    table's column facts."""
    result = AZ.analyze(df, depth, AZ.column_roles(df, facts=facts))
    rows = df.count()
    tables = AZ.saved_tables(result, run_id, source_file, depth, rows, len(df.columns),
                             f"{out}/saved_findings.parquet")
    for name, t in tables.items():
        _write(t, f"{out}/{name}.parquet")
    return out


def analyze_job(spark, base_dir):
    """Analysis stage on the store figures; returns the ranked findings as saved."""
    out = run_dir(spark, "analyze_job")
    run_analysis(spark, read_table(spark, base_dir, "store_daily"), out, 1, "store_daily", "deep_dive")
    return R.findings(spark, out)


def analyze_export(spark, base_dir):
    """Analysis stage on the cleaned order export. Saves findings, statistics, correlations,
    trends and segments as one result set; returns the findings, one row each."""
    out = run_dir(spark, "analyze_export")
    cleaned = clean.clean_automatic(read_table(spark, base_dir, "order_export"), MONEY_COLUMNS)
    measures = EXPORT_MEASURES
    shared_dir(spark)
    data = spark.read.parquet(_write(cleaned.select(
        *FIRST_LOADED, *measures, *[F.lower(c).alias(c) for c in EXPORT_CATEGORIES]), f"{out}/input"))
    # days count from the first load that has the measure
    starts = data.agg(*[F.min(F.when(profile.present(data, m).isNotNull(), F.col("loaded_at"))).alias(f"start_{m}") for m in measures])
    dated = data.crossJoin(F.broadcast(starts))
    days = {m: F.timestamp_diff("DAY", F.col(f"start_{m}"), F.col("loaded_at")) for m in measures}

    notable = correlate.notable_pairs(correlate.pearson_matrix(data, measures), measures).checkpoint()
    trends = trend.trends(dated, [], "loaded_at", measures, FIRST_LOADED, days).checkpoint()
    seasonal = trend.seasonality(dated, [], "loaded_at", measures, FIRST_LOADED, days=days).checkpoint()
    segments = segment.segment_table(data, EXPORT_CATEGORIES, measures)

    r2, none = F.col("r_squared"), F.lit(None).cast("string")
    row = lambda df, category, kind, column1, column2, value, confidence, actionable: df.select(
        category.alias("category"), kind.alias("kind"), column1.alias("column1"), column2.alias("column2"), "importance",
        value.cast("double").alias("value"), confidence.alias("confidence"), actionable.alias("actionable"))
    col = F.col
    found = reduce(DataFrame.union, [
        row(stats.anomalies(data, measures), F.when(col("finding") == "extreme_values", "anomaly").otherwise("statistic"),
            col("finding"), col("column_name"), none, col("value"), col("confidence"), F.lit(True)),
        row(correlate.correlation_findings(notable, correlate.multicollinearity(notable, measures)), F.lit("correlation"),
            col("kind"), col("column1"), col("column2"), col("coefficient"), col("confidence"), col("actionable")),
        row(trend.trend_findings(trends, seasonal).join(trends.select(col("measure").alias("column_name"), "r_squared"), "column_name"),
            F.lit("trend"), col("kind"), col("column_name"), F.lit("loaded_at"), F.when(col("kind") == "trend", r2),
            col("confidence"), col("actionable")),
        row(segment.segment_findings(data, EXPORT_CATEGORIES, measures), F.lit("segment"), F.lit("segment"),
            col("segment_column"), col("metric_column"), col("eta_squared"), F.least(F.lit(0.95), 0.5 + col("eta_squared")),
            col("importance") != "low")])
    found = spark.read.parquet(_write(found, f"{out}/findings"))
    result = {"findings": AZ.described(found), "stats": stats.describe(data, measures), "correlations": notable,
              "trends": AZ.trend_table(trends, seasonal, "loaded_at"), "segments": AZ.effect_table(segments, segment.effects(segments))}
    for name, table in AZ.saved_tables(result, 1, "order_export", "deep_dive", data.count(), len(cleaned.columns),
                                       f"{out}/saved_findings.parquet").items():
        _write(table, f"{out}/{name}.parquet")
    return found.select("category", "kind", "column1", "column2", "importance", "value")


# -------------------------------------------------------- visualization ---

def chart_data(df: DataFrame, rec) -> DataFrame:
    """The data behind one recommended chart."""
    kind, x, y, color, cols = rec.chart_type, rec.x_column, rec.y_column, rec.color_column, rec.columns
    if kind == "line":
        return chartdata.time_series(df, x, y)
    if kind == "bar":
        return chartdata.category_totals(df, x, F.col(y).cast("double"))
    if kind == "scatter":
        return chartdata.scatter_trend(df, x, y)
    if kind == "heatmap":
        return correlate.pearson_matrix(df, list(cols)).select("column1", "column2",
                                                               F.round("coefficient", 2).alias("r"))
    if kind == "box":
        g = color or "__all"
        d = df if color else df.withColumn("__all", F.lit("all"))
        return chartdata.box_stats(d, g, y)
    if kind == "histogram":
        return chartdata.histogram(df, x)
    if kind == "pie":
        return chartdata.pie_shares(df, x)
    raise ValueError(f"unknown chart type {kind}")


def run_charts(spark: SparkSession, df: DataFrame, out: str, limit: int = 8, facts: DataFrame | None = None) -> str:
    """Recommend charts for ``df``, write each chart's data and the chart
    metadata table; returns the metadata path. ``facts`` reuses the table's column facts."""
    picked = chartdata.picked_charts(chartdata.chart_candidates(spark, chartdata.column_classes(df, facts)), limit)
    files = {r["rank"]: _write(chart_data(df, r), f"{out}/charts/{r['rank']:02d}_{r.chart_type}") for r in picked}
    return _write(chartdata.chart_metadata(spark, picked, files), f"{out}/chart_metadata")


def chart_job(spark, base_dir):
    out = run_dir(spark, "chart_job")
    return spark.read.parquet(run_charts(spark, read_table(spark, base_dir, "store_daily"), out))


def report_charts(spark, base_dir):
    """The report's section on the charts of the store figures, from the metadata that the
    visualization stage wrote."""
    return chartdata.report_charts(chart_job(spark, base_dir))


# --------------------------------------------------------------- report ---

REPORT_SCHEMA = "run_id bigint, style string, section string, rank int, title string, text string"


def report_sections(spark: SparkSession, saved_dir: str, styles: DataFrame | None = None,
                    charts: DataFrame | None = None) -> DataFrame:
    """Report content per run and audience style, as rows (run, style,
    section, rank, title, text): headline, styled findings, recommendations,
    data-quality notes, the section counts and, from the section rows of
    ``charts`` (with run_id), the charts that were made."""
    f = R.findings(spark, saved_dir)
    st = R.stats(spark, saved_dir)
    trends = R.saved(spark, saved_dir, "saved_trends")
    res = R.saved(spark, saved_dir, "saved_results")
    if styles is None:
        styles = res.select("run_id", F.lit("business").alias("style"))
    head = FD.headlines(f, trends, res).join(styles, "run_id").select(
        "run_id", "style", F.lit("summary").alias("section"), F.lit(1).alias("rank"),
        F.lit("Summary").alias("title"), F.col("headline").alias("text"))
    view = FD.audience_view(f).join(styles, ["run_id", "style"]).select(
        "run_id", "style", F.lit("findings").alias("section"), "rank", "title", "description")
    recs = FD.report_recommendations(f, styles).join(styles, "run_id").select(
        "run_id", "style", F.lit("recommendations").alias("section"), "rank", "tier", "recommendation")
    notes = FD.report_quality_notes(st).join(styles, "run_id").select(
        "run_id", "style", F.lit("data_quality").alias("section"), "rank", "column_name",
        F.concat(F.format_number("missing_pct", 1), F.lit("% missing")))
    counts = FD.report_sections(f, R.saved(spark, saved_dir, "saved_correlations"), trends, R.saved(spark, saved_dir, "saved_segments"))
    listed = F.array(*[F.struct(F.lit(c).alias("title"), F.col(c).cast("string").alias("text")) for c in counts.columns[1:]])
    contents = counts.join(styles, "run_id").select("run_id", "style", F.posexplode(listed).alias("p", "c")).select(
        "run_id", "style", F.lit("contents").alias("section"), (F.col("p") + 1).alias("rank"), "c.title", "c.text")
    parts = [head, view, recs, notes, contents]
    if charts is not None:
        parts.append(charts.join(styles, "run_id").select("run_id", "style", F.lit("charts").alias("section"), "position",
                                                          "title", "description"))
    cols = ["run_id", "style", "section", "rank", "title", "text"]
    return reduce(DataFrame.union, [p.toDF(*cols) for p in parts])


def report_job(spark, base_dir):
    """Report stage over the saved result sets, in each run's own style."""
    styles = FD.run_styles(read_table(spark, base_dir, "run_log"))
    return report_sections(spark, base_dir, styles)


# -------------------------------------------------------------- summary ---

SUMMARY_COLUMNS = ["run_id", "part", "rank", "label", "text", "value", "status"]


def summary_rows(spark: SparkSession, saved_dir: str) -> DataFrame:
    """Executive summary per run as rows: headline, key metrics, top findings,
    actions, risks and the analysis period (first trend's date column)."""
    f = R.findings(spark, saved_dir)
    st = R.stats(spark, saved_dir)
    trends = R.saved(spark, saved_dir, "saved_trends")
    res = R.saved(spark, saved_dir, "saved_results")
    nul_s, nul_d = F.lit(None).cast("string"), F.lit(None).cast("double")
    head = FD.headlines(f, trends, res).select("run_id", F.lit("headline"), F.lit(1), nul_s, "headline", nul_d, nul_s)
    metrics = FD.key_metrics(st, trends).select("run_id", F.lit("metric"), "rank", "column_name", "kind",
                                                F.coalesce("value", "change"), "status")
    top = FD.top_findings(f).select("run_id", F.lit("finding"), "rank", "title", "impact", nul_d, "importance")
    acts = FD.summary_actions(f).select("run_id", F.lit("action"), "rank", nul_s, "action", nul_d, nul_s)
    risks = FD.summary_risks(st, f, res).select("run_id", F.lit("risk"), "rank", "column_name", "kind", "value", nul_s)
    period = trends.groupBy("run_id").agg(F.min_by("date_column", "trend_no").alias("d")).select(
        "run_id", F.lit("period"), F.lit(1), nul_s, "d", nul_d, nul_s)
    parts = [head, metrics, top, acts, risks, period]
    return reduce(DataFrame.union, [p.toDF(*SUMMARY_COLUMNS) for p in parts])


def summary_job(spark, base_dir):
    return summary_rows(spark, base_dir)


# ------------------------------------------------------------- full run ---

def full_run(spark, base_dir, depth: str = "standard", style: str = "business"):
    """Run cleaning, analysis, visualization, report and summary on the order
    export, in order; a failed critical stage stops the run. Every stage
    attempt is appended to a run-log table; returns that log."""
    run_id = uuid.uuid4().int % (1 << 62)
    out = run_dir(spark, "full_run")
    source = f"{base_dir.rstrip('/')}/order_export.parquet"
    event = itertools.count()
    state: dict[str, str] = {}

    def stage(name, fn):
        started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        try:
            output = fn()
            status, error = "completed", None
        except Exception as exc:  # recorded in the run log; critical stages stop the run
            output, status, error = None, "failed", f"{type(exc).__name__}: {exc}"
        finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = (next(event), run_id, source, name, 1, status, started, finished, output, error, style, depth)
        spark.createDataFrame([row], RUN_LOG).write.mode("append").parquet(f"{out}/run_log")
        return status == "completed"

    def cleaning():
        state["cleaning"] = run_cleaning(spark, read_table(spark, base_dir, "order_export"), f"{out}/cleaning")["cleaned"]
        return state["cleaning"]

    def analysis():
        cleaned = spark.read.parquet(state["cleaning"])
        # the charts are chosen by the same facts
        state["facts"] = _write(profile.column_facts(cleaned), f"{out}/column_facts")
        state["analysis"] = run_analysis(spark, cleaned, f"{out}/analysis", run_id, source, depth, spark.read.parquet(state["facts"]))
        return state["analysis"]

    def visualization():
        state["charts"] = run_charts(spark, spark.read.parquet(state["cleaning"]), f"{out}/visualization",
                                     facts=spark.read.parquet(state["facts"]))
        return state["charts"]

    def report():
        styles = spark.createDataFrame([(run_id, style)], "run_id bigint, style string")
        charts = None
        if "charts" in state:
            charts = chartdata.report_charts(spark.read.parquet(state["charts"])).withColumn("run_id", F.lit(run_id))
        return _write(report_sections(spark, state["analysis"], styles, charts), f"{out}/report")

    def summary():
        return _write(summary_rows(spark, state["analysis"]), f"{out}/summary")

    steps = dict(zip(STAGES, [cleaning, analysis, visualization, report, summary]))
    for name in STAGES:
        ok = stage(name, steps[name])
        if not ok and name in CRITICAL_STAGES:
            break
    return spark.read.parquet(f"{out}/run_log").orderBy("event_id")
