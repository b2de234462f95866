"""Declared schemas of the service's raw inputs and a reader for them.

Reading with a declared schema skips inference, fixes the column order the
operators rely on ("table order") and lets the scan prune columns and push
filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
_TS, _DATE, _BIN = T.TimestampNTZType(), T.DateType(), T.BinaryType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDER_EXPORT = _schema(
    ("source_file", _S), ("row_no", _L), ("loaded_at", _TS), ("order_ref", _S),
    ("customer_ref", _S), ("first_name", _S), ("last_name", _S), ("email", _S),
    ("phone", _S), ("order_date", _S), ("amount", _S), ("quantity", _L),
    ("unit_price", _D), ("discount", _D), ("status", _S), ("region", _S),
    ("category", _S), ("is_member", _S), ("notes", _S))

STORE_DAILY = _schema(
    ("store_code", _S), ("day", _DATE), ("reported_at", _TS), ("region", _S),
    ("store_format", _S), ("revenue", _D), ("visitors", _L), ("transactions", _L),
    ("returns_amount", _D), ("marketing_spend", _D), ("staff_hours", _D),
    ("temperature_c", _D))

UPLOAD_LINES = _schema(("file_name", _S), ("line_no", _L), ("raw", _BIN), ("uploaded_at", _TS))

RUN_LOG = _schema(
    ("event_id", _L), ("run_id", _L), ("source_file", _S), ("stage", _S), ("attempt", _I),
    ("status", _S), ("started_at", _TS), ("finished_at", _TS), ("output_path", _S),
    ("error_message", _S), ("writing_style", _S), ("analysis_depth", _S))

SAVED_RESULTS = _schema(
    ("run_id", _L), ("source_file", _S), ("created_at", _TS), ("depth_level", _S),
    ("rows_analyzed", _L), ("columns_analyzed", _L), ("result_file", _S))

SAVED_FINDINGS = _schema(
    ("run_id", _L), ("finding_no", _I), ("category", _S), ("title", _S), ("description", _S),
    ("affected_columns", T.ArrayType(_S)), ("importance", _S), ("confidence", _D),
    ("actionable", _B), ("recommendation", _S), ("supporting_data", _S))

SAVED_STATS = _schema(
    ("run_id", _L), ("stat_no", _I), ("column_name", _S), ("count", _L), ("missing_count", _S),
    ("missing_pct", _D), ("mean", _D), ("median", _D), ("std", _D), ("min", _D), ("max", _D),
    ("q25", _D), ("q75", _D), ("iqr", _D), ("skewness", _D), ("kurtosis", _D), ("cv", _S))

SAVED_CORRELATIONS = _schema(
    ("run_id", _L), ("pair_no", _I), ("column1", _S), ("column2", _S), ("coefficient", _D),
    ("method", _S), ("strength", _S), ("direction", _S), ("p_value", _D), ("is_significant", _S))

SAVED_TRENDS = _schema(
    ("run_id", _L), ("trend_no", _I), ("column_name", _S), ("date_column", _S),
    ("trend_direction", _S), ("slope", _D), ("r_squared", _D), ("growth_rate_pct", _D),
    ("seasonality_detected", _B), ("seasonal_period", _S))

SAVED_SEGMENTS = _schema(
    ("run_id", _L), ("comparison_no", _I), ("segment_column", _S), ("metric_column", _S),
    ("segment", _S), ("count", _L), ("mean", _D), ("std", _D), ("min", _D), ("max", _D),
    ("median", _D), ("variance_ratio", _D))

SCHEMAS: dict[str, T.StructType] = {
    "order_export": ORDER_EXPORT, "store_daily": STORE_DAILY, "upload_lines": UPLOAD_LINES,
    "run_log": RUN_LOG, "saved_results": SAVED_RESULTS, "saved_findings": SAVED_FINDINGS,
    "saved_stats": SAVED_STATS, "saved_correlations": SAVED_CORRELATIONS,
    "saved_trends": SAVED_TRENDS, "saved_segments": SAVED_SEGMENTS,
}

# Measures of the store figures, in table order.
STORE_MEASURES = ["revenue", "visitors", "transactions", "returns_amount",
                  "marketing_spend", "staff_hours", "temperature_c"]

# Money columns of the order export that cleaning parses, and, once cleaned, its measures
# and category columns.
MONEY_COLUMNS = ["amount"]
EXPORT_MEASURES = ["amount", "quantity", "unit_price", "discount"]
EXPORT_CATEGORIES = ["status", "region", "category"]

# Columns of an export line that describe where and when it was loaded, not
# what it says; everything else is "content".
EXPORT_LINEAGE = ["source_file", "row_no", "loaded_at"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` below ``base_dir``; known tables get their declared
    schema, others are read with the schema stored in the parquet footer."""
    path = table_path(base_dir, name)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)


def content_columns(df: DataFrame, lineage=EXPORT_LINEAGE) -> list[str]:
    return [c for c in df.columns if c not in lineage]
