"""Saved analysis result sets read back with declared schemas and the
reader's defaults for absent fields. A set saved twice repeats all its rows;
whole-row repeats are dropped here, once, before anything counts them.

A result set can also be kept as one JSON document per run, with its findings, statistics,
correlations, trends and segments as lists. Documents and tables hold the same values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scour.functions.text import DECIMAL_RE
from scour.sources.tables import SCHEMAS, read_table

# Lists of a result document and the tables that hold their entries.
DOCUMENT_LISTS = {"findings": "saved_findings", "statistics": "saved_stats", "correlations": "saved_correlations",
                  "trends": "saved_trends", "segments": "saved_segments"}
DOCUMENT = T.StructType([*SCHEMAS["saved_results"], *[T.StructField(part, T.ArrayType(T.StructType(
    [f for f in SCHEMAS[name] if f.name != "run_id"]))) for part, name in DOCUMENT_LISTS.items()]])
# Times are written to the microsecond.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def saved(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A saved-results table with whole-row repeats removed."""
    return read_table(spark, base_dir, name).dropDuplicates()


def findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved findings with defaults: category 'unknown', title 'Untitled
    Finding', description '', no affected columns, importance 'low',
    confidence 0.5, not actionable, supporting data '{}'."""
    return with_defaults(saved(spark, base_dir, "saved_findings"))


def with_defaults(findings: DataFrame) -> DataFrame:
    """Findings with the reader's defaults for fields that they lack."""
    return findings.select(
        "run_id", "finding_no",
        F.coalesce("category", F.lit("unknown")).alias("category"),
        F.coalesce("title", F.lit("Untitled Finding")).alias("title"),
        F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce("affected_columns", F.array().cast("array<string>")).alias("affected_columns"),
        F.coalesce("importance", F.lit("low")).alias("importance"),
        F.coalesce("confidence", F.lit(0.5)).alias("confidence"),
        F.coalesce("actionable", F.lit(False)).alias("actionable"),
        "recommendation",
        F.coalesce("supporting_data", F.lit("{}")).alias("supporting_data"))


def _text_number(c: str):
    s = F.lower(F.trim(F.col(c)))
    return (F.when(s.rlike(DECIMAL_RE), s.try_cast("double"))
            .when(s.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
            .when(s.isin("-inf", "-infinity"), F.lit(float("-inf"))))


def stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved column statistics with text fields read as numbers: missing_count
    (0 when absent or not an integer), cv ('inf' is infinity), zeros for absent
    moments, IQR from the quartiles and missing percent from the counts when
    absent."""
    s = saved(spark, base_dir, "saved_stats")
    mc_txt = F.trim(F.col("missing_count"))
    mc = F.when(mc_txt.rlike(r"^[+-]?[0-9]+$"), mc_txt.try_cast("long")).otherwise(F.lit(0)).cast("long")
    z = F.lit(0.0)
    num = {c: F.coalesce(F.col(c), z) for c in
           ("mean", "median", "std", "min", "max", "q25", "q75", "skewness", "kurtosis")}
    denom = F.col("count") + mc
    pct = F.coalesce(F.col("missing_pct"),
                     F.when(denom > 0, 100.0 * mc / denom).otherwise(z))
    return s.select(
        "run_id", "stat_no", "column_name", "count", mc.alias("missing_count"), pct.alias("missing_pct"),
        *[num[c].alias(c) for c in ("mean", "median", "std", "min", "max", "q25", "q75")],
        F.coalesce(F.col("iqr"), num["q75"] - num["q25"]).alias("iqr"),
        num["skewness"].alias("skewness"), num["kurtosis"].alias("kurtosis"),
        _text_number("cv").alias("cv"))


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per run with its whole result set: the columns of DOCUMENT. A run's entries are gathered, which are
    some tens to hundreds; each list is in the order of its position column."""
    doc = saved(spark, base_dir, "saved_results")
    for part, name in DOCUMENT_LISTS.items():
        entry = F.struct(*[f.name for f in SCHEMAS[name] if f.name != "run_id"])
        lists = saved(spark, base_dir, name).groupBy("run_id").agg(F.array_sort(F.collect_list(entry)).alias(part))
        doc = doc.join(lists, "run_id", "left").withColumn(part, F.coalesce(part, F.array().cast(DOCUMENT[part].dataType)))
    return doc.select(*DOCUMENT.fieldNames())


def write_documents(docs: DataFrame, path: str) -> None:
    """Write result documents as JSON, one to a line. Fields without a value are left out."""
    docs.write.options(**JSON_OPTIONS).json(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Result documents of a JSON file or folder; what a document lacks is null."""
    return spark.read.schema(DOCUMENT).options(**JSON_OPTIONS).json(path)


def document_tables(docs: DataFrame) -> dict[str, DataFrame]:
    """The saved-result tables that the documents hold."""
    tables = {"saved_results": docs.select(*SCHEMAS["saved_results"].fieldNames())}
    for part, name in DOCUMENT_LISTS.items():
        tables[name] = docs.select("run_id", F.inline(part)).select(*SCHEMAS[name].fieldNames())
    return tables
