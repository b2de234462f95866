"""Analysis-stage queries over the daily store figures: statistics,
distribution shape, correlations, trends, seasonality and segment
comparisons, each a function of (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.operators import correlate, segment, stats, trend
from scour.session import shared_dir
from scour.sources.tables import STORE_MEASURES, read_table

STORE_ORDER = ["day", "reported_at"]
SEGMENT_COLUMNS = ["region", "store_format"]


def stores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "store_daily")


def describe_numeric(spark, base_dir):
    return stats.describe(stores(spark, base_dir), STORE_MEASURES)


def normality(spark, base_dir):
    return stats.normality(stores(spark, base_dir), STORE_MEASURES)


def distribution_shape(spark, base_dir):
    return stats.distribution_shape(stores(spark, base_dir), STORE_MEASURES)


def stat_anomalies(spark, base_dir):
    return stats.anomalies(stores(spark, base_dir), STORE_MEASURES)


def group_stats(spark, base_dir):
    return stats.group_stats(stores(spark, base_dir), "store_format", STORE_MEASURES)


def corr_matrix(spark, base_dir):
    return correlate.pearson_matrix(stores(spark, base_dir), STORE_MEASURES)


def corr_pairs(spark, base_dir):
    return correlate.notable_pairs(corr_matrix(spark, base_dir), STORE_MEASURES)


def corr_spearman(spark, base_dir):
    return correlate.spearman_matrix(stores(spark, base_dir), STORE_MEASURES)


def multicollinearity(spark, base_dir):
    return correlate.multicollinearity(corr_pairs(spark, base_dir), STORE_MEASURES)


def correlation_findings(spark, base_dir):
    notable = corr_pairs(spark, base_dir)
    return correlate.correlation_findings(
        notable, correlate.multicollinearity(notable, STORE_MEASURES)).drop("coefficient")


def spearman_findings(spark, base_dir):
    """Correlation findings from ranks, which outliers don't sway."""
    shared_dir(spark)
    notable = correlate.notable_pairs(corr_spearman(spark, base_dir), STORE_MEASURES).checkpoint()
    return correlate.correlation_findings(notable, correlate.multicollinearity(notable, STORE_MEASURES))


def store_trends(spark, base_dir):
    t = trend.trends(stores(spark, base_dir), ["store_code"], "day", ["revenue"], STORE_ORDER)
    return t.drop("measure")


def store_seasonality(spark, base_dir):
    return trend.seasonality(stores(spark, base_dir), ["store_code"], "day", "revenue", STORE_ORDER).drop("measure")


def trend_findings(spark, base_dir):
    df = stores(spark, base_dir)
    tr = trend.trends(df, [], "day", STORE_MEASURES, STORE_ORDER)
    seasonal = trend.seasonality(df, [], "day", STORE_MEASURES, STORE_ORDER)
    return trend.trend_findings(tr, seasonal)


def segment_stats(spark, base_dir):
    seg = segment.segment_table(stores(spark, base_dir), ["store_format"], ["revenue"])
    return seg.select("segment", "count", "mean", "std", "min", "max", "median")


def segment_effect(spark, base_dir):
    seg = segment.segment_table(stores(spark, base_dir), ["store_format"], ["revenue"], with_median=False)
    return segment.effects(seg)


def segment_findings(spark, base_dir):
    return segment.segment_findings(stores(spark, base_dir), SEGMENT_COLUMNS, STORE_MEASURES)


def top_bottom_segments(spark, base_dir):
    return segment.top_bottom(stores(spark, base_dir), "region", "revenue", 3)
