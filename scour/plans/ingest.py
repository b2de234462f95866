"""Ingest queries: uploaded-file audit, encoding choice, header names and the
cell table; current-state merges of exports and store reports; arrival
lateness; and the streaming jobs over landing export files. Each is a function
of (spark, base_dir)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from scour.operators import checks, upsert
from scour.session import run_dir
from scour.sources import uploads
from scour.sources.tables import EXPORT_LINEAGE, MONEY_COLUMNS, ORDER_EXPORT, read_table
from scour.streaming import export_stream as ST

ORDER_VERSION = ["loaded_at", "source_file", "row_no"]
FIRST_LOADED = ["loaded_at", "source_file", "row_no"]


def _lines(spark, base_dir):
    return read_table(spark, base_dir, "upload_lines")


def encoding_pick(spark, base_dir):
    return uploads.encodings(_lines(spark, base_dir))


def file_audit(spark, base_dir):
    return uploads.file_audit(_lines(spark, base_dir))


def header_names(spark, base_dir):
    return uploads.header_names(_lines(spark, base_dir))


def csv_ingest(spark, base_dir):
    """Cell table of the .csv uploads (encoding chosen per file, unsupported
    files skipped), written to the shared folder and returned from there."""
    from scour.plans import steps
    out = steps.write(spark, "csv_ingest", {"cells": uploads.cells(_lines(spark, base_dir), ["csv"])})
    return spark.read.parquet(f"{out}/cells")


def file_cells_typed(spark, base_dir):
    """Cell table of the uploads with every file's columns classified, numbers and dates
    read; written to the shared folder and returned from there."""
    from scour.plans import steps
    out = steps.write(spark, "file_cells_typed", {"typed_cells": uploads.typed_cells(csv_ingest(spark, base_dir))})
    return spark.read.parquet(f"{out}/typed_cells")


def upload_profile(spark, base_dir):
    """First look at every column of every uploaded file."""
    header = uploads.column_names(uploads.decoded_lines(uploads.with_extension(_lines(spark, base_dir), ["csv"])))
    return uploads.profile_uploads(header.select("file_name", "position", "column_name"), csv_ingest(spark, base_dir))


def late_arrivals(spark, base_dir):
    return upsert.late_arrivals(read_table(spark, base_dir, "order_export"), 30)


def store_daily_upsert(spark, base_dir, table: str | None = None):
    """One current row per store-day, merged into the store-day table
    (``table`` or a fresh one below the shared folder): a later report
    replaces an earlier one, an older report never replaces a newer one. Each merge
    is a new version of the table; the last one is current."""
    df = read_table(spark, base_dir, "store_daily")
    table = table or f"{run_dir(spark, 'store_daily_upsert')}/store_day"
    try:
        last = spark.read.parquet(table).agg(F.max("v")).first()[0]
        current = ST.current_version(spark, table)
    except AnalysisException as exc:  # no table yet
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        last, current = -1, None
    merged = upsert.merge(current, df, ["store_code", "day"], ["reported_at"])
    merged.withColumn("v", F.lit(last + 1)).write.mode("append").partitionBy("v").parquet(table)
    return ST.current_version(spark, table)


def _export_stream(spark, base_dir):
    # a pattern, because a stream reads a plain path only if it is a folder; the table may also be one file
    return ST.read_stream(spark, f"{base_dir.rstrip('/')}/order_export.parque[t]", ORDER_EXPORT)


def orders_upsert(spark, base_dir, out_dir: str | None = None):
    """Export lines merged as they land into the current orders table keyed by
    order number (latest load wins; lines without a number are quarantined).

    This and the streams below keep their progress in ``out_dir`` (a fresh folder by default); a later
    call with the same one reads only the files that were added."""
    return ST.upsert_stream(_export_stream(spark, base_dir), out_dir or run_dir(spark, "orders_upsert"), ["order_ref"], ORDER_VERSION)


def stream_clean_orders(spark, base_dir, out_dir: str | None = None):
    table = ST.clean_stream(_export_stream(spark, base_dir), out_dir or run_dir(spark, "stream_clean_orders"), MONEY_COLUMNS)
    return spark.read.parquet(table).select(*ORDER_EXPORT.fieldNames())


def stream_dedup_orders(spark, base_dir, out_dir: str | None = None):
    """First loaded copy of every content, while lines arrive; compared within each order month."""
    content = [c for c in ORDER_EXPORT.fieldNames() if c not in EXPORT_LINEAGE]
    month = F.date_format(upsert.order_day("order_date"), "yyyy-MM")
    table = ST.dedup_stream(_export_stream(spark, base_dir), out_dir or run_dir(spark, "stream_dedup_orders"), content, FIRST_LOADED, month)
    return spark.read.schema(ORDER_EXPORT).parquet(table).select(*ORDER_EXPORT.fieldNames())


def stream_daily_revenue(spark, base_dir, out_dir: str | None = None):
    updates = ST.totals_stream(upsert.daily_totals(_export_stream(spark, base_dir)), out_dir or run_dir(spark, "stream_daily_revenue"))
    return ST.current_totals(spark, updates, ["order_day"]).select("order_day", "lines", "amount_lines", "total_amount")


def stream_file_quality(spark, base_dir, out_dir: str | None = None):
    """Running quality counts per export file while its lines arrive."""
    updates = ST.totals_stream(checks.file_quality(_export_stream(spark, base_dir)), out_dir or run_dir(spark, "stream_file_quality"))
    return ST.current_totals(spark, updates, ["source_file"])
