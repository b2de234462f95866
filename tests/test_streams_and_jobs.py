"""Streaming jobs give the batch results; merges are order-free and
idempotent; restarts neither lose nor repeat lines; stage jobs run end to end."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scour.operators import upsert
from scour.plans import cleaning, ingest, jobs, results, steps
from scour.session import run_dir
from scour.sources.tables import ORDER_EXPORT
from scour.streaming import export_stream as ST
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def odd(root):
    return f"{root}/odd"


def test_stream_cleaning_equals_batch_cleaning(spark, odd):
    assert_same_rows(ingest.stream_clean_orders(spark, odd).toPandas(),
                     cleaning.cleaned_export(spark, odd).toPandas())


@pytest.mark.parametrize("query, whole", [
    ("stream_dedup_orders", cleaning.dedup_orders), ("stream_clean_orders", cleaning.cleaned_export),
    ("stream_file_quality", None), ("stream_daily_revenue", None), ("orders_upsert", None)])
def test_streams_go_on_where_they_stopped(spark, odd, tmp_path, query, whole):
    """A second call reads the files that were added, a third finds none; the result is always that of all files."""
    export = cleaning.export(spark, odd)
    # lines land in the order in which they were loaded
    middle = export.agg(F.sort_array(F.collect_list("loaded_at"))).first()[0]
    middle = middle[len(middle) // 2]
    base, out = str(tmp_path), run_dir(spark, "test_resume")
    run = getattr(ingest, query)
    for part in (export.where(F.col("loaded_at") < middle), export.where(F.col("loaded_at") >= middle)):
        part.coalesce(2).write.mode("append").parquet(f"{base}/order_export.parquet")
        run(spark, base, out)
    found = run(spark, base, out).toPandas()
    assert_same_rows(found, (whole or run)(spark, odd).toPandas())


def test_upserts_are_merged_into_a_new_base(spark, odd, tmp_path):
    """Many small batches with a merge after every second give the latest row of every order."""
    export, out = cleaning.export(spark, odd), run_dir(spark, "test_upsert")
    export.repartition(5, "row_no").write.parquet(str(tmp_path / "order_export.parquet"))
    stream = ST.read_stream(spark, str(tmp_path / "order_export.parquet"), ORDER_EXPORT, max_files=1)
    found = ST.upsert_stream(stream, out, ["order_ref"], ingest.ORDER_VERSION, merge_every=2)
    assert spark.read.parquet(f"{out}/base").select("batch_id").distinct().count() == 2
    assert_same_rows(found.toPandas(), upsert.latest_per_key(export.where("order_ref is not null"), ["order_ref"], ingest.ORDER_VERSION).toPandas())


def test_merges_are_order_free_and_idempotent(spark, odd):
    df = cleaning.export(spark, odd).where(F.col("order_ref").isNotNull())
    a, b = df.where(F.col("row_no") % 2 == 0), df.where(F.col("row_no") % 2 == 1)
    key, ver = ["order_ref"], ["loaded_at", "source_file", "row_no"]
    ab = upsert.merge(upsert.merge(None, a, key, ver), b, key, ver).toPandas()
    ba = upsert.merge(upsert.merge(None, b, key, ver), a, key, ver).toPandas()
    abb = upsert.merge(upsert.merge(upsert.merge(None, a, key, ver), b, key, ver), b, key, ver).toPandas()
    assert_same_rows(ab, ba)
    assert_same_rows(abb, ab)


@pytest.mark.parametrize("depth", ["quick_scan", "deep_dive"])
def test_full_run_records_every_stage(spark, odd, depth):
    log = jobs.full_run(spark, odd, depth=depth).collect()
    assert [r.stage for r in log] == ["cleaning", "analysis", "visualization", "report", "summary"]
    assert all(r.status == "completed" for r in log), [(r.stage, r.error_message) for r in log]


def test_streams_read_tables_of_many_files(spark, odd, tmp_path):
    cleaning.export(spark, odd).repartition(4).write.parquet(str(tmp_path / "order_export.parquet"))
    assert_same_rows(ingest.stream_daily_revenue(spark, str(tmp_path)).toPandas(),
                     ingest.stream_daily_revenue(spark, odd).toPandas())


def test_store_days_can_be_merged_again_and_again(spark, odd):
    table = f"{run_dir(spark, 'test')}/store_day"
    counts = [ingest.store_daily_upsert(spark, odd, table).count() for _ in range(3)]
    assert counts[0] == counts[1] == counts[2] > 0


def test_runs_append_to_one_log(spark, root):
    def runs(log, job):
        table = spark.read.parquet(steps.log_table(spark, log)).where(F.col("job") == job)
        return [(r.run, r["count"]) for r in table.groupBy("run").count().collect()]

    base_dir = f"{root}/sf0.001"
    missing = cleaning.export(spark, base_dir).where("customer_ref is null").count()
    cleaning.drop_missing_customer(spark, base_dir)
    earlier = len(runs("change_log", "drop_missing_customer"))
    cleaning.drop_missing_customer(spark, base_dir)
    cleaning.dedup_orders(spark, base_dir)
    assert len(runs("change_log", "drop_missing_customer")) == earlier + 1
    assert runs("change_log", "dedup_orders")
    logged = spark.read.parquet(steps.log_table(spark, "change_log")).where("operation = 'drop_missing'")
    assert {r.affected_count for r in logged.where("job = 'drop_missing_customer'").collect()} >= {missing}

    records = results.run_manifest(spark, base_dir).count()
    results.run_manifest(spark, base_dir)
    assert {n for _, n in runs("run_audit", "run_manifest")} >= {records}
    assert len(runs("run_audit", "run_manifest")) >= 2
