"""Structured Streaming jobs over landing export files.

Each job reads new files of a folder as a stream with a declared schema,
keeps its progress in a checkpoint under the shared folder and writes its
result table there, so a stopped job restarts where it left off without losing
or repeating a file:

* ``clean_stream``: the automatic cleaning fixes, line by line, appended to a
  parquet table (file sink, exactly once).
* ``dedup_stream``: first loaded copy of every content; each micro-batch keeps
  its own first copies and drops contents kept by earlier batches. An index holds only the hashes of
  kept contents, split by period; a batch reads those of its own periods.
* ``totals_stream``: running totals per key (an order day, an export file) in the
  state store, late lines included; each batch's updated keys are appended as a new
  version and the table view takes the latest version of every key.
* ``upsert_stream``: latest version of every order. A batch only appends its rows; they are merged
  when the table is read, and now and then into a new base. Lines without a key go to a quarantine table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scour.operators import checks, clean, upsert


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str = "*.parquet",
                max_files: int | None = None) -> DataFrame:
    """New parquet files of ``folder`` whose names match ``file_glob``, as a stream."""
    r = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.parquet(folder)


def _run(writer, checkpoint: str, available_now: bool = True):
    q = writer.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q
    handle = q.start()
    handle.awaitTermination()
    return handle


def clean_stream(stream: DataFrame, out_dir: str, money_columns: list[str], available_now: bool = True) -> str:
    """Append cleaned lines to ``out_dir``/table; returns the table path."""
    cleaned = clean.clean_automatic(stream, money_columns)
    table = f"{out_dir}/table"
    _run(cleaned.writeStream.format("parquet").option("path", table).outputMode("append"),
         f"{out_dir}/checkpoint", available_now)
    return table


def _write_batch(rows: DataFrame, table: str, batch_id: int, *partitions: str) -> None:
    """Write a batch's rows as a partition of their own, which a repeated batch replaces."""
    (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "batch_id").parquet(table))


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema, T.StructField("batch_id", T.IntegerType())])


def _create(spark: SparkSession, table: str, schema: str | T.StructType, *partitions: str) -> None:
    """Make an empty table, so that it can be read before the first batch has written to it."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*partitions).parquet(table)


def dedup_stream(stream: DataFrame, out_dir: str, content: list[str], order: list[str], period: Column,
                 available_now: bool = True) -> str:
    """Keep the first loaded copy of every content across all batches; returns the table path.

    ``period`` is text that equal contents share and that lines arriving together mostly have in common, such as
    the order month. A batch is compared with the kept contents of its own periods only, so its cost follows from
    them and not from the size of the table. Contents are compared by two independent 64-bit hashes."""
    spark = stream.sparkSession
    table, index = f"{out_dir}/table", f"{out_dir}/seen"
    columns = stream.columns
    schema = "a long, b long, period string, batch_id int"
    with_batch = _with_batch(stream.schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        firsts = checks.first_of_groups(batch, content, order, [c for c in columns if c not in content]).select(*columns)
        hashed = firsts.withColumns({"__a": F.xxhash64(F.lit("a"), *content), "__b": F.xxhash64(F.lit("b"), *content),
                                     "__period": F.coalesce(period, F.lit("none"))})
        periods = [r[0] for r in hashed.select("__period").distinct().collect()]
        seen = spark.read.schema(schema).parquet(index).where(F.col("period").isin(periods) & (F.col("batch_id") < batch_id))
        fresh = hashed.join(seen, (F.col("__period") == F.col("period")) & (F.col("__a") == F.col("a")) & (F.col("__b") == F.col("b")), "left_anti")
        _write_batch(fresh.drop("__a", "__b", "__period"), table, batch_id)
        kept = spark.read.schema(with_batch).parquet(table).where(F.col("batch_id") == batch_id)
        _write_batch(kept.select(F.xxhash64(F.lit("a"), *content).alias("a"), F.xxhash64(F.lit("b"), *content).alias("b"),
                                 F.coalesce(period, F.lit("none")).alias("period")), index, batch_id, "period")

    _create(spark, index, schema, "period", "batch_id")
    _create(spark, table, with_batch, "batch_id")
    _run(stream.writeStream.foreachBatch(write_batch), f"{out_dir}/checkpoint", available_now)
    return table


def totals_stream(totals: DataFrame, out_dir: str, available_now: bool = True) -> str:
    """Maintain ``totals``, an aggregate over a stream; returns the path of the versioned
    updates table."""
    updates = f"{out_dir}/updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, updates, batch_id)

    _run(totals.writeStream.outputMode("update").foreachBatch(write_batch), f"{out_dir}/checkpoint",
         available_now)
    return updates


def current_totals(spark: SparkSession, updates: str, key: list[str]) -> DataFrame:
    """Latest version of every key's totals."""
    return upsert.latest_per_key(spark.read.parquet(updates), key, ["batch_id"]).drop("batch_id")


def upsert_stream(stream: DataFrame, out_dir: str, key: list[str], version: list[str],
                  available_now: bool = True, merge_every: int = 32) -> DataFrame:
    """Maintain the latest version per key and return the current table.

    A batch appends the latest rows of its own keys. Every ``merge_every`` batches the rows of all keys so far are
    written as a new base, so reading merges one base with fewer batches than that. Rows without a
    key are quarantined."""
    spark = stream.sparkSession
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.where(~has_key), f"{out_dir}/quarantine", batch_id)
        _write_batch(upsert.latest_per_key(batch.where(has_key), key, version), f"{out_dir}/changes", batch_id)
        if batch_id % merge_every == merge_every - 1:
            _write_batch(current_rows(spark, out_dir, stream.schema, key, version, batch_id), f"{out_dir}/base", batch_id)

    for name in ("changes", "base"):
        _create(spark, f"{out_dir}/{name}", _with_batch(stream.schema), "batch_id")
    _run(stream.writeStream.foreachBatch(write_batch), f"{out_dir}/checkpoint", available_now)
    return current_rows(spark, out_dir, stream.schema, key, version)


def current_rows(spark: SparkSession, out_dir: str, schema: T.StructType, key: list[str], version: list[str],
                 upto: int | None = None) -> DataFrame:
    """Latest row per key of ``upsert_stream``, from the last base before batch ``upto`` (by default the last of all)
    and the batches after it."""
    base, changes = (spark.read.schema(_with_batch(schema)).parquet(f"{out_dir}/{name}") for name in ("base", "changes"))
    if upto is not None:
        base, changes = base.where(F.col("batch_id") < upto), changes.where(F.col("batch_id") <= upto)
    last = base.agg(F.max("batch_id")).first()[0]
    if last is None:
        return upsert.latest_per_key(changes.drop("batch_id"), key, version)
    rows = base.where(F.col("batch_id") == last).union(changes.where(F.col("batch_id") > last))
    return upsert.latest_per_key(rows.drop("batch_id"), key, version)


def current_version(spark: SparkSession, table: str) -> DataFrame:
    t = spark.read.parquet(table)
    last = t.agg(F.max("v").alias("v"))
    return t.join(F.broadcast(last), "v").drop("v")
