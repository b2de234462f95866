"""Audits how corpus filters overlap, over files that arrive one batch after another.

For every source and every order in which the filters can run, the audit tells how many
documents each filter removes, how many it would have removed had others not come first, and
how many only it catches.

Four filters look at one text. The fifth removes repeats: documents whose text a document with
a smaller id has. With it, a document's outcome can change when a later file brings a smaller
id. A state table keyed by text therefore holds each text's smallest id so far and what its row
failed. When a smaller one arrives, the earlier row is taken back from the counters and counted
anew as a repeat. The counters are sums of such changes, so they are always those of all files
so far.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

FILTERS = "ABCDE"
REPEAT = 16  # bit of filter E
GOOD, TOXIC = 32, 64  # bits of the labels
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
COUNTERS = "part string, flags int, n long"
# Texts by hash: the smallest id in a batch (or in the state, then held), rows with it and rows in all,
# and the smallest id after the batch.
TEXTS = "key binary, part string, flags int, doc_id long, n_lowest long, n long, held boolean, lowest long"


def text_flags(text: str | None) -> tuple[bytes, int]:
    """Hash of a text, and the bits of the filters A to D that it fails: fewer than 50 words;
    under 65% distinct words; over 5% capitals A-Z; any of ``SYMBOLS``. Words stand between
    ASCII blanks."""
    text = text or ""
    data = text.encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return hashlib.md5(data).digest(), ((len(words) < 50) + 2 * (100 * len(set(words)) < 65 * len(words))
                                        + 4 * (100 * capitals > 5 * len(text)) + 8 * (len(data.translate(None, SYMBOLS)) < len(data)))


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, source) its text's hash as key, doc_id, part (the source,
    an empty string if null) and flags: the failed filters A to D and whether ``labels`` (doc_id,
    quality, toxic; any row of the document counts) call it good or toxic. Rows without an id share
    a null key and the id 0, so that none of them repeats another."""

    def judge(batches):
        for batch in batches:
            keys, flags = zip(*map(text_flags, batch.column("text").to_pylist()), strict=True) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), batch.column("doc_id"), batch.column("part"), pa.array(flags, pa.int32())],
                                             names=["key", "doc_id", "part", "flags"])

    of_doc = labels.groupBy(F.col("doc_id").cast("long").alias("labelled")).agg(
        (F.max(F.when(F.col("quality") == 1, GOOD).otherwise(0)) + F.max(F.when(F.col("toxic") == 1, TOXIC).otherwise(0))).alias("labels"))
    rows = docs.select("text", F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part")).mapInArrow(
        judge, "key binary, doc_id long, part string, flags int")
    return rows.join(of_doc, F.col("doc_id") == F.col("labelled"), "left").select(
        F.when(F.col("doc_id").isNotNull(), F.col("key")).alias("key"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "part",
        (F.col("flags") + F.coalesce("labels", F.lit(0))).alias("flags"))


def merge_texts(rows: DataFrame, state: DataFrame) -> DataFrame:
    """``TEXTS`` of a batch of judged ``rows``, and those of the ``state``, the rows that earlier batches
    left, whose text has a smaller id now.

    Rows are counted per text, part and flags first, so a text that very many documents share
    is a few rows when its smallest id is looked for."""
    same = ["key", "part", "flags"]
    new = rows.groupBy(*same, "doc_id").agg(F.count("*").alias("n")).groupBy(*same).agg(
        F.min(F.struct("doc_id", "n")).alias("low"), F.sum("n").alias("n")).select(
        *same, "low.doc_id", F.col("low.n").alias("n_lowest"), "n", F.lit(False).alias("held"))
    held = state.where("not held and doc_id = lowest").select(*same, "doc_id", "n_lowest", F.lit(0).cast("long").alias("n"), F.lit(True).alias("held"))
    text = W.partitionBy("key")
    before = F.min(F.when(F.col("held"), F.col("doc_id"))).over(text)
    return new.union(held).withColumns({"lowest": F.min("doc_id").over(text), "before": before}).where(
        "not held or doc_id = before and doc_id > lowest").drop("before")


def counter_changes(texts: DataFrame) -> DataFrame:
    """How the merged texts of a batch change the counters: part, flags, n."""
    first, repeats = F.col("doc_id") == F.col("lowest"), F.col("flags").bitwiseOR(F.lit(REPEAT))
    change = lambda flags, n: F.struct(flags.cast("int").alias("flags"), n.alias("n"))
    found = F.when(~F.col("held"), F.array(
        change(F.col("flags"), F.when(first, F.col("n_lowest")).otherwise(0)),
        change(repeats, F.col("n") - F.when(first, F.col("n_lowest")).otherwise(0)))).when(
        # no longer the smallest id: taken back, and counted as repeats instead
        ~first, F.array(change(F.col("flags"), -F.col("n_lowest")), change(repeats, F.col("n_lowest"))))
    return texts.select("part", F.explode(found).alias("change")).groupBy("part", "change.flags").agg(F.sum("change.n").alias("n"))


def count_stream(docs: DataFrame, labels: DataFrame, out_dir: str) -> DataFrame:
    """Process all files that the stream ``docs`` has now, and return the counters (part, flags, n)
    of all files so far. ``out_dir`` keeps the stream's progress, the state and each batch's
    changes: a second call continues there, after a stop or when files were added."""
    spark = docs.sparkSession
    out_dir = out_dir.rstrip("/")
    for name, schema in (("texts", TEXTS), ("counters", COUNTERS)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{out_dir}/{name}/batch=-1")

    def write(batch: DataFrame, batch_id: int) -> None:
        # a batch that is repeated after a failure replaces its own rows and ignores them as state
        rows = judged(batch, labels)
        state = spark.read.schema(f"{TEXTS}, batch long").parquet(f"{out_dir}/texts").where(F.col("batch") < batch_id)
        texts = f"{out_dir}/texts/batch={batch_id}"
        merge_texts(rows, state).write.mode("overwrite").parquet(texts)
        counter_changes(spark.read.schema(TEXTS).parquet(texts)).write.mode("overwrite").parquet(f"{out_dir}/counters/batch={batch_id}")

    docs.writeStream.foreachBatch(write).trigger(availableNow=True).option(
        "checkpointLocation", f"{out_dir}/checkpoint").start().awaitTermination()
    return spark.read.schema(COUNTERS).parquet(f"{out_dir}/counters").groupBy("part", "flags").agg(F.sum("n").alias("n")).where("n != 0")


def every_order(counters: DataFrame) -> DataFrame:
    """For every part, every order of the filters and every step: filter_order, step, and the documents kept
    after the step, removed by it, redundant (failing its filter, removed earlier),
    unique_fails (failing no other filter), good_lost and toxic_lost (removed here, labelled so),
    and shapley, what the filter removes summed over all orders."""
    orders = list(permutations(range(len(FILTERS))))
    steps = [("".join(FILTERS[f] for f in order), i + 1, sum(1 << f for f in order[:i]), 1 << f)
             for order in orders for i, f in enumerate(order)]
    spark = counters.sparkSession
    # what a step does depends only on its filter and on the set of those before it
    places = F.explode(F.array(*[F.struct(F.lit(a).alias("before"), F.lit(b).alias("bit")) for a, b in sorted({s[2:] for s in steps})]))
    failed = F.col("flags").bitwiseAND(2 ** len(FILTERS) - 1)
    fails, earlier = failed.bitwiseAND(F.col("bit")) != 0, failed.bitwiseAND(F.col("before")) != 0
    removed = fails & ~earlier
    measures = {"kept": ~fails & ~earlier, "removed": removed, "redundant": fails & earlier, "unique_fails": failed == F.col("bit"),
                "good_lost": removed & (F.col("flags").bitwiseAND(GOOD) != 0), "toxic_lost": removed & (F.col("flags").bitwiseAND(TOXIC) != 0)}
    # of all orders, a document is removed by each of its failed filters equally often
    share = F.when(fails, F.lit(len(orders)) / F.bit_count(failed)).otherwise(0).cast("long")
    sums = counters.select("*", places.alias("place")).select("part", "flags", "n", "place.*").groupBy("part", "before", "bit").agg(
        *[F.sum(F.when(c, F.col("n")).otherwise(0)).alias(name) for name, c in measures.items()], F.sum(F.col("n") * share).alias("shapley"))
    listed = spark.createDataFrame(steps, "filter_order string, step int, before int, bit int")
    return sums.join(F.broadcast(listed), ["before", "bit"]).select("part", "filter_order", "step", *measures, "shapley")


def audit_filters(spark: SparkSession, docs_path: str, labels: DataFrame, out_dir: str, batches: int = 4) -> DataFrame:
    """``every_order`` over all Parquet files of the documents table at ``docs_path``, read as a stream
    in about ``batches`` batches. Texts that are null count as empty. Documents without an id are
    never repeats, nor do they make others repeats; neither do rows with equal ids and texts. An empty table
    gives no rows."""
    table = spark.read.parquet(docs_path)
    files = -(-len(table.inputFiles()) // batches)
    # a stream reads a plain path only if it is a folder; a pattern also finds a single file
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", max(1, files)).parquet(f"{docs_path[:-1]}[{docs_path[-1]}]")
    return every_order(count_stream(stream, labels, out_dir))
