"""Mixing of sources to target weights, with a curriculum over the training run.

Each source gets a share of all words by weight. Its documents are taken in a fixed
random order, again from the start where the share exceeds the source. How a source's
weight changes over the run is a schedule; its integral says which part of the source's
words is due by which position of the run, and the inverse gives each document its
position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from scour.llm.storage import lookup, stored

WEIGHTS = (5, 2, 1)
# Weight of a source at the start and the end of the run, relative to its mean, changing evenly.
SCHEDULES = ((0.5, 1.5), (1.0, 1.0), (1.5, 0.5))
MAX_REPEATS = 3
# Parts into which the documents of a source are dealt by hash to sum their sizes in order.
CELLS = 16384


def of_source(values: list[float]) -> Column:
    """The value whose turn it is at a source's number."""
    return F.get(F.array(*[F.lit(float(v)) for v in values]), F.col("source_number") % len(values))


def mix_targets(sizes: DataFrame, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS,
                schedules: tuple = SCHEDULES) -> DataFrame:
    """Add source_number, target and start_rate to ``sizes`` (source, source_size; one row per source).
    start_rate is the demand of all sources together at the start of the run, relative to its mean.

    Sources in code point order, null last, take the weights in turn and share all words
    by them. No target exceeds ``max_repeats`` times its source; what is above goes to the
    others by weight. A source reaches its limit if, with every source at the level at which
    it does so, the targets don't exceed the whole."""
    everything, by_level = W.partitionBy(), W.orderBy("level", "source_number")
    upto, above = by_level.rowsBetween(W.unboundedPreceding, 0), by_level.rowsBetween(1, W.unboundedFollowing)
    numbered = sizes.withColumn("source_number", F.row_number().over(W.orderBy(F.asc_nulls_last("source"))) - 1)
    weight = of_source(weights)
    limited = numbered.withColumns({"weight": weight, "limit": F.col("source_size") * float(max_repeats)}).withColumn(
        "level", F.col("limit") / F.col("weight"))
    full = F.sum("limit").over(upto) + F.col("level") * F.coalesce(F.sum("weight").over(above), F.lit(0.0))
    marked = limited.withColumns({"full": full, "whole": F.sum("source_size").over(everything)}).withColumn(
        "is_full", F.col("full") <= F.col("whole"))
    open_words = F.col("whole") - F.sum(F.when(F.col("is_full"), F.col("limit")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("is_full"), 0.0).otherwise(F.col("weight"))).over(everything)
    shared = marked.withColumns({"open_words": open_words, "open_weight": open_weight}).select(
        "source", "source_size", "source_number", F.when(F.col("is_full"), F.col("limit")).otherwise(
            F.col("open_words") * F.col("weight") / F.col("open_weight")).alias("target"))
    at_start = F.sum(F.col("target") * of_source([2 * a / (a + b) for a, b in schedules])).over(everything)
    return shared.withColumn("start_rate", F.coalesce(at_start / F.nullif(F.sum("target").over(everything), F.lit(0.0)), F.lit(1.0)))


def mix_documents(docs: DataFrame, weights: tuple = WEIGHTS, max_repeats: int = MAX_REPEATS,
                  schedules: tuple = SCHEDULES) -> DataFrame:
    """Add size (words of the text, 0 for null), source_size, source_number, target, start_rate, words_before
    (of the source, in its fixed random order) and taken to every row.

    ``taken`` counts the words that the mix takes from the document, repeats included. In a
    source's last pass, one document at most is taken in part. The order depends on doc_id and
    size only, so that reruns agree; equal rows share what falls to them. Columns of these names
    in the input are replaced."""
    order = F.xxhash64("doc_id", "size")
    sized = docs.drop("source_size", "source_number", "target", "start_rate", "words_before", "taken").withColumn(
        "size", F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")).withColumn(
        "__cell", F.pmod(order, F.lit(CELLS)))
    cells = stored(sized.groupBy("source", "__cell").agg(F.sum("size").alias("words")), "mix_cells")
    targets = mix_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats, schedules)
    earlier = F.coalesce(F.sum("words").over(W.partitionBy("source").orderBy("__cell").rowsBetween(W.unboundedPreceding, -1)),
                         F.lit(0))
    starts = cells.withColumn("__earlier", earlier).alias("c").join(
        F.broadcast(targets).alias("t"), F.col("c.source").eqNullSafe(F.col("t.source"))).select(
        F.col("c.source").alias("__source"), F.col("__cell").alias("__of_cell"), "__earlier", "source_size", "source_number", "target",
        "start_rate")
    within = F.sum("size").over(W.partitionBy("source", "__cell").orderBy(order, "doc_id", "size")
                                .rowsBetween(W.unboundedPreceding, W.currentRow)) - F.col("size")
    placed = sized.withColumn("words_before", within).join(
        lookup(stored(starts, "mix_starts")), F.col("source").eqNullSafe(F.col("__source")) & (F.col("__cell") == F.col("__of_cell")))
    placed = placed.withColumn("words_before", F.col("words_before") + F.col("__earlier"))
    due = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(due / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    rest = F.least(F.greatest(due - passes * F.col("source_size") - F.col("words_before"), F.lit(0)), F.col("size"))
    return placed.withColumn("taken", passes * F.col("size") + rest).drop("__cell", "__source", "__of_cell", "__earlier")


def position(share: Column, start: Column, end: Column, start_rate: Column) -> Column:
    """Position in the run, as the share of all sources' words that come before it, at which
    ``share`` of a source's words is due if its weight changes evenly from ``start`` to ``end``."""
    level = F.sqrt(start * start + (end * end - start * start) * share)
    time = F.when(start == end, share).otherwise((level - start) / (end - start))
    return time * (start_rate + (1 - start_rate) * time)


def mix_schedule(docs: DataFrame, weights: tuple = WEIGHTS, schedules: tuple = SCHEDULES) -> DataFrame:
    """The columns of ``mix_documents`` and positions: where in the training run each copy of the
    document that the mix takes has its place, rising; empty if none is taken."""
    start, end = (of_source(side) for side in zip(*schedules, strict=True))
    share = lambda copy: F.least((copy * F.col("source_size") + F.col("words_before")) / F.col("target"), F.lit(1.0))
    copies = F.sequence(F.lit(0).cast("long"), F.floor((F.col("taken") - 1) / F.col("size")))
    return mix_documents(docs, weights, schedules=schedules).withColumn("positions", F.when(F.col("taken") > 0, F.transform(
        copies, lambda copy: position(share(copy), start, end, F.col("start_rate")))).otherwise(F.array().cast("array<double>")))


def training_order(docs: DataFrame, weights: tuple = WEIGHTS, schedules: tuple = SCHEDULES) -> DataFrame:
    """The documents as the mix takes them, sorted by position in the training run: whole
    copies, and for at most one document per source its first words. Documents without words
    are not taken. Columns are those of ``docs`` with position added."""
    copies = mix_schedule(docs, weights, schedules).select("*", F.posexplode("positions").alias("__copy", "__position"))
    words = F.least("size", F.col("taken") - F.col("__copy") * F.col("size"))
    # pieces of a word and the blanks after it; blanks before the first word are a piece of their own
    pieces = F.split("text", r"(?<=[ \t-\r])(?=[^ \t-\r])")
    begun = F.array_join(F.slice(pieces, F.lit(1), (words + F.when(F.col("text").rlike(r"\A[ \t-\r]"), 1).otherwise(0)).cast("int")), "")
    ordered = copies.withColumns({
        "text": F.when(words < F.col("size"), begun).otherwise(F.col("text")), "position": F.col("__position")})
    return ordered.select(*[c for c in docs.columns if c != "position"], "position").orderBy("position", "doc_id")
