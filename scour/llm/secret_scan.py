"""Secrets in texts: fixed patterns, and tokens that look random.

A token looks random if a character Markov model of random strings explains it much
better than one of ordinary identifiers does. Both models are trained from labelled
samples; their log-likelihood ratio per pair of neighbouring characters is one table.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.llm.columns import blocks, let, running, running_totals

# Formats of credentials as they are searched for.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
# Kind, pattern, group whose length counts, its least length.
PATTERNS = [("assign", ASSIGN, 1, 12), ("access", ACCESS, 0, 18), ("hex", r"[0-9a-f]{16,}", 0, 16)]
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

SAMPLE_TOKENS = 20_000   # random strings, and about as many documents for ordinary words
MASK = "[secret]"


def labelled_samples(spark: SparkSession, docs: DataFrame, size: int = SAMPLE_TOKENS) -> DataFrame:
    """Training rows (token, random): ``size`` strings made from hashes, in the alphabets
    that keys use, and the words of six letters or more of about ``size`` documents picked
    by a hash of their doc_id, each also with a number of up to four digits as file names and
    paths have it."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    made = spark.range(size).select(F.when(F.col("id") % 4 == 0, digest).when(
        F.col("id") % 4 == 1, F.upper(F.translate(F.base64(F.unhex(digest)), "+/=", ""))).otherwise(
        F.base64(F.unhex(digest))).alias("token"), F.lit(True).alias("random"))
    share = -(-docs.count() // size) or 1
    words = F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(r"[A-Za-z_-]{6,}"), F.lit(0))))
    ordinary = (docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).select(words.alias("token"))
                .distinct().withColumn("random", F.lit(False)))
    mark = lambda k: F.get(F.array(*map(F.lit, "-_/")), F.pmod(F.xxhash64("token", F.lit(k)), F.lit(3)).cast("int"))
    numbered = ordinary.select(F.concat(mark(0), "token", mark(1), F.pmod(F.xxhash64("token"), F.lit(2100)).cast("string"),
                                        mark(2)).alias("token"), "random")
    return made.union(ordinary).union(numbered)


def train_ratio(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each pair of neighbouring
    characters, at 128 * first + second. Pairs that a class lacks count as seen once
    in 20; characters are those from code 0 to 127."""
    codes = F.transform(F.sequence(F.lit(1), F.length("token") - 1), lambda i: (
        F.ascii(F.substring(F.col("token"), i, F.lit(1))) * 128 + F.ascii(F.substring(F.col("token"), i + 1, F.lit(1)))))
    pairs = samples.where(F.length("token") > 1).select("random", F.explode(codes).alias("pair"))
    counts = {True: {}, False: {}}
    for random, pair, n in pairs.where("pair < 16384").groupBy("random", "pair").count().collect():
        counts[random][pair] = n
    def log_share(random: bool) -> list[float]:
        seen = counts[random]
        after = [sum(seen.get(128 * a + b, 0) for b in range(128)) for a in range(128)]
        return [math.log((seen.get(p, 0) + 0.05) / (after[p // 128] + 0.05 * 64)) for p in range(128 * 128)]
    return [a - b for a, b in zip(log_share(True), log_share(False), strict=True)]


def _spans(text: Column, kind: str, order: int, pattern: str, group: int, least: int,
           wanted: Callable[[Column], Column] | None = None) -> Column:
    """Matches of a pattern as (start, order, end, kind), in code points, if ``wanted`` holds for what was matched."""
    empty = F.array().cast("array<struct<start:bigint,order:int,end:bigint,kind:string>>")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    held = lambda m: F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else m
    fits = lambda value: (F.length(value) >= least) & (wanted(value) if wanted else F.lit(True))

    def place(m: Column) -> Column:
        # the text between matches gives their places
        gaps = F.split(text, pattern, -1)
        steps = lambda g: F.transform(m, lambda x, i: (F.length(x) + F.length(F.get(g, i))).cast("long"))
        spans = let(gaps, lambda g: let(running_totals(steps(g)), lambda p: let(held(m), lambda v: F.transform(
            m, lambda x, i: F.struct(
                (F.get(p, i) + F.length(F.get(g, i))).alias("start"), F.lit(order).alias("order"),
                F.get(p, i + 1).alias("end"),
                F.when(fits(F.get(v, i)), F.lit(kind)).alias("kind"))))))
        return F.filter(spans, lambda s: s["kind"].isNotNull())

    return let(found, lambda m: F.when(F.size(m) == 0, empty).otherwise(place(m)))


def _number_below(ordered: Column, bound: Column) -> Column:
    """How many numbers of a rising array are below ``bound``, by halving."""
    span = F.struct(F.lit(0).alias("low"), F.size(ordered).alias("high"))

    def halve(at: Column, _: Column) -> Column:
        middle = F.floor((at["low"] + at["high"]) / 2).cast("int")
        below = (at["low"] < at["high"]) & (F.get(ordered, middle) < bound)
        return F.struct(F.when(below, middle + 1).otherwise(at["low"]).alias("low"),
                        F.when(below, at["high"]).otherwise(F.least(middle, at["high"])).alias("high"))

    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(ordered) + 1.0)).cast("int"))
    return F.aggregate(steps, span, halve, lambda at: at["low"])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, ratio: list[float], least_ratio: float = 12.0) -> DataFrame:
    """Add secrets, an array of (start, order, end, kind) sorted by start, to every row.

    Kinds are assign, access and hex for the fixed patterns, and random for other tokens of
    20 characters or more with a digit whose log-likelihood ratio is at least
    ``least_ratio`` and that overlap no span of the other kinds. Places are code points, the
    end exclusive. A null text has no secrets."""
    text = F.coalesce(F.col("text"), F.lit(""))
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratio)), ",").cast("array<double>")
    based = docs.drop("secrets").withColumn("__base", F.array_sort(reduce(F.concat, [
        _spans(text, kind, k, pattern, group, least) for k, (kind, pattern, group, least) in enumerate(PATTERNS)])))
    codes = lambda token: F.transform(F.split(token, ""), lambda c: F.ascii(c))
    score = lambda token: let(codes(token), lambda c: F.aggregate(
        F.sequence(F.lit(1), F.size(c) - 1), F.lit(0.0),
        lambda a, i: a + F.get(table, F.get(c, i - 1) * 128 + F.get(c, i))))
    tokens = _spans(text, "random", len(PATTERNS), TOKEN, 0, 20,
                    lambda token: token.rlike("[0-9]") & (score(token) >= least_ratio))
    # a span is free if as many others end before it as start before its end
    side = lambda name: F.array_sort(F.transform("__base", lambda b: b[name]))
    free = let(side("start"), lambda starts: let(side("end"), lambda ends: F.filter(tokens, lambda s: (
        _number_below(starts, s["end"]) == _number_below(ends, s["start"] + 1)))))
    random = F.when(F.size("__base") == 0, tokens).otherwise(free)
    return based.withColumn("secrets", F.array_sort(F.concat("__base", random))).drop("__base")


def secret_report(docs: DataFrame, ratio: list[float]) -> DataFrame:
    """Per row: doc_id, n_assign, n_access, n_hex, base_sha256 (hash of the list of spans
    found by fixed patterns) and spans (the list of all), each as kind:start:end."""
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return find_secrets(docs.select("doc_id", "text"), ratio).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"))


def mask_secrets(docs: DataFrame, ratio: list[float]) -> DataFrame:
    """Replace every secret in ``text`` by MASK, spans that overlap by one. Other texts,
    null ones too, stay as they are."""
    cut = lambda text, start, end: F.substring(text, (start + 1).cast("int"), F.greatest(end - start, F.lit(0)).cast("int"))
    reach = running(F.transform("secrets", lambda s: s["end"]), F.greatest)
    # what stands before each secret and is not part of an earlier one; null where they overlap
    kept = lambda r: F.transform("secrets", lambda s, i: F.struct(
        F.get(r, i).alias("start"), F.greatest(s["start"], F.get(r, i)).alias("end"), (s["start"] >= F.get(r, i)).alias("apart")))
    # each block of pieces is cut from its own part of the text, as a piece is found by counting from the start
    begin = lambda block: F.get(block, F.lit(0))["start"]
    replaced = lambda block: let(cut(F.col("text"), begin(block), F.element_at(block, -1)["end"]), lambda part: F.array_join(
        F.transform(block, lambda s: F.when(s["apart"], F.concat(
            cut(part, s["start"] - begin(block), s["end"] - begin(block)), F.lit(MASK))).otherwise("")), ""))
    masked = let(reach, lambda r: F.concat(
        F.array_join(F.transform(F.filter(blocks(kept(r)), lambda b: F.size(b) > 0), replaced), ""),
        cut(F.col("text"), F.element_at(r, -1), F.length("text").cast("long"))))
    found = find_secrets(docs, ratio)
    return found.withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))).drop("secrets")
