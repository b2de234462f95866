"""Finds passages of benchmark items in documents and takes them out.

Benchmark texts are cut into windows of consecutive normalised words, whose hashes go to
every executor. Documents are scanned once, without a shuffle: each of their own windows is
looked up by hash and, if found, compared word by word.

Only a bounded part of the benchmark is broadcast at a time. A larger one is cut into blocks
by hash, and the documents are scanned once for each block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scour.llm.shingles import mix, word_hashes
from scour.llm.storage import stored
from scour.llm.tokens import slices

# Consecutive words that tell a passage of a benchmark item.
WINDOW_WORDS = 10
# Benchmark text in one broadcast. The index takes about ten times as much memory.
BLOCK_BYTES = 16_000_000
# Characters hashed at once; the work arrays take some tens of bytes for each.
SLICE_CHARS = 500_000
# A word is a run of digits, letters a-z and characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
_BETWEEN = np.array([b < 128 and not WORD.match(chr(b).translate(_CAPITALS)) for b in range(256)])
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2 ** 64)


def words_of(text: str) -> list[str]:
    """Normalised words of a text: A-Z are read as a-z, other letters stay."""
    return WORD.findall(text.translate(_CAPITALS))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive ones of the word hashes."""
    up, down = np.full((2, len(words) + 1), _STEP, np.uint64)
    down[:] = _BACK
    up[0] = down[0] = 1
    up, down = np.cumprod(up), np.cumprod(down)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:-1])])
    return mix((sums[size:] - sums[:-size]) * down[:max(0, len(words) - size + 1)] + np.uint64(size))


class WindowIndex(NamedTuple):
    """Windows of some benchmark items, in the order of their hashes."""

    sizes: list[int]      # numbers of words that windows have
    hashes: np.ndarray
    places: np.ndarray    # where in ``text`` the window's first word stands
    owners: np.ndarray    # which of ``items`` has the window
    items: list[str | None]
    text: bytes           # normalised words of all items, each followed by a blank
    maybe: np.ndarray     # whether any hash has these upper 20 bits

    def holders(self, window_hash: int, window: bytes) -> set[int]:
        """Items that have exactly this window, a word sequence with blanks between and after."""
        low, high = np.searchsorted(self.hashes, np.uint64(window_hash)), np.searchsorted(
            self.hashes, np.uint64(window_hash), side="right")
        return {int(self.owners[i]) for i in range(low, high) if self.text.startswith(window, int(self.places[i]))}


def index_windows(items: list[tuple[str | None, str | None]], size: int = WINDOW_WORDS) -> WindowIndex:
    """Index of the (id, text) pairs. An item with fewer than ``size`` words is one window, an
    item without words has none."""
    joined = [" ".join(words_of(text or "")).encode() for _, text in items]
    words, counts = word_hashes(joined, _BETWEEN)
    text = b"".join(t + b" " for t in joined if t)
    bytes_ = np.frombuffer(text, np.uint8)
    word_starts = np.concatenate([[0], np.flatnonzero(bytes_ == 32) + 1])[:-1]
    owner = np.repeat(np.arange(len(items)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
    own = np.minimum(np.repeat(counts, counts), size)
    hashes, places, owners, sizes = [], [], [], np.unique(own).tolist()
    for n in sizes:
        at = np.flatnonzero((own == n) & (left >= n))
        hashes.append(window_hashes(words, n)[at])
        places.append(word_starts[at])
        owners.append(owner[at])
    hashes, places, owners = (np.concatenate([np.empty(0, t), *x]) for x, t in (
        (hashes, np.uint64), (places, np.int64), (owners, np.int64)))
    order = np.argsort(hashes, kind="stable")
    maybe = np.zeros(2 ** 20, bool)
    maybe[hashes >> np.uint64(44)] = True
    return WindowIndex(sizes, hashes[order], places[order], owners[order], [i for i, _ in items], text, maybe)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges [first, last) in order, those that overlap or touch joined."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def scan(texts: list[str], index: WindowIndex) -> tuple[np.ndarray, dict[int, tuple[list[tuple[int, int]], set[int]]]]:
    """Number of words of each text, and for texts with windows of the index the ranges of
    words inside them and the items that have them."""
    hashes, counts = word_hashes([t.encode() for t in texts], _BETWEEN)
    ends = np.cumsum(counts)
    end_of_text = np.repeat(ends, counts)
    hits: dict[int, list[tuple[int, int, int]]] = {}
    for n in index.sizes:
        windows = window_hashes(hashes, n)
        at = np.flatnonzero(index.maybe[windows >> np.uint64(44)])
        at = at[at + n <= end_of_text[at]]
        found = windows[at]
        nearest = np.minimum(np.searchsorted(index.hashes, found), len(index.hashes) - 1)
        same = index.hashes[nearest] == found
        at, found = at[same], found[same]
        of_text = np.searchsorted(ends, at, side="right")
        for t, place, h in zip(of_text.tolist(), (at - (ends - counts)[of_text]).tolist(), found.tolist(), strict=True):
            hits.setdefault(t, []).append((place, n, h))
    out = {}
    for t, places in hits.items():
        words = words_of(texts[t])
        known: dict[bytes, set[int]] = {}
        spans = []
        for place, n, h in places:
            window = "".join(w + " " for w in words[place:place + n]).encode()
            if window not in known:
                known[window] = index.holders(h, window)
            if known[window]:
                spans.append((place, place + n))
        if spans:
            out[t] = _merged(spans), set().union(*known.values())
    return counts, out


def _blocks(benchmark: DataFrame, block_bytes: int) -> tuple[int, Iterator[list[tuple[str | None, str | None]]]]:
    """The distinct (id, text) pairs of the benchmark in lists of about ``block_bytes``, and
    how many lists. An empty benchmark is one empty list."""
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text").distinct()
    n = -(-(items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1) // block_bytes)
    parts = (items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == i) for i in range(n))
    return n, ([(r.id, r.text) for r in part.collect()] for part in parts)


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
                  block_bytes: int = BLOCK_BYTES, keep_text: bool = True) -> DataFrame:
    """For every row of ``docs`` (text string, any other columns): row, a struct of the other
    columns; text, unless it isn't kept; n_words; hit_ranges, the ranges [first, last) of words
    inside windows of ``benchmark`` (item_id, text); and items, the sorted ids of the items
    that have these windows.

    A null text has no words. An item without an id marks words but isn't listed; items that
    share an id count as one. An empty benchmark marks nothing."""

    def scanner(shared, schema):
        def run(batches):
            index = shared.value
            for batch in batches:
                texts = [t or "" for t in batch.column("text").to_pylist()]
                for a, b in slices(texts, SLICE_CHARS):
                    counts, found = scan(texts[a:b], index)
                    part = batch.slice(a, b - a)
                    spans, items = part.column("hit_ranges").to_pylist(), part.column("items").to_pylist()
                    for t, (new, owners) in found.items():
                        spans[t] = [{"first": x, "last": y} for x, y in _merged(
                            [(s["first"], s["last"]) for s in spans[t]] + new)]
                        items[t] = sorted({*items[t], *(index.items[i] for i in owners)} - {None})
                    columns = {"row": part.column("row"), "text": part.column("text"), "n_words": pa.array(counts, pa.int64()),
                               "hit_ranges": pa.array(spans, batch.schema.field("hit_ranges").type),
                               "items": pa.array(items, batch.schema.field("items").type)}
                    yield pa.RecordBatch.from_pydict({c: columns[c] for c in schema.names})
        return run

    spark = docs.sparkSession
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    found = docs.select(others.alias("row"), "text", F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<struct<first:int,last:int>>").alias("hit_ranges"),
                        F.array().cast("array<string>").alias("items"))
    n, blocks = _blocks(benchmark, block_bytes)
    for i, items in enumerate(blocks):
        schema = T.StructType([f for f in found.schema if keep_text or i < n - 1 or f.name != "text"])
        shared = spark.sparkContext.broadcast(index_windows(items, size))
        found = (stored(found, "benchmark_scan") if i else found).mapInArrow(scanner(shared, schema), schema)
    return found


def _n_hit() -> Column:
    return F.aggregate("hit_ranges", F.lit(0).cast("long"), lambda a, r: a + r["last"] - r["first"])


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_hit (words inside windows of benchmark
    items), n_items, items_sha256 (of the comma-joined sorted item ids) and contaminated."""
    found = find_passages(docs.select("doc_id", "text"), benchmark, size, block_bytes, keep_text=False)
    return found.select("row.doc_id", "n_words", _n_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256")).withColumn(
        "contaminated", F.col("n_hit") > 0)


def without_ranges(text: str, hit_ranges: list[tuple[int, int]]) -> str:
    """The text without the given ranges of words and what stands between the words of each."""
    places = [m.span() for m in WORD.finditer(text.translate(_CAPITALS))]
    kept, end = [], 0
    for first, last in hit_ranges:
        kept.append(text[end:places[first][0]])
        end = places[last - 1][1]
    return "".join([*kept, text[end:]])


def remove_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, drop_percent: int = 50) -> DataFrame:
    """``docs`` without passages of ``benchmark``. Documents of which at least ``drop_percent``
    of the words lie in such passages are removed whole."""

    def cut(batches):
        for batch in batches:
            spans = [[(s["first"], s["last"]) for s in x] for x in batch.column("hit_ranges").to_pylist()]
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(
                [without_ranges(t, s) if s else t for t, s in zip(texts, spans, strict=True)], pa.string())], names=["row", "text"])

    kept = find_passages(docs, benchmark, size).where((_n_hit() == 0) | (100 * _n_hit() < drop_percent * F.col("n_words")))
    cleaned = kept.select("row", "text", "hit_ranges").mapInArrow(cut, kept.select("row", "text").schema)
    return cleaned.select(*["text" if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
