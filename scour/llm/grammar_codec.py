"""Token-id files compressed with a grammar.

Documents are written in ascending doc_id order, cut into shards of whole
documents. Within a shard frequent pairs of neighbouring ids are repeatedly replaced
by new symbols (Re-Pair) until none is left. Each pass replaces every frequent pair found in
it, the more frequent one where two overlap, instead of one pair at a time. A shard stores its rules
and how many ids each symbol stands for, so that any range of ids can be read without
expanding the rest.

A file is a parquet table with one row per shard: file_no and ids_before place the
shard, doc_ids and counts list its documents, first_rule is the symbol of the first
rule, and rules (pairs), lengths (ids per rule) and symbols hold little-endian 32-bit
integers.
"""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from scour.llm.storage import stored
from scour.llm.tokens import encoder, ranges, slices

END_ID = 0
# Larger shards repeat more of their pairs; a shard's tables take some tens of bytes an id.
SHARD_IDS = 1_000_000
SHARDS = ("file_no int, ids_before long, doc_ids array<long>, counts array<long>, first_rule long, "
          "rules binary, lengths binary, symbols binary")


def _frequent_pairs(pair: np.ndarray, least: int, salt: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs that occur ``least`` times or more, most frequent first; for each element of
    ``pair`` its rank among them (or a large number); and whether it was not counted. Pairs are
    counted in a hash table with one pair per slot; a pair that another one hides has
    its chance in the next pass, under another ``salt``."""
    none = np.int32(len(pair))
    bits = len(pair).bit_length()
    slot = (pair * np.uint64(0x9E3779B97F4A7C15 + 2 * salt) >> np.uint64(64 - bits)).astype(np.int32)
    table = np.zeros(1 << bits, np.uint64)
    table[slot] = pair
    held = table[slot] == pair
    counts = np.bincount(slot[held], minlength=len(table))
    often = np.flatnonzero(counts >= least)
    if not len(often):  # a frequent pair may still be hidden
        table, slot, counts = np.unique(pair, return_inverse=True, return_counts=True)
        held = np.ones(len(pair), bool)
        often = np.flatnonzero(counts >= least)
    often = often[np.argsort(-counts[often], kind="stable")]
    rank_of = np.full(len(table), none, np.int32)
    rank_of[often] = np.arange(len(often))
    return table[often], np.where(held, rank_of[slot], none), ~held


def compress(ids: np.ndarray, least: int = 12) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """first_rule, rules (n x 2), expansion lengths of the rules, and the symbols
    left when no pair of neighbours occurs ``least`` times any more."""
    seq = ids.astype(np.uint32)
    first = int(seq.max(initial=0)) + 1
    rules, size = np.empty((0, 2), np.uint32), np.ones(first, np.int64)
    # Where a frequent pair may start. A pair gets rarer from pass to pass, so once it is too rare
    # only pairs with a new symbol are counted in its place.
    places = np.arange(len(seq) - 1)
    for salt in itertools.count():
        if not len(places):
            break
        pairs, ranks, hidden = _frequent_pairs(seq[places].astype(np.uint64) << np.uint64(32) | seq[places + 1], least, salt)
        if not len(pairs):
            break
        # a pair gives way to a better one that overlaps it; of a run of equal ones every second is taken
        rank = np.full(len(seq) - 1, len(seq), np.int32)
        often = ranks < len(places)
        rank[places[often]] = ranks[often]
        take = rank < len(seq)
        take[1:] &= rank[1:] <= rank[:-1]
        take[:-1] &= rank[:-1] <= rank[1:]
        at = np.flatnonzero(take)
        runs = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        at = at[(np.arange(len(at)) - np.repeat(runs, np.diff(runs, append=len(at)))) % 2 == 0]
        used, number = np.unique(rank[at], return_inverse=True)
        new = np.stack([pairs[used] >> np.uint64(32), pairs[used] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        seq[at] = (first + len(rules) + number).astype(np.uint32)
        rules, size = np.concatenate([rules, new]), np.concatenate([size, size[new].sum(axis=1)])
        again, keep = np.zeros(len(seq), bool), np.ones(len(seq), bool)
        again[places[often | hidden]] = True
        again[at] = again[np.maximum(at - 1, 0)] = True
        keep[at + 1] = False
        seq = seq[keep]
        places = np.flatnonzero(again[keep][:-1])
    return first, rules, size[first:], seq


def expand(symbols: np.ndarray, first: int, rules: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while (deep := symbols >= first).any():
        at = np.arange(len(symbols)) + np.cumsum(deep) - deep
        out = np.empty(len(symbols) + int(deep.sum()), np.uint32)
        out[at] = symbols
        pair = rules[symbols[deep] - first]
        out[at[deep]], out[at[deep] + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def read_all(shard: dict) -> np.ndarray:
    """All ids of a shard. Each rule is expanded once and copied to where its symbol stands."""
    first = shard["first_rule"]
    rules, lengths, symbols = (np.frombuffer(shard[c], "<u4") for c in ("rules", "lengths", "symbols"))
    known = np.concatenate([np.arange(first, dtype=np.uint32), expand(np.arange(first, first + len(lengths), dtype=np.uint32),
                                                                      first, rules.reshape(-1, 2))])
    sizes = np.concatenate([np.ones(first, np.int64), lengths])
    return known[ranges((np.cumsum(sizes) - sizes)[symbols], sizes[symbols])]


def read_ids(shard: dict, start: int, count: int) -> np.ndarray:
    """``count`` ids of a shard from position ``start``, expanding only symbols that
    reach into that range."""
    first = shard["first_rule"]
    rules, lengths, symbols = (np.frombuffer(shard[c], "<u4") for c in ("rules", "lengths", "symbols"))
    sizes = np.where(symbols >= first, np.append(lengths, 1)[np.maximum(symbols, first).astype(np.int64) - first
                                                           if len(lengths) else 0], 1)
    ends = np.cumsum(sizes)
    a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, start + count)
    ids = expand(symbols[a:b + 1], first, rules.reshape(-1, 2))
    skip = start - (int(ends[a - 1]) if a else 0)
    return ids[skip:skip + count]


def write_token_files(docs: DataFrame, tokenizer: str, shard_ids: int = SHARD_IDS) -> DataFrame:
    """Tokenize ``text``, append the end id 0 to each document, and write all ids in
    ascending doc_id order (nulls first, equal doc_ids by text). Returns the written
    files, one row per shard. A null text counts as empty."""

    def encode(batches):
        part, before, doc_ids, found, size = TaskContext.get().partitionId(), 0, [], [], 0

        def shard():
            ids = np.concatenate(found)
            first, rules, lengths, symbols = compress(ids)
            return pa.RecordBatch.from_pylist([{
                "file_no": part, "ids_before": before, "doc_ids": doc_ids, "counts": [len(x) for x in found],
                "first_rule": first, "rules": rules.astype("<u4").tobytes(), "lengths": lengths.astype("<u4").tobytes(),
                "symbols": symbols.astype("<u4").tobytes()}], schema=_SHARD_SCHEMA)

        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in slices(texts):
                for doc_id, ids in zip(batch.column("doc_id").slice(a, b - a).to_pylist(),
                                       encoder(tokenizer).encode(texts[a:b]), strict=True):
                    doc_ids.append(doc_id)
                    found.append(np.append(ids, np.uint32(END_ID)))
                    size += len(ids) + 1
                    if size >= shard_ids:
                        yield shard()
                        before, doc_ids, found, size = before + size, [], [], 0
        if found:
            yield shard()

    ordered = (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return stored(ordered.mapInArrow(encode, SHARDS), "token_files")


_SHARD_SCHEMA = pa.schema([
    ("file_no", pa.int32()), ("ids_before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("counts", pa.list_(pa.int64())), ("first_rule", pa.int64()), ("rules", pa.binary()), ("lengths", pa.binary()),
    ("symbols", pa.binary())])


def read_token_files(files: DataFrame) -> DataFrame:
    """Decode token files. One row per document: doc_id, start (ids of all documents
    before it), n_tokens (with the end id), ids_crc32 (checksum of its ids as
    little-endian 32-bit integers)."""

    def decode(batches):
        for batch in batches:
            for s in batch.to_pylist():
                ids = read_all(s).astype("<u4")
                counts = np.array(s["counts"])
                starts = np.cumsum(counts) - counts
                yield pa.RecordBatch.from_arrays([
                    pa.array([s["file_no"]] * len(counts), pa.int32()), pa.array(s["doc_ids"], pa.int64()),
                    pa.array(starts + s["ids_before"]), pa.array(counts),
                    pa.array([zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(starts, counts, strict=True)], pa.int64())],
                    names=["file_no", "doc_id", "start", "n_tokens", "ids_crc32"])

    # one row per file
    total = files.select("file_no", (F.col("ids_before") + F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x))
                         .alias("ids")).groupBy("file_no").agg(F.max("ids").alias("ids"))
    earlier = total.select("file_no", F.coalesce(
        F.sum("ids").over(W.orderBy("file_no").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    rows = files.mapInArrow(decode, "file_no int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return rows.join(F.broadcast(earlier), "file_no").select(
        "doc_id", (F.col("start") + F.col("earlier")).alias("start"), "n_tokens", "ids_crc32")
