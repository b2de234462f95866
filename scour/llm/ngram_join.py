"""Exact similarity join of documents on the Jaccard index of their word
shingles, as a blocked sparse matrix product.

The document-by-shingle matrix is cut into blocks of documents that can reach the
threshold with one another. Inside a block the rows of the product are counted one
at a time, and a pair is a link if its overlap reaches the bound that the two set
sizes give. A link's end leaves the block at once, so that a group of near copies
costs its links and not its pairs.

Blocks come from an exact filter. Two sets of which at least ``percent`` of the
union is shared differ in a bounded number of shingles. All shingles are dealt by
hash into about twice as many parts, so a good part of the parts hold the same
shingles in both. Documents meet over equal parts, and only over the rarest ones of
each document: passages that many documents share don't bring them together unless
little else is left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from scour.llm.components import connected
from scour.llm.shingles import mix, shingle_sets
from scour.llm.storage import lookup, stored
from scour.llm.tokens import ranges, release_encoders, slices

# Shingles of all documents of one block, 8 bytes each.
BLOCK_SHINGLES = 2_000_000
# Sets that may differ in fewer shingles than this meet over single shingles.
SMALL_SETS = 8
# Characters hashed at once; the work arrays take some tens of bytes for each.
SLICE_CHARS = 500_000


def signatures(sets: list[np.ndarray], percent: int) -> list[list[tuple[np.ndarray, int]]]:
    """For each set and each class of sizes in which it has partners, hashes by which sets meet
    and how many of the rarest are enough: any two different sets that share at least ``percent``
    (80 or more) of their union have one of those in common, in whatever order all hashes are ranked.

    Classes end at powers of two. In a class with sizes below u, such sets differ in at most h = (100 - percent) / (100 + percent) * 2 (u - 1)
    shingles. A part that differs has one of them, so of a set's filled parts all but h are equal in the other. The
    rarest common one then comes after at most h others in both. If h parts or fewer are filled in both sets,
    which is very unlikely, single shingles take their place. Small sets always use single shingles.
    A set also appears in the next class if its partners reach into it."""
    out = []
    for h in sets:
        n, found = len(h), []
        for k in range(n.bit_length(), (n * 100 // percent).bit_length() + 1) if n else ():
            differ = (100 - percent) * 2 * (2 ** k - 1) // (100 + percent)
            single = mix(h + np.uint64(k << 20))
            if differ < SMALL_SETS:
                found.append((single, differ + 1))
                continue
            part = (h % np.uint64(2 * differ)).astype(np.int64)
            sums = np.zeros(2 * differ, np.uint64)
            np.add.at(sums, part, mix(h ^ np.uint64(k + 1)))
            filled = np.flatnonzero(np.bincount(part, minlength=2 * differ))
            found.append((mix(sums[filled] + filled.astype(np.uint64)), differ + 1))
            if len(filled) <= differ:
                found.append((mix(single), differ + 1))
        out.append(found)
    return out


def links_in_block(keys: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all documents of a block that the threshold connects.

    Takes one document after another from those already reached and multiplies its
    row with the rows of all documents not yet reached."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    keys, sets = keys[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    columns, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    rest, reached, out = np.arange(len(sets)), [], []
    row = np.zeros(len(columns), bool)
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        i = reached.pop()
        n = sizes[i]
        # sizes rise along rest: only these can share enough with document i
        near = rest[np.searchsorted(sizes[rest], -(-n * percent // 100)):
                    np.searchsorted(sizes[rest], n * 100 // percent, side="right")]
        if len(near):
            row[flat[starts[i]:starts[i] + n]] = True
            overlap = np.add.reduceat(row[flat[ranges(starts[near], sizes[near])]].astype(np.int64),
                                      np.cumsum(sizes[near]) - sizes[near])
            row[flat[starts[i]:starts[i] + n]] = False
            found = near[100 * overlap >= percent * (n + sizes[near] - overlap)]
            out += [(keys[i], keys[j]) for j in found]
            reached += found.tolist()
            rest = np.setdiff1d(rest, found, assume_unique=True)
    a, b = zip(*out, strict=True) if out else ((), ())
    return np.array(a, np.int64), np.array(b, np.int64)


def _sets_of(batch, a: int, b: int, size: int) -> list[np.ndarray]:
    release_encoders()
    return shingle_sets([(t or "").encode() for t in batch.column("text").slice(a, b - a).to_pylist()], size)


def _members(docs: DataFrame, percent: int, size: int, block_shingles: int) -> tuple[DataFrame, DataFrame]:
    """doc_id, text_hash, n_shingles and key of every row of ``docs``; and for each key the
    root of its component, with the smallest doc_id of the key and the text_hash of a row
    that has it."""

    def hashed(batches):
        """Runs of rows with their shingle sets and a key that equal sets share."""
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in slices([t or "" for t in texts], SLICE_CHARS):
                sets = _sets_of(batch, a, b, size)
                yield batch.slice(a, b - a), sets, np.array([mix(np.atleast_1d(mix(h).sum() + np.uint64(len(h))))[0] for h in sets], np.uint64)

    def summarize(batches):
        for rows, sets, keys in hashed(batches):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("text_hash"), pa.array([len(h) for h in sets], pa.int64()),
                                              pa.array(keys.view(np.int64))], names=["doc_id", "text_hash", "n_shingles", "key"])

    def sign(batches):
        signed: set[int] = set()
        for _, sets, keys in hashed(batches):
            new = [i for i, k in enumerate(keys.tolist()) if k not in signed and not signed.add(k)]
            found = [[{"hashes": x.view(np.int64), "enough": enough} for x, enough in s] for s in signatures([sets[i] for i in new], percent)]
            yield pa.RecordBatch.from_arrays([pa.array(keys[new].view(np.int64)), pa.array(
                found, pa.list_(pa.struct([("hashes", pa.list_(pa.int64())), ("enough", pa.int32())])))], names=["key", "signatures"])

    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    known = stored(docs.mapInArrow(summarize, "doc_id long, text_hash long, n_shingles long, key long"), "shingle_keys")
    # equal sets share a key and are one node from here on
    groups = stored(known.where("n_shingles > 0").groupBy("key").agg(
        F.min("doc_id").alias("first_id"), _hash_of_lowest("doc_id"), F.first("n_shingles").alias("n_shingles")), "shingle_groups")

    # signatures take about as much room as the texts: they are made anew for each use instead of stored
    candidates = connected(_meetings(docs.select("text").mapInArrow(sign, "key long, signatures array<struct<hashes:array<long>,enough:int>>")))
    wanted = candidates.join(groups, F.col("node") == F.col("key")).select("first_id", "text_hash", "key", "root", "n_shingles")
    mass = wanted.groupBy("root").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("parts"))
    # a large candidate group is cut into parts, and every two parts meet in one block
    part = F.pmod(F.xxhash64("key"), F.col("parts"))
    blocks = stored(wanted.join(mass, "root").withColumn("part", part).withColumn("other", F.explode(
        F.when(F.col("parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(
            F.array_except(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), F.array("part")))))
        .select("first_id", F.col("text_hash").alias("first_hash"), "key", "root", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")),
        "shingle_blocks")

    def load(batches):
        for batch in batches:
            # equal rows bring the same set to the same block: one of them will do
            rows = zip(*(batch.column(c).to_pylist() for c in ("key", "i", "j")), strict=True)
            single = {row: n for n, row in enumerate(rows)}
            if len(single) < batch.num_rows:
                batch = batch.take(pa.array(single.values(), pa.int64()))
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for a, b in slices(texts, SLICE_CHARS):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).slice(a, b - a) for c in ("key", "root", "i", "j")]
                    + [pa.array([h.tobytes() for h in _sets_of(batch, a, b, size)], pa.binary())],
                    names=["key", "root", "i", "j", "shingles"])

    def multiply(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop_duplicates("key")
        a, b = links_in_block(pdf["key"].to_numpy(), [np.frombuffer(x, np.uint64) for x in pdf["shingles"]], percent)
        return pd.DataFrame({"a": a, "b": b})

    rows = docs.join(lookup(blocks), F.col("doc_id").eqNullSafe(F.col("first_id")) & (
        F.col("text_hash") == F.col("first_hash"))).select("text", "key", "root", "i", "j")
    links = (rows.mapInArrow(load, "key long, root long, i long, j long, shingles binary")
             .groupBy("root", "i", "j").applyInPandas(multiply, "a long, b long"))
    linked = connected(links)
    return known, groups.join(linked, F.col("key") == F.col("node"), "left").select(
        "key", "first_id", "text_hash", F.coalesce("root", "key").alias("root"))


def _meetings(signed: DataFrame) -> DataFrame:
    """Pairs (a, b) of keys that connect all sets which meet over one of their rarest signatures.
    Each key has its ``signatures`` at least once in ``signed``."""
    # a few bytes less for each of very many rows; sets that meet by chance are compared like others
    short = F.shiftrightunsigned("hash", 16)
    met = signed.select("key", F.posexplode("signatures").alias("class", "s")).select(
        "key", "class", (F.col("s.enough") - F.size("s.hashes")).alias("spare"), F.explode("s.hashes").alias("hash")).select(
        "key", "class", "spare", short.alias("signature"))
    # all signatures are dealt out once, since they take more room than the texts. Those of one set only
    # come first, and those that are left follow from the rarest on
    of_signature = W.partitionBy("signature")
    shared = met.withColumns({"n": F.count("*").over(of_signature), "low": F.min("key").over(of_signature),
                              "high": F.max("key").over(of_signature)}).where("low < high").drop("low", "high").distinct()
    of_set = W.partitionBy("key", "class")
    rarest = stored(shared.withColumns({"place": F.row_number().over(of_set.orderBy("n", "signature")), "shared": F.count("*").over(of_set)}).where(
        F.col("place") <= F.col("spare") + F.col("shared")).select("signature", "key"), "rarest_signatures")
    lowest = rarest.groupBy("signature").agg(F.min("key").alias("low"))
    return rarest.join(lowest, "signature").where("key > low").select(F.col("key").alias("a"), F.col("low").alias("b"))


def _hash_of_lowest(doc_id: str) -> Column:
    """text_hash of a row with the smallest ``doc_id``, null ones counting only among themselves."""
    return F.coalesce(F.min_by("text_hash", doc_id), F.min("text_hash")).alias("text_hash")


def ngram_components(docs: DataFrame, percent: int = 90, size: int = 3,
                     block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id.

    Two documents are linked if their sets of ``size``-word shingles share at least
    ``percent`` of their union; component_id is the smallest doc_id that links lead
    to. Documents without words (also null texts) are linked with nothing. Equal
    rows give equal rows; a null doc_id counts only where its component has no other.
    Sets are compared by 64-bit hashes of their shingles."""
    known, member = _members(docs, percent, size, block_shingles)
    lowest = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_key = member.join(lowest, "root").select("key", "component_id")
    with_words = known.where("n_shingles > 0").join(of_key, "key").select("doc_id", "n_shingles", "component_id")
    return with_words.union(known.where("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def one_of_each(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component one row with its smallest
    doc_id, also if rows share their doc_id or have none. Rows without words stay."""
    known, member = _members(docs, percent, size, BLOCK_SHINGLES)
    member = stored(member, "shingle_members")
    first = member.groupBy("root").agg(F.min("first_id").alias("kept_id"), _hash_of_lowest("first_id"))
    of_key = member.select("key", "root").join(first.withColumnRenamed("text_hash", "kept_hash"), "root")
    is_kept = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash"))
    rows = stored(known.where("n_shingles > 0").join(of_key, "key").groupBy(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).agg(
        F.first(is_kept).alias("kept"), F.count("*").alias("n")).where("not kept or n > 1"), "near_copies")
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash"))
    single = docs.join(rows, same, "left_anti")
    repeated = rows.where("kept")
    if repeated.isEmpty():
        return single
    return single.union(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
