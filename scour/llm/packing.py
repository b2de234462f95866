"""Packing of token sequences into training sequences by vector best fit.

Every bin has three capacities: tokens, number of pieces, and attention cost
(the sum of squared piece lengths). Pieces are placed longest first, each into
the open bin that it fits best under all three, and a new bin is opened only
when none can take it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from scour.llm.storage import lookup, stored
from scour.llm.tokens import encoder, slices

END_ID = 0
# Pieces packed together. Each such share ends with about one bin that is not
# full, so that larger shares waste less and smaller ones spread better.
SHARE_PIECES = 4000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, max_tokens: int = 2048, in_order: bool = False) -> DataFrame:
    """Tokenize ``text`` of every row, append the end id 0 and cut what is
    longer than ``max_tokens`` into pieces of that length; the last piece of a
    document may be shorter.

    One row per piece: doc_id, piece (from 0), start (ids of the document before
    it), length, ids_crc32 (checksum of the ids as little-endian 32-bit
    integers), and with ``in_order`` the position of the document. A null text counts as
    empty and gives one piece with the end id."""
    carried = ["position"] if in_order else []

    def cut(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in slices(texts):
                rows, cuts = [], []
                for doc_id, ids in zip(batch.column("doc_id").slice(a, b - a).to_pylist(),
                                       encoder(tokenizer).encode(texts[a:b]), strict=True):
                    ids = np.append(ids, np.uint32(END_ID)).astype("<u4")
                    rows += [(doc_id, k, s, len(x), zlib.crc32(x.tobytes()))
                             for k, s in enumerate(range(0, len(ids), max_tokens))
                             for x in [ids[s:s + max_tokens]]]
                    cuts.append(-(-len(ids) // max_tokens))
                of_row = pa.array(np.repeat(np.arange(a, b), cuts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PIECE_TYPES, strict=True)]
                    + [batch.column(c).take(of_row) for c in carried], names=_PIECE_NAMES + carried)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *carried).mapInArrow(
        cut, PIECES + "".join(f", {c} double" for c in carried))


_PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32"]
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def best_fit(lengths: np.ndarray, capacity: np.ndarray, rule: str = "dot") -> np.ndarray:
    """Bin number of each piece; ``lengths`` must fall.

    ``capacity`` holds the tokens, pieces and attention cost of a bin. Demands
    and what is left of a bin are measured in shares of the capacity. Among the
    bins that can take a piece, rule "dot" takes the one whose residual has the
    smallest dot product with the demand, weighted by how scarce each capacity
    is over all pieces; "norm" the one with the smallest weighted norm of what
    would be left."""
    demand = np.stack([lengths, np.ones_like(lengths), lengths ** 2], axis=1) / capacity
    weight = demand.sum(axis=0) / max(demand.sum(), 1e-12)
    left = np.empty((len(lengths), 3))
    chosen, opened, first = np.empty(len(lengths), np.int64), 0, 0
    for i, d in enumerate(demand):
        room = left[first:opened] - d
        fits = np.flatnonzero((room >= -1e-9).all(axis=1))
        if len(fits):
            cost = left[first + fits] @ (weight * d) if rule == "dot" else (room[fits] ** 2) @ weight
            k = first + fits[np.argmin(cost)]
        else:
            k, opened = opened, opened + 1
            left[k] = 1.0
        left[k] -= d
        chosen[i] = k
        while first < opened and left[first].min() <= 1e-9:  # bins that are full need no more looking at
            first += 1
    return chosen


def _deal_in_order(pieces: DataFrame, shares: int, share: int) -> DataFrame:
    """Add share_no to ``pieces``, so that earlier positions are in earlier shares. Pieces are
    counted in narrow cells of the run; within a cell they are dealt by hash, also if most
    pieces have the same position."""
    cells = 16 * shares
    celled = pieces.withColumn("__cell", F.least(F.floor(F.coalesce("position", F.lit(1.0)) * cells), F.lit(cells - 1)))
    before = F.coalesce(F.sum("held").over(W.orderBy("__of_cell").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    starts = stored(celled.groupBy(F.col("__cell").alias("__of_cell")).agg(F.count("*").alias("held"))
                    .withColumn("before", before), "pack_starts")
    place = F.col("before") + F.pmod(F.xxhash64("doc_id", "piece", "position"), F.col("held"))
    return celled.join(lookup(starts), F.col("__cell") == F.col("__of_cell")).select(
        *pieces.columns, F.floor(place / share).alias("share_no"))


def pack(pieces: DataFrame, max_tokens: int = 2048, max_pieces: int | None = None,
         max_attention: int | None = None, rule: str = "dot", share: int = SHARE_PIECES,
         in_order: bool = False) -> DataFrame:
    """Add sequence_id and offset to the rows of ``pieces`` (doc_id, piece,
    length and further columns), so that each sequence stays within
    ``max_tokens``, ``max_pieces`` and ``max_attention`` and is gapless from 0.
    Without the last two, only tokens limit a sequence.

    Pieces are dealt by hash into shares of about ``share`` rows, and each share
    is packed by itself in one task. With ``in_order`` they are dealt by their column
    position (0 to 1), and sequence_id rises with it from share to share and, by the mean
    of a sequence, within a share. Equal rows are packed as often as they
    occur. A piece over a capacity gets a sequence of its own. ``pieces`` is
    counted, so pass a stored table."""
    capacity = np.array([max_tokens, max_pieces or max_tokens, max_attention or max_tokens ** 2], float)
    shares = max(1, -(-pieces.count() // share))

    def fill(pdf):
        pdf = pdf.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        bins = best_fit(pdf["length"].to_numpy(), capacity, rule)
        if in_order:
            mean = pdf["position"].groupby(bins).mean().to_numpy()
            pdf["sequence_id"] = pdf["share_no"] * 2 ** 32 + np.argsort(np.argsort(mean, kind="stable"))[bins]
        else:
            pdf["sequence_id"] = bins * shares + pdf["share_no"]
        pdf["offset"] = pdf.groupby("sequence_id")["length"].cumsum() - pdf["length"]
        return pdf.drop(columns="share_no")

    dealt = _deal_in_order(pieces, shares, share) if in_order else pieces.withColumn(
        "share_no", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    schema = pieces.withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema
    return dealt.groupBy("share_no").applyInPandas(fill, schema)


def pack_documents(docs: DataFrame, tokenizer: str, max_tokens: int = 2048, max_pieces: int | None = None,
                   max_attention: int | None = None, in_order: bool = False) -> DataFrame:
    """Tokenize, cut and pack whole documents; one row per piece. With ``in_order`` the
    sequences follow the column position of ``docs``."""
    pieces = stored(token_pieces(docs, tokenizer, max_tokens, in_order), "token_pieces")
    return pack(pieces, max_tokens, max_pieces, max_attention, in_order=in_order).drop("position")
