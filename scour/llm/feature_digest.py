"""Similarity digests of documents from their most improbable byte windows.

Every 32-byte window of a text gets a rarity: how seldom its entropy occurs among
all windows of the corpus. A window that is the rarest of its neighbourhood often
enough becomes a feature. Features go into a chain of Bloom filters, a new one
starting when the last is full. Two digests are compared by the bits that their
filters share beyond what chance gives.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from scour.llm.shingles import mix
from scour.llm.storage import stored
from scour.llm.tokens import slices

WINDOW = 32          # bytes of a feature, and windows that compete with one another
POPULARITY = 8       # neighbourhoods in which a window has to be the rarest
LEVELS = 256         # entropy levels told apart
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5
SHORT_FEATURE = 4    # bytes of a feature of texts that are too short for neighbourhoods
CHUNK_CHARS = 500_000

_COUNT_LOG = np.array([0.0] + [c * np.log2(c) for c in range(1, WINDOW + 1)])
_STEP = np.round(np.diff(_COUNT_LOG) * 4096).astype(np.int64)
_FULL = int(_STEP.sum())


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy level of each window of ``data``, LEVELS - 1 for windows of equal bytes
    and 0 for windows without a repeated byte.

    Moving a window by one byte changes its entropy by what the byte that leaves and
    the byte that enters add, which depends on how often they occur in it."""
    n = len(data) - WINDOW + 1
    if n <= 0:
        return np.empty(0, np.int64)
    later, earlier = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for j in range(1, WINDOW):
        same = (data[:-j] == data[j:]).view(np.uint8)
        later[:-j] += same
        earlier[j:] += same
    start = int(_STEP[earlier[:WINDOW]].sum())
    change = _STEP[earlier[WINDOW:]] - _STEP[later[:n - 1]]
    return np.concatenate([[start], start + np.cumsum(change)]) * (LEVELS - 1) // _FULL


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    return data, np.cumsum(sizes) - sizes, sizes


def _inside(starts: np.ndarray, sizes: np.ndarray, span: int, n: int) -> np.ndarray:
    """Which of the first ``n`` positions begin a span that stays within its text."""
    marks = np.zeros(n + 1, np.int64)
    fits = sizes >= span
    np.add.at(marks, starts[fits], 1)
    np.add.at(marks, np.minimum(starts[fits] + sizes[fits] - span + 1, n), -1)
    return np.cumsum(marks[:-1]) > 0


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy level over the windows of all texts: 0 for the rarest."""

    def count(batches):
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in slices(texts, CHUNK_CHARS):
                data, starts, sizes = _joined([t.encode() for t in texts[a:b]])
                levels = entropy_levels(data)
                total += np.bincount(levels[_inside(starts, sizes, WINDOW, len(levels))], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(total)], names=["level", "n"])

    texts = docs.where("text is not null").select("text")
    counts = np.zeros(LEVELS, np.int64)
    for level, n in texts.mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n")).collect():
        counts[level] = n
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(LEVELS)
    return ranks


def _features(texts: list[bytes], ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the text and hash of every feature, in text order."""
    data, starts, sizes = _joined(texts)
    levels = entropy_levels(data)
    best = ranks[levels] << np.int64(40) | np.arange(len(levels))
    span = 1
    while span < WINDOW:  # the rarest, then leftmost, of ever more neighbours
        step = min(span, WINDOW - span)
        best = np.minimum(best[:-step], best[step:]) if len(best) > step else best[:0]
        span += step
    best = best[_inside(starts, sizes, 2 * WINDOW - 1, len(best))] & np.int64((1 << 40) - 1)
    first = np.flatnonzero(np.diff(best, prepend=-1))
    chosen = best[first][np.diff(first, append=len(best)) >= POPULARITY]
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)
    hashes = np.zeros(len(chosen), np.uint64)
    for k in range(0, WINDOW, 8):
        hashes = mix(hashes + np.ascontiguousarray(eight[chosen + k]).view(np.uint64).ravel() + np.uint64(k))
    owner = np.searchsorted(starts, chosen, side="right") - 1
    # texts without such a feature: all short windows, or the text itself
    bare = np.flatnonzero((np.bincount(owner, minlength=len(texts)) == 0) & (sizes > 0))
    more = [(i, t[k:k + SHORT_FEATURE]) for i in bare for t in [texts[i]] for k in range(max(1, len(t) - SHORT_FEATURE + 1))]
    if more:
        small = np.array([int.from_bytes(t, "little") + (len(t) << 40) for _, t in more], np.uint64)
        owner = np.concatenate([owner, [i for i, _ in more]])
        order = np.argsort(owner, kind="stable")
        owner, hashes = owner[order], np.concatenate([hashes, mix(small)])[order]
    return owner, hashes


def digests(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """Filters of each text, one row of FILTER_BITS / 8 bytes per filter. An empty text
    has none."""
    owner, hashes = _features(texts, ranks)
    counts = np.bincount(owner, minlength=len(texts))
    chains = -(-counts // FILTER_FEATURES)
    firsts = np.cumsum(chains) - chains
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    bits = np.zeros((int(chains.sum()), FILTER_BITS), bool)
    row = firsts[owner] + place // FILTER_FEATURES
    for k in range(HASHES):
        bits[row, (hashes >> np.uint64(11 * k) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
    return np.split(np.packbits(bits, axis=1), firsts[1:])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: for each filter of the shorter chain the best match in the other one,
    weighted by its bits. A match counts the shared bits beyond those expected by
    chance, against the most that could be shared. Two empty digests are alike."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return float(not len(b))
    if a.shape == b.shape and (a == b).all():
        return 1.0
    theirs = np.unpackbits(b, axis=1).astype(np.float32)
    have, weight, score = theirs.sum(axis=1), 0.0, 0.0
    for part in np.array_split(a, -(-len(a) // 256)):
        ours = np.unpackbits(part, axis=1).astype(np.float32)
        own = ours.sum(axis=1)
        chance = own[:, None] * have / FILTER_BITS
        most = np.minimum(own[:, None], have)
        shared = np.clip((ours @ theirs.T - chance) / np.maximum(most - chance, 1), 0, 1)
        score += float(shared.max(axis=1) @ own)
        weight += float(own.sum())
    return min(1.0, score / weight)


def _edited(text: str, following: str) -> str:
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


_RESULT = ("doc_id long, n_chars long, edited_sha256 string, digest binary, edited_digest binary, "
           "near_edited double, near_next double")
_ROW = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                  ("digest", pa.binary()), ("edited_digest", pa.binary()), ("near_edited", pa.float64()),
                  ("near_next", pa.float64())])
_EDGE = pa.schema([*_ROW, ("part", pa.int32()), ("edge", pa.string()), ("text", pa.string())])


def _compare(ids: list, texts: list[str], following: list[str], ranks: np.ndarray) -> list[dict]:
    """Result rows of texts with the text that follows each."""
    edited = [_edited(t, n) for t, n in zip(texts, following, strict=True)]
    # texts that follow are mostly the next texts of the list, digested once
    tail = [] if following[:-1] == texts[1:] else following[:-1]
    raw = [t.encode() for t in [*texts, following[-1], *tail]]
    own = digests(raw, ranks)
    after = own[1:len(texts) + 1] if not tail else [*own[len(texts) + 1:], own[len(texts)]]
    changed_raw = [t.encode() for t in edited]
    changed = digests(changed_raw, ranks)
    return [{"doc_id": i, "n_chars": len(t), "edited_sha256": hashlib.sha256(e).hexdigest(), "digest": a.tobytes(),
             "edited_digest": c.tobytes(), "near_edited": likeness(a, c), "near_next": likeness(a, b)}
            for i, t, e, a, b, c in zip(ids, texts, changed_raw, own, after, changed, strict=False)]


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy, whose second half is replaced by the
    start of the next document in descending doc_id order (after the last: the first).

    One row per row of ``docs``: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint (hexadecimal), near_edited and near_next (likeness to the edited
    text and to the next document). A null text counts as empty; its fingerprint is
    empty. Null doc_ids come last, equal ones by text.

    The texts are range-sorted once. Each partition compares neighbours as they pass and
    hands out its first and last text, which are then compared across partitions."""
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ranks = entropy_ranks(docs)

    def pass_by(batches):
        part, held = TaskContext.get().partitionId(), None
        edge = lambda kind, row: pa.RecordBatch.from_pylist(
            [{"doc_id": row[0], "part": part, "edge": kind, "text": row[1]}], schema=_EDGE)
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for a, b in slices(texts, CHUNK_CHARS):
                rows = list(zip(ids[a:b], texts[a:b], strict=True))
                if held is None:
                    yield edge("first", rows[0])
                else:
                    rows.insert(0, held)
                held = rows[-1]
                if len(rows) > 1:
                    own_ids, own = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_pylist(_compare(own_ids[:-1], list(own[:-1]), list(own[1:]), ranks), schema=_EDGE)
        if held is not None:
            yield edge("last", held)

    def across(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(_compare([row["doc_id"]], [row["text"]], [row["following"]], ranks), schema=_ROW)

    ordered = docs.repartitionByRange(F.desc_nulls_last("doc_id")).sortWithinPartitions(F.desc_nulls_last("doc_id"), "text")
    passed = stored(ordered.mapInArrow(pass_by, f"{_RESULT}, part int, edge string, text string"), "feature_digests")
    first = passed.where("edge = 'first'").select("part", F.col("text").alias("following"))
    # one row per partition
    parts = first.select("part")
    following = parts.select("part", F.coalesce(F.lead("part").over(W.orderBy("part")),
                                                F.min("part").over(W.partitionBy())).alias("next_part"))
    meeting = (passed.where("edge = 'last'").select("doc_id", "text", "part").join(following, "part")
               .join(first.withColumnRenamed("part", "next_part"), "next_part").select("doc_id", "text", "following"))
    names = [f.name for f in _ROW]
    rows = passed.where("edge is null").select(names).union(meeting.mapInArrow(across, _RESULT))
    return rows.select("doc_id", "n_chars", "edited_sha256", F.lower(F.hex("digest")).alias("fingerprint"),
                       F.lower(F.hex("edited_digest")).alias("edited_fingerprint"), "near_edited", "near_next")
