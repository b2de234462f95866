"""Operators on a whole corpus, against brute force and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import re
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from scour.llm import components, curriculum, feature_digest, grammar_codec, ngram_join, packing, queries
from scour.llm.tokens import TextEncoder, encoder, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, key string, root string"


def _corpus(seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    texts = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) + str(rng.randint(0, 30)) for _ in range(n))
             for n in [1, 2, 3, 9, 10, 11, 40, 80, 200, 600]]
    copies = []
    for text in texts:
        for _ in range(6):
            words = text.split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = "changed" + str(rng.randint(0, 9))
            copies.append(" ".join(words))
    texts += copies + [texts[5].upper(), texts[7] + "\n", None, "", " \t", texts[8]]
    return [(i * 3, t, f"s{i % 3}" if i % 7 else None, "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return _corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _shingles(text):
    words = [w for w in WORD.findall(text.lower())] if text else []
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


@pytest.mark.parametrize("block_shingles", [2_000_000, 500])
def test_near_copies_match_all_pairs(docs, rows, block_shingles):
    sets = {r[0]: _shingles(r[1]) for r in rows}
    least = {i: i for i in sets}
    for _ in sets:  # spread the smallest id along links until nothing changes
        before = dict(least)
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
        if before == least:
            break
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in ngram_join.ngram_components(docs, block_shingles=block_shingles).collect()}
    assert found == {i: (len(s), least[i]) for i, s in sets.items()}


@pytest.mark.parametrize("percent", [90, 80])
def test_similar_sets_always_meet(percent):
    rng = np.random.default_rng(1)
    for n in [*range(1, 60), *range(60, 900, 40)] * 12:
        a = np.unique(rng.integers(0, 2 ** 63, n, dtype=np.uint64))
        most = n * (100 - percent) // 100
        b = np.unique(np.concatenate([a[rng.integers(0, most + 1):], rng.integers(0, 2 ** 63, n // 40, dtype=np.uint64)]))
        if 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)):
            found = [[set(np.sort(x)[:enough].tolist()) for x, enough in s] for s in ngram_join.signatures([a, b], percent)]
            assert any(x & y for x in found[0] for y in found[1]), n


def test_pipeline_drops_copies_with_text_appended(spark):
    words = [f"word{i}" for i in range(200)]
    texts = [" ".join(words), " ".join([*words, *(f"more{i}" for i in range(30))]), " ".join(reversed(words))]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {0, 2}


def test_near_copies_without_or_with_equal_ids(spark):
    a, b, c = (" ".join(f"{w}{i}" for i in range(100)) for w in "abc")
    rows = [(None, a), (None, a + " more"), (None, a), (None, b), (7, b + " more"), (7, c), (7, c), (8, c + " more"), (9, ""), (9, "")]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA).repartition(3)
    found = sorted((r.component_id or 0, r.n_shingles) for r in ngram_join.ngram_components(docs).collect())
    assert found == [(0, 98), (0, 98), (0, 99), (7, 98), (7, 98), (7, 98), (7, 99), (7, 99), (9, 0), (9, 0)]
    kept = [(r.doc_id, r.text[:1]) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == [(7, "b"), (7, "c"), (9, ""), (9, ""), (None, "a")]


def test_signatures_are_made_and_dealt_out_once(spark, tmp_path):
    def sign(batches):
        (tmp_path / uuid.uuid4().hex).touch()
        for batch in batches:
            keys = batch.column("id").to_pylist()
            # neighbours 2k and 2k + 1 share a signature, and each set has one of its own
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(
                [[{"hashes": [k // 2 << 16, k + 100 << 16], "enough": 2}] for k in keys],
                pa.list_(pa.struct([("hashes", pa.list_(pa.int64())), ("enough", pa.int32())])))], names=["key", "signatures"])

    signed = spark.range(0, 20, 1, 2).mapInArrow(sign, "key long, signatures array<struct<hashes:array<long>,enough:int>>")
    pairs = ngram_join._meetings(signed.union(signed.where("key = 3")))
    assert sorted(map(tuple, pairs.collect())) == [(k + 1, k) for k in range(0, 20, 2)]
    assert len(list(tmp_path.iterdir())) == 4  # two partitions, and again for the repeated set


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (300, 7), (160, 100)]
    found = {r.node: r.root for r in components.connected(spark.createDataFrame(edges, "a long, b long").repartition(5)).collect()}
    assert found == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys([7, 300, *range(200, 260)], 7)}
    assert components.connected(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_tokens_equal_direct_ones(name, rows):
    encoder = TextEncoder(tokenizer_file(name), max_units=50)
    texts = [r[1] or "" for r in rows] + [
        "  a", "a  b \n c", "\n\n x", "x \n", "x\n ", "  ", " ", "don't  'S", "a<|endoftext|>b", "é x  y", "a\tb  \t c",
        "　 x", "a\x85 b", "w\n \nv", " \nw", "x  "]
    for _ in range(2):
        for text, ids in zip(texts, encoder.encode(texts), strict=True):
            assert ids.tolist() == encoder.plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_shingle_sets_do_not_share_a_worker_with_an_encoder():
    encoder(tokenizer_file("word_bpe_49k.json")).encode(["a text of the step before"])
    ngram_join._sets_of(pa.RecordBatch.from_pydict({"text": ["one two three"]}), 0, 1, 2)
    assert encoder.cache_info().currsize == 0


def test_token_files_read_back_exactly(docs, rows):
    path = tokenizer_file("byte_bpe_50k.json")
    files = grammar_codec.write_token_files(docs, path, shard_ids=1500)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in grammar_codec.read_token_files(files).collect()}
    plain, start = TextEncoder(path).plain, 0
    for doc_id, text, *_ in sorted(rows):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert found[doc_id] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert files.count() > 3 and len(found) == len(rows)


@pytest.mark.parametrize("size,kinds", [(1, 2), (2, 2), (500, 2), (3000, 40), (3000, 3000)])
def test_any_range_of_a_shard_can_be_read(size, kinds):
    ids = (np.random.default_rng(size).zipf(1.4, size) % kinds).astype(np.uint32)
    first, rules, lengths, symbols = grammar_codec.compress(ids)
    assert (grammar_codec.expand(symbols, first, rules) == ids).all()
    shard = {"first_rule": first, "rules": rules.tobytes(), "lengths": lengths.astype("<u4").tobytes(), "symbols": symbols.tobytes()}
    assert (grammar_codec.read_all(shard) == ids).all()
    for start in range(0, size, max(1, size // 20)):
        assert (grammar_codec.read_ids(shard, start, 7) == ids[start:start + 7]).all()


@pytest.mark.parametrize("ids", [np.tile(np.arange(500), 40), np.random.default_rng(5).zipf(1.3, 20_000) % 3000, np.zeros(999)])
def test_no_frequent_pair_is_left(ids):
    first, rules, _, symbols = grammar_codec.compress(ids.astype(np.uint32), least=12)
    assert np.unique(np.stack([symbols[:-1], symbols[1:]]), axis=1, return_counts=True)[1].max(initial=0) < 12
    assert (grammar_codec.expand(symbols, first, rules) == ids).all()


def test_later_passes_count_only_pairs_that_may_be_frequent(monkeypatch):
    counted, count = [], grammar_codec._frequent_pairs
    monkeypatch.setattr(grammar_codec, "_frequent_pairs", lambda seq, *args: counted.append(len(seq)) or count(seq, *args))
    grammar_codec.compress((np.random.default_rng(5).zipf(1.3, 50_000) % 3000).astype(np.uint32))
    assert len(counted) > 3 and sum(counted) < 2 * 50_000


def test_packing_places_every_piece_once_within_capacity(docs, rows):
    path = tokenizer_file("word_bpe_49k.json")
    pieces = packing.stored(packing.token_pieces(docs, path, 256), "test_pieces")
    for limits in ({}, {"max_pieces": 3}, {"max_attention": 40_000}):
        packed = packing.pack(pieces, 256, share=40, **limits).toPandas()
        assert len(packed) == pieces.count()
        for _, bin_ in packed.sort_values("offset").groupby("sequence_id"):
            assert bin_["offset"].tolist() == [0, *bin_["length"].cumsum()[:-1]]
            assert bin_["length"].sum() <= 256 and len(bin_) <= limits.get("max_pieces", 256)
            assert len(bin_) == 1 or (bin_["length"] ** 2).sum() <= limits.get("max_attention", 256 ** 2)
        assert limits or packed["sequence_id"].nunique() <= 1.1 * packed["length"].sum() / 256 + 4
    lengths = packed.groupby("doc_id")["length"].sum()
    plain = TextEncoder(path).plain
    assert all(lengths[i] == len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for i, t, *_ in rows)


def test_sequences_follow_the_training_order(spark):
    docs = spark.createDataFrame([(i, "some words " * (i % 50 + 1), i / 3000) for i in range(3000)],
                                 "doc_id long, text string, position double").repartition(4)
    pieces = packing.stored(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), 256, in_order=True), "test_pieces")
    packed = packing.pack(pieces, 256, share=300, in_order=True).toPandas()
    assert len(packed) == 3000 and packed.groupby("sequence_id")["length"].sum().max() <= 256
    spread = packed.groupby(packed["sequence_id"] // 2 ** 32)["position"].agg(["min", "max"])
    assert len(spread) == 10 and (spread["max"] - spread["min"]).max() < 0.13 and spread["min"].is_monotonic_increasing
    mixed = corpus_pipeline.mix_sources(spark, docs.selectExpr("doc_id", "text", "string(doc_id % 3) source"), "")
    sequences = corpus_pipeline.pack_sequences(spark, mixed, "").toPandas().groupby("sequence_id")["length"]
    assert "position" in mixed.columns and sequences.size().max() == corpus_pipeline.MAX_PIECES
    assert sequences.apply(lambda x: len(x) == 1 or (x ** 2).sum() <= corpus_pipeline.MAX_ATTENTION).all()


def test_digests_compare_with_the_edited_text_and_the_next_document(docs, rows):
    found = {r.doc_id: r for r in feature_digest.compare_with_edited(docs).collect()}
    down = sorted(rows, reverse=True)
    for (i, text, *_), (_, following, *_) in zip(down, down[1:] + down[:1], strict=True):
        text, half = text or "", len(text or "") // 2
        edited = text[:len(text) - half] + (following or "")[:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[i].near_edited <= 1 and 0 <= found[i].near_next <= 1
        assert text != edited or found[i].near_edited == 1
    by_text = {}
    for i, text, *_ in rows:
        assert by_text.setdefault(text or "", found[i].fingerprint) == found[i].fingerprint


def test_entropy_levels_match_their_definition():
    data = np.random.default_rng(3).integers(0, 12, 500).astype(np.uint8)
    levels = feature_digest.entropy_levels(data)
    for i in range(len(levels)):
        counts = np.bincount(data[i:i + 32])
        counts = counts[counts > 0]
        assert abs((counts * np.log2(counts)).sum() / 160 * 255 - levels[i]) <= 1.01


def test_mix_reaches_its_targets(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 100), (None, 390), ("d", 0)], "source string, source_size long")
    targets = {r.source: r.target for r in curriculum.mix_targets(sizes).collect()}
    # a, b, c, d, null weigh 5, 2, 1, 5, 2; a and d stop at three times their size, the others share the rest
    assert targets == pytest.approx({"a": 30, "b": 388, "c": 194, "d": 0, None: 388})


def test_training_order_takes_what_the_mix_says(spark, docs, rows):
    mixed = curriculum.mix_documents(docs).toPandas()
    assert (mixed["taken"] <= 3 * mixed["size"]).all() and len(mixed) == len(rows)
    by_source = mixed.groupby("source", dropna=False).agg({"taken": "sum", "target": "first"})
    assert ((by_source["taken"] - by_source["target"]).abs() <= 1).all()
    ordered = curriculum.training_order(docs).toPandas()
    assert ordered["position"].is_monotonic_increasing
    assert sum(len(WORD.findall(t)) for t in ordered["text"]) == mixed["taken"].sum()
    assert curriculum.mix_documents(docs.limit(0)).count() == 0


def test_source_mix_gives_the_place_of_every_copy_in_the_run(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = queries.source_mix(spark, base).toPandas()
    taken = found[found["taken"] > 0]
    assert taken["position"].is_monotonic_increasing and taken["position"].between(0, 1).all()
    assert found["position"].isna().sum() == len(found) - len(taken)
    assert (taken["positions"].map(len) == -(-taken["taken"] // taken["size"])).all()
    ordered = curriculum.training_order(spark.read.parquet(f"{base}/documents.parquet")).toPandas()
    assert ordered.groupby("doc_id")["position"].apply(sorted).to_dict() == {
        r.doc_id: list(r.positions) for r in taken.itertuples()}


@pytest.mark.parametrize("sources", [1, 3])
def test_positions_are_shares_of_the_run(spark, sources):
    """With texts of equal size, the k-th of n copies stands at about k / n of the run."""
    docs = spark.range(900).selectExpr("id AS doc_id", "'five words in each text' AS text",
                                       f"concat('s', id % {sources}) AS source")
    found = sorted(p for r in curriculum.mix_schedule(docs).select("positions").collect() for p in r.positions)
    assert found == pytest.approx([k / len(found) for k in range(len(found))], abs=(sources + 1) / len(found))


def test_operators_take_empty_tables_and_null_ids(spark):
    for data in ([], [(None, "some words here", None, None, None)] * 2 + [(None, None, None, None, None)]):
        docs, n = spark.createDataFrame(data, SCHEMA), len(data)
        path = tokenizer_file("word_bpe_49k.json")
        assert ngram_join.ngram_components(docs).count() == n
        assert packing.pack_documents(docs, path).count() == n
        assert grammar_codec.read_token_files(grammar_codec.write_token_files(docs, path)).count() == n
        assert feature_digest.compare_with_edited(docs).count() == n
        assert curriculum.mix_documents(docs).count() == n


def test_pipeline_keeps_clean_documents_and_one_of_each_group(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    kept = corpus_pipeline.reject_low_quality(spark, docs, base)
    labels = spark.read.parquet(f"{base}/labels.parquet")
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert kept.join(labels, "doc_id").where("quality = 0").count() <= 2
    single = corpus_pipeline.drop_near_copies(spark, kept, base)
    assert single.select("text").distinct().count() == single.count()
    assert corpus_pipeline.run(spark, base).agg({"length": "max"}).first()[0] <= 2048
