"""Corpus preparation queries, each over one whole table, as functions of (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.llm import (curriculum, decontaminate, feature_digest, filter_audit, grammar_codec, licence_scan, ngram_join,
                       packing, quality_rules, secret_scan, site_tree, url_filter, vector_cells)
from scour.llm.storage import read_corpus, stored
from scour.llm.tokens import tokenizer_file
from scour.session import run_dir

# Words that tell gambling, advert and tracking hosts anywhere in a name, and those that do so only as a
# part of it between dots and hyphens.
BLOCKED_WORDS = ("casino", "poker", "roulette", "blackjack", "jackpot", "sportsbook", "bookmaker", "gambling",
                 "doubleclick", "googlesyndication", "googleadservices", "google-analytics", "scorecardresearch",
                 "adservice", "adserver", "adsystem", "adnxs", "taboola", "outbrain", "criteo")
BLOCKED_PARTS = ("bet", "bets", "betting", "slots", "lotto", "lottery", "bingo", "wager",
                 "ad", "ads", "advert", "adverts", "adtrack", "tracker", "tracking", "popunder")

URL_RULES = [
    url_filter.prefix_rule("allow", "org", "/"), url_filter.prefix_rule("block", "example.org", "/es/"),
    url_filter.prefix_rule("block", "example.org", "/en/1"), url_filter.prefix_rule("allow", "com", "/fr/"),
    url_filter.prefix_rule("block", "com", "/de/"),
    # without a name and below all others
    *[url_filter.Rule(None, f"*{word}**", "block", 0) for word in BLOCKED_WORDS],
    *[url_filter.Rule(None, f"*{a}{part}{b}**", "block", 0) for part in BLOCKED_PARTS for a in ".-" for b in ".-"],
]


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return site_tree.main_text(read_corpus(spark, base_dir, "pages"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    docs = read_corpus(spark, base_dir, "documents")
    rules = quality_rules.learn_from_labels(docs, read_corpus(spark, base_dir, "labels"))
    return quality_rules.judge_quality(docs.select("doc_id", "text"), rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rule")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources to target weights takes, and where in
    the training run: position is that of the first copy, positions has all. Sorted by position;
    documents that are not taken have none and come last."""
    planned = curriculum.mix_schedule(read_corpus(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", F.get("positions", F.lit(0)).alias("position"), "positions")
    return stored(planned, "mix_schedule").orderBy(F.asc_nulls_last("position"), "doc_id")


def document_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and a neighbour."""
    return feature_digest.compare_with_edited(read_corpus(spark, base_dir, "documents"))


def licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence that each document names, if any."""
    return licence_scan.licence_report(read_corpus(spark, base_dir, "documents"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of secrets in every document."""
    docs = read_corpus(spark, base_dir, "documents")
    return secret_scan.secret_report(docs, secret_scan.train_ratio(secret_scan.labelled_samples(spark, docs)))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return packing.pack_documents(read_corpus(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents written as compressed token files, listed from what is read back."""
    return grammar_codec.read_token_files(grammar_codec.write_token_files(
        read_corpus(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json")))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the URL rules allow each page."""
    return url_filter.judge_urls(read_corpus(spark, base_dir, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return ngram_join.ngram_components(read_corpus(spark, base_dir, "documents"))


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """All complete embedding vectors in 16 clusters, with each cluster's spread."""
    return vector_cells.cluster(read_corpus(spark, base_dir, "embeddings"))


def filter_overlap(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each filter removes, for every source and every order of the filters. A second call with the same
    ``out_dir`` reads only files that were added."""
    return filter_audit.audit_filters(spark, f"{base_dir.rstrip('/')}/documents.parquet", read_corpus(spark, base_dir, "labels"),
                                      out_dir or run_dir(spark, "filter_audit"))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that repeat passages of the benchmark items."""
    return decontaminate.contamination(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"))
