"""Prepares a document corpus for training a language model.

Five stages, each a function of (spark, docs, base_dir) over all that the stage before it
kept: reject documents of low quality, keep one document of each group of near copies, mask
secrets, mix the sources in training order, and pack the texts into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.llm import curriculum, ngram_join, packing, quality_rules, secret_scan
from scour.llm.storage import read_corpus, stored
from scour.llm.tokens import tokenizer_file

MAX_PIECES = 16
# Three quarters of what one text of 2048 tokens costs.
MAX_ATTENTION = 2048 ** 2 * 3 // 4


def reject_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the learned quality rules reject."""
    rules = quality_rules.learn_from_labels(docs, read_corpus(spark, base_dir, "labels"))
    return quality_rules.judge_quality(docs, rules).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document, with the smallest doc_id, of each group of near copies, linked by at
    least 80% of their five-word shingles. Documents without words are in no group and stay."""
    return ngram_join.one_of_each(docs, percent=80, size=5)


def hide_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Mask secrets in the texts; n_chars follows."""
    ratio = secret_scan.train_ratio(secret_scan.labelled_samples(spark, docs))
    return secret_scan.mask_secrets(docs, ratio).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat and drop documents so that the sources reach their shares, in training order;
    position says where in the run each has its place."""
    return curriculum.training_order(docs).withColumn("n_chars", F.length("text").cast("long")).select(
        *[c for c in docs.columns if c != "position"], "position")


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize and pack the texts into sequences of at most 2048 tokens, numbered in training
    order if the documents have positions. A sequence mixes at most MAX_PIECES texts, and
    unless it holds a single piece, its attention cost stays within MAX_ATTENTION."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), max_pieces=MAX_PIECES,
                                  max_attention=MAX_ATTENTION, in_order="position" in docs.columns)


STAGES = [
    ("quality rules", reject_low_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scan", hide_secrets),
    ("source mix", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``base_dir``; each result is written to the
    shared folder and read by the next stage."""
    docs = read_corpus(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return docs
