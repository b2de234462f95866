"""The filter audit against a plain count of every order of the filters."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import permutations

import pytest

from scour.llm import filter_audit
from scour.session import run_dir

DOCS = "doc_id long, text string, source string, key string, flags string"
LABELS = "doc_id long, quality int, toxic int"


def _fails(doc_id, text, smallest):
    text = text or ""
    words = [w for w in "".join(" " if c in "\t\n\x0b\f\r" else c for c in text).split(" ") if w]
    return "".join(f for f, failed in {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
        "D": any(c in "#$%&*|" for c in text), "E": doc_id is not None and smallest.get(text, doc_id) < doc_id}.items() if failed)


def _expected(docs, labels):
    smallest = {}
    for doc_id, text, *_ in docs:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    good, toxic = ({r[0] for r in labels if r[i] == 1} - {None} for i in (1, 2))
    out = {(part or "", "".join(order), step): [0] * 6 for _, _, part, *_ in docs for order in permutations("ABCDE") for step in range(1, 6)}
    shapley = defaultdict(int)
    for doc_id, text, part, *_ in docs:
        fails, part = _fails(doc_id, text, smallest), part or ""
        for order in permutations("ABCDE"):
            gone = False
            for i, f in enumerate(order):
                row = out[part, "".join(order), i + 1]
                row[3] += fails == f
                row[2] += gone and f in fails
                if f in fails and not gone:
                    gone = True
                    row[1] += 1
                    row[4] += doc_id in good
                    row[5] += doc_id in toxic
                    shapley[part, f] += 1
                row[0] += not gone
    return sorted((*k, *v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items())


@pytest.fixture(scope="module")
def tables():
    """Made-up texts; many documents share one, and later files bring smaller ids."""
    rng = random.Random(5)
    words = lambda n, of: " ".join(f"{rng.choice(['w', 'W', 'é', 'x'])}{rng.randrange(of)}" for _ in range(n))
    texts = [words(n, of) + end for n in (3, 49, 50, 90) for of in (20, 5000) for end in ("", " #", " AB\t\x0bCD")] + ["", None, "  a"]
    docs = [(1000 - i if i % 3 else i, texts[0] if i % 3 == 1 else rng.choice(texts), f"s{i % 3}" if i % 7 else None, "k", "f") for i in range(240)]
    docs += [(None, texts[0], "s1", "k", "f"), (None, None, None, None, None), docs[4], docs[4], (docs[4][0], docs[4][1], "s9", "k", "f")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 1000, 2)] + [(0, 1, 0), (0, 0, 0), (None, 1, 1)]
    return docs, labels


def test_every_order_matches_plain_count(spark, tables):
    docs, labels = tables
    path = f"{run_dir(spark, 'test_audit')}/documents.parquet"
    spark.createDataFrame(docs, DOCS).repartition(6).write.parquet(path)
    found = filter_audit.audit_filters(spark, path, spark.createDataFrame(labels, LABELS), run_dir(spark, "test_audit"), batches=3)
    assert sorted(map(tuple, found.collect())) == _expected(docs, labels)


def test_second_call_takes_back_what_new_files_change(spark, tables):
    docs, labels = tables
    path, out = f"{run_dir(spark, 'test_audit')}/documents.parquet", run_dir(spark, "test_audit")
    for part in (docs[120:], docs[:120]):
        spark.createDataFrame(part, DOCS).coalesce(1).write.mode("append").parquet(path)
        found = filter_audit.audit_filters(spark, path, spark.createDataFrame(labels, LABELS), out)
    assert sorted(map(tuple, found.collect())) == _expected(docs, labels)


def test_empty_table(spark):
    path = f"{run_dir(spark, 'test_audit')}/documents.parquet"
    spark.createDataFrame([], DOCS).write.parquet(path)
    assert filter_audit.audit_filters(spark, path, spark.createDataFrame([], LABELS), run_dir(spark, "test_audit")).count() == 0
