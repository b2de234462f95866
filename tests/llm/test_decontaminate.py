"""Passages of benchmark items in documents, against a search by plain comparison."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from scour.llm import decontaminate

ITEMS = "item_id long, text string"
DOCS = "doc_id long, text string, n_words string, row string"


def _words(text):
    return re.findall(r"[0-9a-z\u0080-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items):
    out = []
    for doc_id, text, *_ in docs:
        words, hit, found = _words(text), set(), set()
        for item_id, item in items:
            item = _words(item)
            n = min(10, len(item))
            windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if item else ()
            at = [i for i in range(len(words) - n + 1) if tuple(words[i:i + n]) in windows]
            hit |= {i + k for i in at for k in range(n)}
            found |= {str(item_id)} if at and item_id is not None else set()
        ids = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(words), len(hit), len(found), ids, bool(hit)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def tables():
    """Made-up word sequences, some with a passage of an item in other case and punctuation."""
    rng = random.Random(3)
    sentence = lambda n: " ".join(rng.choice(["Word", "été", "of", "x9", "Élan", "it's"]) + str(rng.randint(0, 9)) for _ in range(n))
    items = [(i, sentence(n)) for i, n in enumerate([30, 12, 11, 10, 9, 3, 40])]
    items += [(7, items[0][1]), (8, "  - "), (9, None), (None, sentence(14)), (2, sentence(15)), (11, "Ünique"), *items[:2]]
    docs = [(i, sentence(rng.randint(0, 60))) for i in range(40)]
    for i, (_, text) in enumerate(items):
        if text:
            words = text.split()
            docs.append((100 + i, f"{sentence(5)} {', '.join(words).upper().replace('É', 'é')}! {sentence(3)}"))
            docs.append((200 + i, sentence(20) + "\n" + " ".join(words[2:]) + "."))
    docs += [(300, None), (301, ""), (302, "?!"), (303, sentence(30_000) + " " + items[0][1]), (None, items[1][1]), docs[50], docs[50]]
    return [(i, t, "a", "b") for i, t in docs], items


@pytest.mark.parametrize("block_bytes", [16_000_000, 200])
def test_hits_match_plain_search(spark, tables, block_bytes):
    docs, items = tables
    found = decontaminate.contamination(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS),
                                        block_bytes=block_bytes)
    assert sorted(map(tuple, found.collect()), key=str) == _expected(docs, items)


def test_empty_tables(spark, tables):
    docs, items = tables
    all_docs, no_items = spark.createDataFrame(docs, DOCS), spark.createDataFrame([], ITEMS)
    assert sorted(map(tuple, decontaminate.contamination(all_docs, no_items).collect()), key=str) == _expected(docs, [])
    assert decontaminate.contamination(all_docs.limit(0), spark.createDataFrame(items, ITEMS)).count() == 0


def test_passages_are_removed_and_other_text_stays(spark):
    item = "one two three four five six seven eight nine ten eleven"
    other = " ".join(f"w{i}" for i in range(40))
    docs = [(1, f"{other}, {item.upper()}. End!", "a", "b"), (2, item, None, "b"), (3, other, "a", "b"), (4, None, "a", None)]
    left = decontaminate.remove_passages(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(1, item)], ITEMS))
    assert left.columns == ["doc_id", "text", "n_words", "row"]
    assert sorted(map(tuple, left.collect())) == [(1, f"{other}, . End!", "a", "b"), (3, other, "a", "b"), (4, None, "a", None)]
