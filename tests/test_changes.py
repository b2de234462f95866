"""Change log samples, category associations and cleaned uploads against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from scour.functions.stats import chi_squared_tail
from scour.operators import association
from scour.plans import ingest, jobs
from scour.sources import uploads

CHANGE = "source_file string, row_no long, operation string, column_name string, old_value string, new_value string, amount double"


def test_associations_match_plain_counts(spark):
    rng = np.random.default_rng(4)
    rows = [(a, rng.choice(["x", "y"], p=[0.8, 0.2] if a == "a" else [0.3, 0.7]).item() if rng.random() < 0.9 else None, "only")
            for a in rng.choice(["a", "b", "c", "d"], 500, p=[0.6, 0.2, 0.19, 0.01]).tolist()] + [("rare", None, "only"), (None, "x", None)]
    found = association.category_associations(spark.createDataFrame(rows, "p string, q string, r string").repartition(3), ["p", "q", "r"]).collect()
    names = ["p", "q", "r"]
    expected = {}
    for i, j in ((0, 1), (0, 2), (1, 2)):
        both = Counter((r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None)
        n, left, right = sum(both.values()), Counter(), Counter()
        for (a, b), k in both.items():
            left[a] += k
            right[b] += k
        x = sum((both[a, b] - left[a] * right[b] / n) ** 2 / (left[a] * right[b] / n) for a in left for b in right)
        k = min(len(left), len(right))
        for a in left:
            for b in right:
                expected[names[i], a, names[j], b] = (both[a, b], left[a] * right[b] / n, math.sqrt(x / (n * (k - 1))) if k > 1 else 0.0)
    assert {tuple(r[:4]): pytest.approx(tuple(r[4:7])) for r in found} == expected
    assert {r.p_value for r in found if r.column2 == "r"} == {1.0}
    assert 0 < min(r.p_value for r in found) < 0.01


def test_chi_squared_tail(spark):
    # from tables of the distribution
    known = [(3.841458821, 1, 0.05), (5.991464547, 2, 0.05), (16.2662362, 3, 0.001), (23.20925116, 10, 0.01), (0.0, 4, 1.0), (36.41502850, 24, 0.05)]
    found = spark.createDataFrame(known, "x double, k int, p double").select("p", chi_squared_tail("x", "k").alias("q")).collect()
    assert [r.q for r in found] == pytest.approx([r.p for r in found], rel=1e-6)


def test_uploads_are_cleaned_file_by_file(spark, root):
    base = f"{root}/odd"
    cells = {(r.file_name, r.row_no, r.position): r.value for r in ingest.csv_ingest(spark, base).collect()}
    names = {(r.file_name, r.position): r.final_name for r in ingest.header_names(spark, base).collect()}
    found = jobs.clean_uploads_job(spark, base).collect()
    assert Counter((r.file_name, r.row_no, r.position) for r in found) == Counter(list(cells))
    of_column = defaultdict(list)
    for r in found:
        value = cells[r.file_name, r.row_no, r.position]
        assert r.column_name == names[r.file_name, r.position]
        assert (r.value is None) == (value is None)
        assert r.value is None or r.value == r.value.strip() and "Ã©" not in r.value
        of_column[r.file_name, r.position].append(r)
    assert any(r.is_currency and r.amount is not None for r in found)
    for rows in of_column.values():
        values = [r.value for r in rows if r.value is not None]
        symbols = sum(v[:1] in "$€£¥(" or v[-1:] in "$€£¥" for v in values if v)
        assert len({r.is_currency for r in rows}) == 1
        assert not rows[0].is_currency or values and 2 * symbols >= len(values)
        assert rows[0].is_currency or all(r.amount is None for r in rows)


def test_file_metrics_count_repeated_rows(spark):
    rows = [("f", n, p, v) for n, values in enumerate(["ab", "ab", "ba", "ab"]) for p, v in enumerate(values)] + [("g", 1, 0, None)]
    found = uploads.file_metrics(spark.createDataFrame(rows, "file_name string, row_no int, position int, value string")).collect()
    assert sorted(map(tuple, found)) == [("f", 4, 2, 0, 2), ("g", 1, 1, 1, 0)]
