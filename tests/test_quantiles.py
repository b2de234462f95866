"""Exact quantiles and duplicate flags against plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest
from scour.operators import checks
from scour.operators.quantiles import most_frequent, quantiles


def test_quantiles_equal_numpy_per_group(spark):
    rng = np.random.default_rng(5)
    groups = {"distinct": rng.permutation(60_000) / 7.0, "one value dominates": np.where(rng.random(30_000) < 0.9, 4.0, rng.random(30_000)),
              "few": np.array([3.0, 1.0, 2.0, 10.0]), "single": np.array([5.0]), None: rng.integers(0, 50, 9_999).astype(float)}
    rows = [(g, float(x)) for g, values in groups.items() for x in values] + [("few", None), ("empty", None)]
    shares = {"low": 0.0, "q1": 0.25, "mid": 0.5, "q3": 0.75, "p99": 0.99, "high": 1.0}
    found = {r.g: r for r in quantiles(spark.createDataFrame(rows, "g string, x double").repartition(6), ["g"], "x", shares).collect()}
    assert set(found) == set(groups)
    for g, values in groups.items():
        assert [found[g][n] for n in shares] == pytest.approx(np.quantile(values, list(shares.values()))), g


def test_quantiles_without_groups_and_without_values(spark):
    frame = spark.createDataFrame([(float(i),) for i in range(10)], "x double")
    assert quantiles(frame, [], "x", {"m": 0.5}).collect() == [(4.5,)]
    assert quantiles(frame.limit(0), [], "x", {"m": 0.5}).collect() == [(None,)]
    assert most_frequent(spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), (None,), (None,)], "x string"), "x").first()[0] == "a"


def test_one_row_of_each_content_is_first_in_any_order(spark):
    lines = [(f"f{i % 3}", i // 3, i // 3 % 7 or None, "x" * (i % 2)) for i in range(120)]
    rows = lines + lines[:30] + lines[:10]
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        frame = spark.createDataFrame(rows, "file string, line int, a int, b string").repartition(5)
        marked = checks.mark_first_rows(frame, ["a", "b"], ["line", "file"], ["file", "line"]).collect()
        firsts = [r for r in marked if r["__is_first"]]
        assert len(marked) == len(rows) and len(firsts) == len({r[2:] for r in rows})
        assert all((r.file, r.line) == (r.first_file, r.first_line) for r in firsts)
