"""Column expressions and small operators on rows built here, with odd rows
(nulls, blanks, no-break spaces, junk text, repeated values)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from scour.functions import stats as S
from scour.functions import text as X
from scour.operators.ordering import average_ranks, running_sum, top_k_per_group


def _one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"a {typ}")


def test_p_values_match_published_tables(spark):
    # t = 2.228 with 10 degrees of freedom and F = 3.098 with (3, 20) are the 5% critical values
    r2 = 2.228 ** 2 / (2.228 ** 2 + 10)
    df = spark.createDataFrame([(r2, 12.0, 3.098, 3.0, 20.0), (1.0, 50.0, None, 2.0, 5.0)],
                               "r2 double, n double, f double, d1 double, d2 double")
    df = S.with_t_test_p(df, "p", F.col("r2"), F.col("n"))
    df = S.with_f_test_p(df, "pf", F.col("f"), F.col("d1"), F.col("d2"))
    rows = df.orderBy("n").collect()
    assert rows[0].p == pytest.approx(0.05, abs=2e-4)
    assert rows[0].pf == pytest.approx(0.05, abs=2e-4)
    assert rows[1].p == 0.0 and rows[1].pf is None


def test_money_text(spark):
    cases = {"$1,234.56": 1234.56, "€1.234,56": 1234.56, "EUR 1.234,56": 1234.56, "($500.00)": -500.0,
             "-$100.00": -100.0, "100,00": 100.0, "¥12,345": 12345.0, "£750.25": 750.25, "": None,
             "n/a": None, "1.2.3": None, " 76.19 ": 76.19, None: None}
    rows = _one_col(spark, list(cases)).select("a", X.parse_currency("a").alias("v")).collect()
    assert {r.a: r.v for r in rows} == cases


def test_lenient_numbers(spark):
    cases = {"€1.234,56": 1.23456, "100,00": 10000.0, "EUR 1.234,56": None, "-$100.00": -100.0,
             "(12.00)": -12.0, "45%": 45.0, "1e3": 1000.0, "abc": None, None: None}
    rows = _one_col(spark, list(cases)).select("a", X.to_number("a").alias("v")).collect()
    assert {r.a: r.v for r in rows} == cases


def test_dates_month_first(spark):
    cases = {"03/04/2024": "2024-03-04", "15/03/2024": "2024-03-15", "2024-01-15": "2024-01-15",
             "02-15-2024": "2024-02-15", "Jan 01, 2021": "2021-01-01", "jan 1, 2021": "2021-01-01",
             "2024-12-14T18:16:59": "2024-12-14", "2024-12-14 25:00:00": "2024-12-14 25:00:00",
             "2024/02/30": "2024/02/30", "31/31/2023": "31/31/2023", "n/a": "n/a", None: None}
    rows = _one_col(spark, list(cases)).select("a", X.normalize_date_text("a").alias("v")).collect()
    assert {r.a: r.v for r in rows} == cases


def test_white_space_and_repairs(spark):
    # made-up names with mis-decoded characters for the test
    vals = ["CafÃ©", "RÃ©sumÃ©", "naÃ¯ve", "itâ€™s", " a ", "\tb c ", "   ", None]
    rows = _one_col(spark, vals).select(
        "a", X.trim_space("a").alias("t"), X.repair_mojibake("a").alias("r"),
        X.has_mojibake("a").alias("m"), X.has_edge_space("a").alias("w")).collect()
    got = {r.a: (r.t, r.r, r.m, r.w) for r in rows}
    assert got["CafÃ©"][1] == "Café" and got["RÃ©sumÃ©"][1] == "Résumé"
    assert got["naÃ¯ve"][1] == "naÃ¯ve" and got["naÃ¯ve"][2] is False
    assert got["itâ€™s"][1] == "it's"
    assert got[" a "][0] == "a" and got[" a "][3] is True
    assert got["\tb c "][0] == "b c" and got["   "][0] == ""
    assert got[None] == (None, None, None, None)


def test_ordering_helpers_with_a_hot_group(spark):
    # one group holds most rows, with repeated values
    rows = [("hot", i % 7) for i in range(500)] + [("cold", i) for i in range(5)] + [("cold", 2)]
    df = spark.createDataFrame(rows, "g string, v int")
    pos = running_sum(df, ["g"], ["v"], out="pos").groupBy("g").agg(
        F.min("pos").alias("lo"), F.max("pos").alias("hi"), F.count_distinct("pos").alias("n")).collect()
    assert {r.g: (r.lo, r.hi, r.n) for r in pos} == {"hot": (1, 500, 500), "cold": (1, 6, 6)}
    ranks = {(r.g, r.v): r.rank for r in average_ranks(df, ["g"], "v").collect()}
    assert ranks[("cold", 2)] == 3.5 and ranks[("cold", 0)] == 1.0
    assert ranks[("hot", 0)] == pytest.approx((1 + 72) / 2)
    top = top_k_per_group(df, ["g"], [F.col("v").desc()], 3).collect()
    assert sorted((r.g, r.rank, r.v) for r in top) == [("cold", 1, 4), ("cold", 2, 3), ("cold", 3, 2),
                                                         ("hot", 1, 6), ("hot", 2, 6), ("hot", 3, 6)]


def test_confidence_and_labels(spark):
    df = spark.createDataFrame([(100, 0.9, 0.0005), (10, -0.1, None)], "n long, e double, p double")
    rows = df.select(S.confidence_score(F.col("n"), F.col("e"), F.col("p")).alias("c"),
                     S.correlation_strength(F.col("e")).alias("s")).collect()
    assert rows[0].c == round(0.3 * (0.3 + 0.7 / 3) + 0.4 * 0.9 + 0.3, 2) and rows[0].s == "very_strong"
    assert rows[1].c == round(0.3 * (0.3 + 0.7 * 10 / 300) + 0.04 + 0.21, 2) and rows[1].s == "none"


def test_date_validity_is_calendar_exact(spark):
    vals = ["2024/02/29", "2023/02/29", "2024/04/31", "2024/12/31", "0000/01/01"]
    rows = _one_col(spark, vals).select("a", X.parse_date_text("a").alias("d")).collect()
    got = {r.a: r.d for r in rows}
    assert got["2024/02/29"] == dt.date(2024, 2, 29) and got["2023/02/29"] is None
    assert got["2024/04/31"] is None and got["2024/12/31"] == dt.date(2024, 12, 31)
    assert got["0000/01/01"] is None
    assert math.isfinite(1.0)


def test_dedup_keep_options_and_file_reader(spark, tmp_path):
    from scour.operators.checks import dedup
    from scour.sources.files import load_file, output_stamp
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 5), ("c", 6)], "k string, t int")
    first = [tuple(r) for r in dedup(df, ["k"], ["t"], "first").collect()]
    last = [tuple(r) for r in dedup(df, ["k"], ["t"], "last").collect()]
    none = [tuple(r) for r in dedup(df, ["k"], ["t"], "none").collect()]

    def key(r):
        return ("" if r[0] is None else r[0], r[1])

    assert sorted(first, key=key) == sorted([("a", 1), ("b", 3), (None, 4), ("c", 6)], key=key)
    assert sorted(last, key=key) == sorted([("a", 2), ("b", 3), (None, 5), ("c", 6)], key=key)
    assert sorted(none, key=key) == sorted([("b", 3), ("c", 6)], key=key)
    # a made-up Latin-1 file: the byte E9 is not valid UTF-8
    p = tmp_path / "people.csv"
    p.write_bytes("name,city\nRen\xe9,Lyon\n".encode("latin-1"))
    got, meta = load_file(spark, str(p))
    assert meta["encoding"] == "ISO-8859-1" and [tuple(r) for r in got.collect()] == [("René", "Lyon")]
    stamp = spark.createDataFrame([("out/x_20240102_030405_report.md",)], "p string").select(
        output_stamp(F.col("p")).alias("s")).collect()[0].s
    assert stamp == dt.datetime(2024, 1, 2, 3, 4, 5)
