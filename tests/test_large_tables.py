"""Steps over whole exports must not sort all cells, or gather a column, to find a few numbers."""

import pytest

from scour.functions import text as X
from scour.operators import  checks, profile
from scour.operators.quantiles import quantiles


@pytest.fixture
def lines(spark):
    # made up for the test; rows 1 and 4 are equal but for their line
    return spark.createDataFrame(
        [("f", 1, "a", None, 1.5), ("f", 2, None, "a", 1.5), ("f", 3, "2021-04-31", "b", None), ("f", 4, "a", None, 1.5)],
        "source_file string, row_no long, day string, note string, price double")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("found", [profile.column_facts, profile.date_column_scores, checks.column_checks])
def test_column_counts_need_no_sorted_cells(lines, found):
    assert "SortAggregate(key=[column_name" not in plan(found(lines))


def test_values_stay_in_place_for_quartiles_of_few_columns(spark, lines):
    values = checks.numeric_cells(lines)
    found = quantiles(values, ["column_name"], "value", {"half": 0.5}, few=True, count="n")
    assert "SortMergeJoin" not in plan(found)
    assert {r.column_name: (r.half, r.n) for r in found.collect()} == {"row_no": (2.5, 4), "price": (1.5, 3)}


def test_repeats_are_found_without_moving_the_content(lines):
    found = checks.duplicate_rows(lines, ["day", "note", "price"], ["source_file", "row_no"], ["row_no"])
    assert "coalesce(note" not in plan(found)
    # a null in another place is another content
    assert [tuple(r) for r in found.collect()] == [(4, 1)]


def test_only_rows_with_repeated_content_are_ordered(spark, lines):
    found = checks.duplicate_rows(lines, ["day", "note", "price"], ["source_file", "row_no"], ["row_no"])
    ordered = spark.read.parquet(*found.inputFiles())
    assert sorted(r.row_no for r in ordered.collect()) == [1, 4]


def test_numbers_are_taken_out_of_the_table_once_for_fences(spark, lines):
    found = checks.outliers_iqr(lines, min_values=1)
    numbers = spark.read.parquet(*found.inputFiles())
    assert sorted((r.column_name, r.value) for r in numbers.collect()) == [
        ("price", 1.5), ("price", 1.5), ("price", 1.5), *[("row_no", float(i)) for i in range(1, 5)]]


def test_line_ranges_need_no_order_over_all_lines(spark):
    numbers = [0, 1, 2, 62, 63, 64, 65, 65, 99_999, 100_000, 127, 128, 200, -1, -70] + list(range(1000, 1300))
    rows = spark.createDataFrame([("f", n) for n in numbers] + [("g", 5)], "file string, n long")
    found = checks.line_ranges(rows, ["file"], "n")
    assert "rangepartitioning" not in plan(found)
    assert {tuple(r) for r in found.collect()} == {("f", 314, "-70, -1-2, 62-65, 127-128, 200, 1000-1299, 99999-100000"), ("g", 1, "5")}


@pytest.mark.parametrize("text", ["", " ", "a", " a", "a\u00a0", "\u3000b c", "é", "é ", "\x01a", "\na\t", "a b", None])
def test_columns_are_trimmed_like_any_text(spark, text):
    frame = spark.createDataFrame([(text,)], "x string")
    fast, plain = frame.select(X.trim_column("x"), X.trim_space("x")).first()
    assert fast == plain


def test_the_date_axis_is_found_without_moving_values(spark):
    # made up for the test: only "day" holds nothing but dates, "update_note" has one other text
    rows = [(" 2021-04-30", "May 3, 2021", None), ("Jun 1, 2021 ", "yes", None), (None, None, None)]
    frame = spark.createDataFrame(rows, "day string, update_note string, created string")
    found = profile.date_column_scores(frame)
    assert "text" not in "".join(line for line in plan(found).splitlines() if "Exchange hashpartitioning" in line)
    assert [(r.column_name, r.score, r.chosen) for r in found.orderBy("ordinal").collect()] == [
        ("day", 50, True), ("update_note", 30, False), ("created", 30, False)]


def test_figures_are_told_from_text_by_more_than_the_first_letter(spark):
    texts = [("$5",), (" $5 ",), ("\u00a0€1,000.50",), ("a $5",), ("5 £",), ("",), (None,), ("Å5",), ("(7)",)]
    found = spark.createDataFrame(texts, "x string").select(X.is_currency_text("x")).collect()
    assert [r[0] for r in found] == [True, True, True, False, True, False, None, False, True]
