"""Profiles and typed cells of uploads agree with the column classifiers; findings of the
cleaned export and of ranks agree with pandas; chart sections name what charts show."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scour.operators import profile
from scour.plans import analysis, cleaning, ingest, jobs
from scour.sources.tables import EXPORT_MEASURES


@pytest.fixture(scope="module")
def odd(root):
    return f"{root}/odd"


def test_uploads_are_classified_like_columns_of_a_table(spark, odd):
    cells = ingest.csv_ingest(spark, odd).toPandas()
    typed = ingest.file_cells_typed(spark, odd).toPandas()
    shown = ingest.upload_profile(spark, odd).toPandas().set_index(["file_name", "position"])
    assert len(typed) == len(cells) and not (typed.number_value.notna() & typed.date_value.notna()).any()
    assert (typed.column_type == "numeric")[typed.number_value.notna()].all()
    for name in sorted(cells.file_name.unique())[:2]:
        mine = cells[cells.file_name == name]
        table = mine.pivot(index="row_no", columns="position", values="value")
        df = spark.createDataFrame([tuple(None if pd.isna(v) else v for v in r) for r in table.itertuples(index=False)],
                                   ", ".join(f"c{p} string" for p in table.columns))
        analysed = {r.column_name: r.inferred_type for r in profile.classify_analysis(df).collect()}
        cleaned = {r.column_name: r.inferred_type for r in profile.classify_cleaning(df).collect()}
        types = typed[typed.file_name == name].groupby("position").column_type.unique()
        for p in table.columns:
            assert list(types[p]) == [analysed[f"c{p}"]]
            r, values = shown.loc[(name, p)], table[p].dropna()
            assert r.inferred_type == cleaned[f"c{p}"]
            assert (r.total_count, r.missing_count, r.distinct_count) == (len(table), len(table) - len(values), values.nunique())
            assert list(r.sample_values) == list(values[:5])


def test_rank_findings_ignore_how_a_measure_is_scaled(spark, odd):
    found = {(r.kind, r.column1, r.column2): r for r in analysis.spearman_findings(spark, odd).collect()}
    matrix = {(r.column1, r.column2): r for r in analysis.corr_spearman(spark, odd).collect()}
    pairs = [k for k in found if k[0] == "pair"]
    assert 0 < len(pairs) <= 10
    for kind, a, b in pairs:
        assert found[kind, a, b].coefficient == pytest.approx(matrix[a, b].coefficient)
        assert abs(matrix[a, b].coefficient) >= 0.4
    strong = pd.Series([c for (a, b), r in matrix.items() if r.strength in ("strong", "very_strong") and r.significant
                        for c in (a, b)]).value_counts()
    assert {k[1] for k in found if k[0] == "multicollinearity"} == set(strong[strong >= 3].index)


def test_export_findings_match_pandas(spark, odd):
    found = jobs.analyze_export(spark, odd).toPandas()
    pdf = cleaning.cleaned_export(spark, odd).toPandas()
    assert not found.duplicated(["category", "kind", "column1", "column2"]).any()
    for r in found[found.kind == "pair"].itertuples():
        assert r.value == pytest.approx(pdf[r.column1].astype(float).corr(pdf[r.column2].astype(float)), rel=1e-9)
    skewed = {m for m in EXPORT_MEASURES if abs(pdf[m].astype(float).skew()) > 2.01}
    assert skewed <= set(found[found.kind == "high_skew"].column1)
    for r in found[found.category == "trend"].itertuples():
        if r.kind == "trend":
            rows = pdf[pdf[r.column1].notna()]
            days = (rows.loaded_at - rows.loaded_at.min()).dt.days.astype(float)
            assert r.value == pytest.approx(np.corrcoef(days, rows[r.column1].astype(float))[0, 1] ** 2, rel=1e-7)
    for r in found[found.category == "segment"].itertuples():
        rows = pdf[[r.column1, r.column2]].dropna()
        y = rows[r.column2].astype(float)
        fitted = y.groupby(rows[r.column1].str.lower()).transform("mean")
        assert r.value == pytest.approx(fitted.var(ddof=0) / y.var(ddof=0), rel=1e-9)


def test_date_format_must_name_each_part_once(spark):
    from scour.functions.text import date_in_format
    df = spark.createDataFrame([("2024.03.04 ",), ("04/03/2024",), (None,)], "d string")
    assert [str(r[0]) for r in df.select(date_in_format("d", "year.month.day")).collect()] == ["2024-03-04", "None", "None"]
    with pytest.raises(ValueError):
        date_in_format(F.col("d"), "day/month")
