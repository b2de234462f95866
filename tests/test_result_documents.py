"""Result sets written as JSON documents read back the same, also with fields left out."""

from __future__ import annotations

import pytest

from scour.plans import results
from scour.sources import results as R
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_survive_the_way_through_json(spark, root, folder):
    base = f"{root}/{folder}"
    runs = R.saved(spark, base, "saved_results")
    for name, table in R.document_tables(results.result_documents(spark, base)).items():
        # entries of runs that have no result row belong to no document
        expected = R.saved(spark, base, name).join(runs.select("run_id"), "run_id", "left_semi").select(*table.columns)
        assert_same_rows(table.toPandas(), expected.toPandas())


def test_documents_may_lack_fields(spark, tmp_path):
    # made up for this test
    (tmp_path / "a.json").write_text('{"run_id": 1, "findings": [{"finding_no": 1, "title": "Rising"}, {"finding_no": 2, "importance": "high"}]}\n'
                                     '{"run_id": 2, "source_file": "x.csv", "created_at": "2024-05-01T10:00:00.123456", "trends": []}\n')
    tables = R.document_tables(R.read_documents(spark, str(tmp_path)))
    found = {r.finding_no: r for r in R.with_defaults(tables["saved_findings"]).collect()}
    assert (found[1].title, found[1].importance, found[1].confidence, found[1].affected_columns) == ("Rising", "low", 0.5, [])
    assert (found[2].title, found[2].importance, found[2].category) == ("Untitled Finding", "high", "unknown")
    saved = {r.run_id: r for r in tables["saved_results"].collect()}
    assert saved[1].source_file is None and saved[2].created_at.microsecond == 123456
    assert tables["saved_trends"].count() == tables["saved_stats"].count() == 0
