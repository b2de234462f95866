"""Rewriting of findings for different readers."""

from __future__ import annotations
from scour.plans import results


def test_each_reader_gets_a_bounded_ranked_view(spark, root):
    view = results.audience_view(spark, f"{root}/sf0.001").toPandas()
    assert set(view["style"]) == {"technical", "business", "executive"}
    most = view.groupby(["style", "run_id"]).size().groupby("style").max()
    assert most["executive"] <= 5 and most["business"] <= 12 and most["technical"] <= 20
    executive = view[view["style"] == "executive"]
    assert executive["confidence"].isna().all() and (executive["description"].str.len() <= 140).all()
    assert executive["recommendation"].dropna().str.match("Now: |Next: |Later: ").all()
