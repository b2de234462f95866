"""Queries without reference SQL checked against brute-force pandas/numpy
versions over the same parquet tables (sf0.01 and the odd tables)."""

from __future__ import annotations

import csv
import io
import re

import numpy as np
import pandas as pd
import pytest
from scour.plans import analysis, cleaning
from scour.sources.tables import STORE_MEASURES

DATASETS = ["sf0.01", "odd"]


def _stores(root, ds):
    df = pd.read_parquet(f"{root}/{ds}/store_daily.parquet")
    return df


@pytest.mark.parametrize("ds", DATASETS)
def test_pearson_and_spearman_match_pandas(spark, root, ds):
    pdf = _stores(root, ds)[STORE_MEASURES].astype(float)
    pear = {(r.column1, r.column2): r for r in analysis.corr_matrix(spark, f"{root}/{ds}").collect()}
    spear = {(r.column1, r.column2): r for r in analysis.corr_spearman(spark, f"{root}/{ds}").collect()}
    assert len(pear) == len(spear) == 21
    for (a, b), r in pear.items():
        both = pdf[[a, b]].dropna()
        assert r.n == len(both)
        exp = both[a].corr(both[b]) if both[a].std() > 0 and both[b].std() > 0 else 0.0
        assert r.coefficient == pytest.approx(exp, rel=1e-9, abs=1e-12)
        ra, rb = both[a].rank(method="average"), both[b].rank(method="average")
        assert spear[(a, b)].coefficient == pytest.approx(ra.corr(rb), rel=1e-9, abs=1e-12)
        assert 0.0 <= r.p_value <= 1.0 and r.significant == (r.p_value < 0.05)


@pytest.mark.parametrize("ds", DATASETS)
def test_store_trends_match_numpy(spark, root, ds):
    pdf = _stores(root, ds)
    got = {r.store_code: r for r in analysis.store_trends(spark, f"{root}/{ds}").collect()}
    for store, g in pdf.groupby("store_code"):
        g = g[g["revenue"].notna() & ~np.isnan(g["revenue"].astype(float))].sort_values(["day", "reported_at"])
        x = (pd.to_datetime(g["day"]) - pd.to_datetime(g["day"]).min()).dt.days.astype(float).to_numpy()
        y = g["revenue"].to_numpy(float)
        r = got[store]
        assert r.n == len(y)
        if len(y) < 5 or np.all(x == x[0]):
            assert r.direction == "unknown"
            continue
        slope, _ = np.polyfit(x, y, 1)
        assert r.slope == pytest.approx(slope, rel=1e-7)
        assert r.r_squared == pytest.approx(np.corrcoef(x, y)[0, 1] ** 2, rel=1e-7)
        if y[0] != 0:
            assert r.growth_pct == pytest.approx(100 * (y[-1] - y[0]) / abs(y[0]), rel=1e-9)


@pytest.mark.parametrize("ds", DATASETS)
def test_segment_effect_matches_numpy(spark, root, ds):
    pdf = _stores(root, ds)
    rows = pdf[pdf["store_format"].notna() & pdf["revenue"].notna()]
    groups = {k: g["revenue"].to_numpy(float) for k, g in rows.groupby("store_format")}
    allv = np.concatenate(list(groups.values()))
    grand = allv.mean()
    ssb = sum(len(v) * (v.mean() - grand) ** 2 for v in groups.values())
    ssw = sum(((v - v.mean()) ** 2).sum() for v in groups.values())
    r = analysis.segment_effect(spark, f"{root}/{ds}").collect()[0]
    assert r.segments == len(groups) and r.rows == len(allv)
    assert r.eta_squared == pytest.approx(ssb / (ssb + ssw), rel=1e-9)
    k, n = len(groups), len(allv)
    assert r.f_stat == pytest.approx((ssb / (k - 1)) / (ssw / (n - k)), rel=1e-9)
    means = {kk: v.mean() for kk, v in groups.items()}
    assert r.best_segment == max(means, key=lambda s: (means[s], [-ord(c) for c in s]))
    assert r.worst_segment == min(means, key=lambda s: (means[s], s))


# --- classifiers, written from the rules with Python's re module ---

_WS = " \t\n\r\x0b\x0c\x85\xa0                　"
BOOL = {"true", "false", "yes", "no", "1", "0", "t", "f", "y", "n"}
DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _is_date(v: str) -> bool:
    import datetime as dt
    s = v.strip(_WS)
    m = re.match(r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2}))?$", s, re.A)
    cands = []
    if m:
        if m.group(4) and not (int(m.group(4)) <= 23 and int(m.group(5)) <= 59 and int(m.group(6)) <= 59):
            return False
        cands.append((m.group(1), m.group(2), m.group(3)))
    m = re.match(r"^(\d{4})/(\d{2})/(\d{2})$", s, re.A)
    if m:
        cands.append(m.groups())
    for p in (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", r"^(\d{1,2})-(\d{1,2})-(\d{4})$"):
        m = re.match(p, s, re.A)
        if m:
            cands += [(m.group(3), m.group(1), m.group(2)), (m.group(3), m.group(2), m.group(1))]
    m = re.match(r"^([A-Za-z]{3}) (\d{1,2}), (\d{4})$", s, re.A)
    if m and m.group(1).lower() in "janfebmaraprmayjunjulaugsepoctnovdec":
        i = "janfebmaraprmayjunjulaugsepoctnovdec".find(m.group(1).lower())
        if i % 3 == 0:
            cands.append((m.group(3), str(i // 3 + 1), m.group(2)))
    for y, mo, d in cands:
        try:
            if int(y) >= 1:
                dt.date(int(y), int(mo), int(d))
                return True
        except ValueError:
            pass
    return False


def _strip(v: str, pct: bool) -> str:
    chars = "$€£¥,()" + ("%" if pct else "")
    return "".join(ch for ch in v.strip(_WS) if ch not in chars and ch not in _WS)


@pytest.mark.parametrize("ds", DATASETS)
def test_classifiers_match_rules(spark, root, ds):
    pdf = pd.read_parquet(f"{root}/{ds}/order_export.parquet")
    base = f"{root}/{ds}"
    clean_t = {r.column_name: r.inferred_type for r in cleaning.classify_cleaning(spark, base).collect()}
    ana = {r.column_name: (r.inferred_type, r.distinct_count) for r in cleaning.classify_analysis(spark, base).collect()}
    charts = {r.column_name: r.chart_class for r in cleaning.classify_charts(spark, base).collect()}
    for col in pdf.columns:
        s = pdf[col]
        if s.dtype == object:
            vals = [v for v in s if v is not None]
            n = len(vals)
            distinct = len(set(vals))
            dates = sum(_is_date(v) for v in vals)
            trimmed = [v.strip(_WS) for v in vals]
            if n == 0:
                exp_clean = "text"
            elif all(t.lower() in BOOL for t in trimmed):
                exp_clean = "boolean"
            elif max(sum(bool(re.match(p, t, re.A)) for t in trimmed) for p in
                     (r"^\d{4}-\d{2}-\d{2}", r"^\d{1,2}/\d{1,2}/\d{2,4}", r"^\d{1,2}-\d{1,2}-\d{2,4}")) >= 0.8 * n:
                exp_clean = "date"
            elif sum(bool(DEC.match(_strip(v, False)) or re.match(r"(?i)^[+-]?(inf|infinity|nan)$", _strip(v, False)))
                     for v in vals) >= 0.8 * n:
                exp_clean = "numeric"
            else:
                exp_clean = "text"
            if n == 0:
                exp_ana = "unknown"
            elif all(t.lower() in BOOL for t in trimmed):
                exp_ana = "boolean"
            elif dates == n:
                exp_ana = "date"
            elif sum(bool(DEC.match(_strip(v, True))) for v in vals) >= 0.8 * n:
                exp_ana = "numeric"
            elif distinct / n < 0.5 or distinct <= 50:
                exp_ana = "categorical"
            else:
                exp_ana = "text"
            if dates == n and dates > 0.8 * len(s):
                exp_chart = "datetime"
            elif distinct <= 20 or distinct / len(s) < 0.05:
                exp_chart = "categorical"
            else:
                exp_chart = "text"
        else:
            kind = "date" if "datetime" in str(s.dtype) else "numeric"
            exp_clean = kind
            exp_ana = "unknown" if s.isna().all() else kind
            exp_chart = "datetime" if kind == "date" else "numeric"
            distinct = s.dropna().nunique()
        assert clean_t[col] == exp_clean, col
        assert ana[col] == (exp_ana, distinct), col
        assert charts[col] == exp_chart, col


@pytest.mark.parametrize("ds", DATASETS)
def test_approximate_profiles_stay_in_bounds(spark, root, ds):
    pdf = pd.read_parquet(f"{root}/{ds}/order_export.parquet")
    base = f"{root}/{ds}"
    approx = {r.column_name: r for r in cleaning.distinct_counts_approx(spark, base).collect()}
    close = 0
    for col in pdf.columns:
        s = pdf[col]
        s = s[~s.isna()]
        assert approx[col].non_null_count == len(s)
        exact = s.nunique()
        close += abs(approx[col].distinct_approx - exact) <= 0.1 * max(exact, 1)
    assert close >= 0.95 * len(pdf.columns)
    for r in cleaning.describe_approx(spark, base).collect():
        v = np.sort(pdf[r.column_name].dropna().astype(float).to_numpy())
        v = v[~np.isnan(v)]
        assert r["count"] == len(v) and r.min == v[0] and r.max == v[-1]
        assert r.min <= r.q25 <= r.median <= r.q75 <= r.max
        for q, p in ((r.q25, 0.25), (r.median, 0.5), (r.q75, 0.75)):
            lo, hi = np.searchsorted(v, q, "left") + 1, np.searchsorted(v, q, "right")
            target = int(np.ceil(p * len(v)))
            assert lo - 0.01 * len(v) <= target <= hi + 0.01 * len(v)


@pytest.mark.parametrize("ds", DATASETS)
def test_outlier_counts_match_pandas(spark, root, ds):
    pdf = pd.read_parquet(f"{root}/{ds}/order_export.parquet")
    got = {r.column_name: r for r in cleaning.check_outliers_iqr(spark, f"{root}/{ds}").collect()}
    gotz = {r.column_name: r for r in cleaning.check_outliers_zscore(spark, f"{root}/{ds}").collect()}
    for col in pdf.columns:
        s = pdf[col]
        if s.dtype == object:
            t = s.dropna().map(lambda v: v.strip(_WS))
            v = t[t.map(lambda x: bool(DEC.match(x)))].astype(float)
        elif str(s.dtype).startswith(("int", "float", "Int", "Float")):
            v = s.dropna().astype(float)
            v = v[~np.isnan(v)]
        else:
            continue
        if len(v) < 10:
            continue
        q1, q3 = v.quantile(0.25), v.quantile(0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        n = int(((v < lo) | (v > hi)).sum())
        assert (got[col].outlier_count if col in got else 0) == n, col
        m, sd = v.mean(), v.std(ddof=1)
        if sd > 0:
            nz = int((np.abs(v - m) / sd > 3).sum())
            assert (gotz[col].outlier_count if col in gotz else 0) == nz, col


@pytest.mark.parametrize("ds", DATASETS)
def test_profile_counts_match_pandas(spark, root, ds):
    pdf = pd.read_parquet(f"{root}/{ds}/order_export.parquet")
    prof = {r.column_name: r for r in cleaning.profile_columns(spark, f"{root}/{ds}").collect()}
    for col in pdf.columns:
        s = pdf[col]
        missing = int(s.isna().sum())
        assert prof[col].total_count == len(s) and prof[col].missing_count == missing, col
        assert prof[col].distinct_count == s.dropna().nunique(), col
        if prof[col].inferred_type == "text":
            lens = s.dropna().map(len)
            assert (prof[col].len_min, prof[col].len_max) == (lens.min(), lens.max()), col


@pytest.mark.parametrize("ds", DATASETS)
def test_issue_table_is_the_union_of_the_checks(spark, root, ds):
    base = f"{root}/{ds}"
    got = sorted((r.issue_type, r.column_name or "", r.severity, r.affected_count, r.auto_fixable)
                 for r in cleaning.check_all(spark, base).collect())
    exp = [("missing_values", r.column_name, r.severity, r.missing_count, False)
           for r in cleaning.check_missing(spark, base).collect()]
    exp += [("currency_values", r.column_name, "info", r.matching_count, True)
            for r in cleaning.check_currency(spark, base).collect() if r.flagged]
    exp += [("whitespace", r.column_name, "info", r.affected_count, True)
            for r in cleaning.check_whitespace(spark, base).collect()]
    exp += [("encoding_issues", r.column_name, "warning", r.affected_count, True)
            for r in cleaning.check_encoding(spark, base).collect()]
    exp += [("outliers", r.column_name, "warning", r.outlier_count, False)
            for r in cleaning.check_outliers_iqr(spark, base).collect()]
    dates = cleaning.check_dates(spark, base).groupBy("column_name").count().collect()
    exp += [("inconsistent_dates", r.column_name, "warning", r["count"], False) for r in dates]
    dups = cleaning.check_duplicates(spark, base).count()
    if dups:
        exp.append(("duplicate_rows", "", "warning", dups, False))
    assert got == sorted(exp)


_REPAIRS = [("Ã©", "é"), ("Ã¨", "è"), ("Ã ", "à"), ("Ã¢", "â"), ("Ã§", "ç"), ("Ã¼", "ü"), ("Ã¶", "ö"),
            ("Ã¤", "ä"), ("Ã±", "ñ"), ("â€™", "'"), ("â€œ", '"'), ("â€", "—"), ('â€"', "–"), ("Â ", " "),
            ("Â", "")]


def _money(v: str):
    s = v.strip(_WS)
    neg = len(s) >= 2 and s.startswith("(") and s.endswith(")")
    if neg:
        s = s[1:-1]
    s = re.sub("[$€£¥]", "", s)
    if "," in s and "." in s:
        s = s.replace(".", "").replace(",", ".") if s.rfind(",") > s.rfind(".") else s.replace(",", "")
    elif "," in s:
        s = s.replace(",", ".") if s.count(",") == 1 and len(s) - s.find(",") - 1 == 2 else s.replace(",", "")
    s = re.sub(r"[^0-9.\-]", "", s)
    if s.startswith("-"):
        neg, s = True, s[1:]
    if not re.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+", s):
        return None
    return -float(s) if neg else float(s)


@pytest.mark.parametrize("ds", DATASETS)
def test_change_log_matches_python(spark, root, ds):
    pdf = pd.read_parquet(f"{root}/{ds}/order_export.parquet")
    exp = {}
    for col in pdf.columns:
        if pdf[col].dtype != object:
            continue
        vals = [v for v in pdf[col] if v is not None]
        trimmed = [v.strip(_WS) for v in vals]
        repaired = []
        for t in trimmed:
            for bad, good in _REPAIRS:
                t = t.replace(bad, good)
            repaired.append(t)
        exp[("trim_whitespace", col)] = sum(a != b for a, b in zip(vals, trimmed))
        exp[("fix_encoding", col)] = sum(a != b for a, b in zip(trimmed, repaired))
        if col == "amount":
            exp[("parse_currency", col)] = sum(1 for t in repaired
                                               if _money(t) is not None and t != repr(_money(t)))
    exp = {k: v for k, v in exp.items() if v > 0}
    got = {(r.operation, r.column_name): r.affected_count for r in cleaning.change_log(spark, f"{root}/{ds}").collect()}
    assert got == exp


@pytest.mark.parametrize("ds", DATASETS)
def test_before_after_matches_pandas(spark, root, ds):
    pdf = pd.read_parquet(f"{root}/{ds}/order_export.parquet")
    after = cleaning.cleaned_export(spark, f"{root}/{ds}").toPandas()

    def metrics(d):
        missing = int(d.isna().sum().sum())
        return {"rows": len(d), "columns": d.shape[1], "missing_values": missing,
                "duplicate_rows": int(d.astype(str).duplicated().sum())}

    b, a = metrics(pdf), metrics(after)
    got = {r.metric: (r.before, r.after, r.change) for r in cleaning.before_after(spark, f"{root}/{ds}").collect()}
    assert got == {k: (b[k], a[k], a[k] - b[k]) for k in b}


@pytest.mark.parametrize("ds", DATASETS)
def test_distribution_shape_follows_the_rules(spark, root, ds):
    pdf = _stores(root, ds)
    base = f"{root}/{ds}"
    pvals = {r.column_name: r.p_value for r in analysis.normality(spark, base).collect()}
    got = {r.column_name: r for r in analysis.distribution_shape(spark, base).collect()}
    for m in STORE_MEASURES:
        v = pdf[m].astype(float).to_numpy()
        v = v[~np.isnan(v)]
        n = len(v)
        r = got[m]
        assert r.n == n
        if n < 10:
            assert (r.shape, r.confidence) == ("unknown", 0.0)
            continue
        d = v - v.mean()
        m2 = (d ** 2).mean()
        skew = 0.0 if n <= 2 or m2 == 0 else (d ** 3).mean() / m2 ** 1.5
        kurt = 0.0 if n <= 3 or m2 == 0 else (d ** 4).mean() / m2 ** 2 - 3
        q1, q3 = np.quantile(v, 0.25), np.quantile(v, 0.75)
        rng, iqr = v.max() - v.min(), q3 - q1
        if rng == 0:
            bins = 1
        else:
            st = rng / (np.log2(n) + 1)
            width = st if iqr <= 0 else min(st, 2 * iqr / np.cbrt(n))
            bins = int(np.ceil(rng / width))
        edges = v.min() + np.arange(bins + 1) * rng / bins
        counts = np.array([((v >= edges[i]) & ((v < edges[i + 1]) | ((i == bins - 1) & (v <= v.max())))).sum()
                           for i in range(bins)])
        peaks = sum(1 for i in range(1, bins - 1) if counts[i] > counts[i - 1] and counts[i] > counts[i + 1]
                    and counts[i] >= 0.2 * counts.max())
        p = pvals.get(m)
        if bins >= 5 and peaks >= 2:
            exp = ("bimodal", 0.6)
        elif abs(skew) < 0.5:
            exp = ("normal", min(0.9, 0.5 + p)) if n >= 20 and p > 0.05 else ("symmetric", 0.5 if n < 20 else 0.6)
        elif skew > 0.5:
            exp = ("skewed_right", min(0.9, 0.5 + abs(skew) / 2))
        else:
            exp = ("skewed_left", min(0.9, 0.5 + abs(skew) / 2))
        assert r.shape == exp[0] and r.confidence == pytest.approx(exp[1]), m
        assert r.heavy_tails == (kurt > 3), m
        assert r.outlier_count == int(((v < q1 - 1.5 * iqr) | (v > q3 + 1.5 * iqr)).sum()), m


@pytest.mark.parametrize("ds", DATASETS)
def test_segment_findings_match_numpy(spark, root, ds):
    pdf = _stores(root, ds)
    got = {(r.segment_column, r.metric_column): r for r in analysis.segment_findings(spark, f"{root}/{ds}").collect()}
    for seg in ("region", "store_format"):
        if not 2 <= pdf[seg].dropna().nunique() <= 20:
            assert not any(k[0] == seg for k in got)
            continue
        for m in STORE_MEASURES:
            rows = pdf[pdf[seg].notna() & pdf[m].notna()]
            rows = rows[~np.isnan(rows[m].astype(float))]
            groups = {k: g[m].to_numpy(float) for k, g in rows.groupby(seg)}
            allv = np.concatenate(list(groups.values()))
            ssb = sum(len(v) * (v.mean() - allv.mean()) ** 2 for v in groups.values())
            ssw = sum(((v - v.mean()) ** 2).sum() for v in groups.values())
            eta = 0.0 if ssb + ssw == 0 or len(groups) < 2 else ssb / (ssb + ssw)
            r = got.get((seg, m))
            if r is None:
                continue
            means = {k: v.mean() for k, v in groups.items()}
            best = sorted(means, key=lambda s: (-means[s], s))[0]
            worst = sorted(means, key=lambda s: (means[s], s))[0]
            assert r.eta_squared == pytest.approx(eta, rel=1e-9) and eta >= 0.05 and r.p_value < 0.05
            assert (r.best_segment, r.worst_segment) == (best, worst)
            assert r.difference_pct == pytest.approx(100 * (means[best] - means[worst]) / abs(means[worst]))
            assert r.importance == ("high" if eta >= 0.25 else "medium" if eta >= 0.10 else "low")


def _betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta by the classic continued fraction (test-side copy)."""
    import math
    if x <= 0 or x >= 1:
        return 0.0 if x <= 0 else 1.0
    if x >= (a + 1) / (a + b + 2):
        return 1.0 - _betainc(b, a, 1 - x)
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x))
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1)
    d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
    h = d
    for m in range(1, 5000):
        for num in (m * (b - m) * x / ((a - 1 + 2 * m) * (a + 2 * m)),
                    -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 1 + 2 * m))):
            d = 1.0 + num * d
            d = 1.0 / (d if abs(d) > 1e-300 else 1e-300)
            c = 1.0 + num / c
            c = c if abs(c) > 1e-300 else 1e-300
            h *= d * c
        if abs(d * c - 1.0) < 1e-15:
            break
    return front * h / a


@pytest.mark.parametrize("ds", DATASETS)
def test_trend_findings_match_numpy(spark, root, ds):
    pdf = _stores(root, ds)
    got = {(r.column_name, r.kind): r for r in analysis.trend_findings(spark, f"{root}/{ds}").collect()}
    exp = {}
    for m in STORE_MEASURES:
        g = pdf[pdf[m].notna()].copy()
        g = g[~np.isnan(g[m].astype(float))].sort_values(["day", "reported_at"], kind="stable")
        x = (pd.to_datetime(g["day"]) - pd.to_datetime(g["day"]).min()).dt.days.to_numpy(float)
        y = g[m].to_numpy(float)
        n = len(y)
        if n >= 5 and not np.all(x == x[0]):
            slope = np.polyfit(x, y, 1)[0]
            r2 = 0.0 if y.std() == 0 else np.corrcoef(x, y)[0, 1] ** 2
            p = 0.0 if r2 >= 1 else _betainc((n - 2) / 2, 0.5, (n - 2) / ((n - 2) + r2 * (n - 2) / (1 - r2)))
            cv = np.inf if y.mean() == 0 else y.std() / y.mean()
            if r2 < 0.1 or p > 0.1:
                if cv > 0.5:
                    exp[(m, "volatility")] = ("volatile", "medium", 0.7, True, None)
            else:
                imp = "high" if r2 >= 0.5 else "medium" if r2 >= 0.25 else "low"
                exp[(m, "trend")] = ("increasing" if slope > 0 else "decreasing", imp,
                                     min(0.95, 0.5 + r2 / 2), r2 >= 0.25, None)
        var, span = y.var(), (pd.to_datetime(g["day"]).max() - pd.to_datetime(g["day"]).min()).days
        best = None
        if n >= 30 and var > 0:
            c = y - y.mean()
            for lag, name, need in ((7, "weekly", 60), (30, "monthly", 180), (90, "quarterly", 365)):
                if span >= need and lag < n // 2:
                    acf = (c[:-lag] * c[lag:]).sum() / (n * var)
                    if acf > 0.3 and (best is None or acf > best[1]):
                        best = (name, acf)
        if best:
            exp[(m, "seasonality")] = (None, "medium", 0.7, True, best[0])
    assert set(got) == set(exp)
    for k, (direction, imp, conf, act, period) in exp.items():
        r = got[k]
        assert (r.importance, r.actionable, r.period) == (imp, act, period), k
        assert r.confidence == pytest.approx(conf), k
        if direction is not None:
            assert r.direction == direction, k
