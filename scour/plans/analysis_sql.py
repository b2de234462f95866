"""Reference SQL (DuckDB dialect) for the statistics, segment, chart,
transform and ingest queries, written independently of the Spark plans."""

from __future__ import annotations

from scour.plans.cleaning_sql import date_sql, money_sql
from scour.sources.tables import STORE_MEASURES

_M = STORE_MEASURES


def _v(m: str) -> str:
    return f"CASE WHEN isnan(CAST({m} AS DOUBLE)) THEN NULL ELSE CAST({m} AS DOUBLE) END"


def _long(table: str = "store_daily") -> str:
    return "\nUNION ALL\n".join(f"SELECT '{m}' AS column_name, {_v(m)} AS v FROM {table}" for m in _M)


_MOMENTS = f"""
WITH l AS ({_long()}),
b AS (SELECT column_name, count(v) AS n, count(*) - count(v) AS missing, count(*) AS rows, avg(v) AS mean
      FROM l GROUP BY column_name),
m AS (SELECT l.column_name, avg(power(v - mean, 2)) AS m2, avg(power(v - mean, 3)) AS m3,
             avg(power(v - mean, 4)) AS m4
      FROM l JOIN b USING (column_name) WHERE v IS NOT NULL GROUP BY l.column_name),
q AS (SELECT column_name, median(v) AS median, stddev_samp(v) AS std, min(v) AS mn, max(v) AS mx,
             quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.75) AS q75
      FROM l GROUP BY column_name)
"""

DESCRIPTIVE_STATS_SQL = _MOMENTS + """
SELECT b.column_name, n AS count, missing AS missing_count, 100.0 * missing / rows AS missing_pct,
       CASE WHEN n = 0 THEN 0 ELSE mean END AS mean, CASE WHEN n = 0 THEN 0 ELSE median END AS median,
       CASE WHEN n <= 1 THEN 0 ELSE std END AS std, coalesce(mn, 0) AS min, coalesce(mx, 0) AS max,
       coalesce(q25, 0) AS q25, coalesce(q75, 0) AS q75, coalesce(q75 - q25, 0) AS iqr,
       CASE WHEN n <= 2 OR m2 = 0 OR m2 IS NULL THEN 0 ELSE m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN n <= 3 OR m2 = 0 OR m2 IS NULL THEN 0 ELSE m4 / (m2 * m2) - 3 END AS kurtosis,
       CASE WHEN n = 0 THEN 0 WHEN mean = 0 THEN 'inf'::DOUBLE
            ELSE abs((CASE WHEN n <= 1 THEN 0 ELSE std END) / mean) END AS cv
FROM b LEFT JOIN m USING (column_name) JOIN q USING (column_name)
"""

NORMALITY_TEST_SQL = _MOMENTS + """
, t AS (SELECT column_name, CAST(n AS DOUBLE) AS n, CASE WHEN m2 = 0 THEN 0 ELSE m3 / power(m2, 1.5) END AS g1,
               CASE WHEN m2 = 0 THEN 3 ELSE m4 / (m2 * m2) END AS b2
        FROM b JOIN m USING (column_name) WHERE n >= 20),
k AS (SELECT *, g1 * sqrt((n + 1) * (n + 3) / (6 * (n - 2))) AS y,
             3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9)) AS bb,
             3 * (n - 1) / (n + 1) AS e, 24 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5)) AS var,
             6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))) AS s
      FROM t),
k2 AS (SELECT *, sqrt(2 * (bb - 1)) - 1 AS w2, (b2 - e) / sqrt(var) AS x,
              6 + 8 / s * (2 / s + sqrt(1 + 4 / (s * s))) AS a FROM k),
z AS (SELECT column_name, n,
             1 / sqrt(0.5 * ln(w2)) * ln(y / sqrt(2 / (w2 - 1)) + sqrt(power(y / sqrt(2 / (w2 - 1)), 2) + 1)) AS z_skew,
             ((1 - 2 / (9 * a)) - cbrt((1 - 2 / a) / (1 + x * sqrt(2 / (a - 4))))) / sqrt(2 / (9 * a)) AS z_kurt
      FROM k2)
SELECT column_name, CAST(n AS BIGINT) AS n, z_skew, z_kurt, z_skew * z_skew + z_kurt * z_kurt AS k2,
       exp(-(z_skew * z_skew + z_kurt * z_kurt) / 2) AS p_value FROM z
"""

FORMAT_GROUP_STATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT store_format, '{m}' AS measure, count(*) AS rows, avg({_v(m)}) AS mean,
       CASE WHEN count({_v(m)}) = 1 THEN 0 ELSE stddev_samp({_v(m)}) END AS std
FROM store_daily WHERE store_format IS NOT NULL GROUP BY store_format""" for m in _M)

FORMAT_REVENUE_STATS_SQL = f"""
SELECT store_format AS segment, count(*) AS count, avg(v) AS mean, stddev_pop(v) AS std, min(v) AS min,
       max(v) AS max, median(v) AS median
FROM (SELECT store_format, {_v('revenue')} AS v FROM store_daily) WHERE store_format IS NOT NULL AND v IS NOT NULL
GROUP BY store_format
"""

REGION_RANKING_SQL = f"""
WITH g AS (SELECT region AS segment, avg(v) AS mean, count(*) AS count
           FROM (SELECT region, {_v('revenue')} AS v FROM store_daily)
           WHERE region IS NOT NULL AND v IS NOT NULL GROUP BY region)
SELECT 'top' AS side, CAST(r AS INTEGER) AS rank, segment, mean, count FROM (
  SELECT *, row_number() OVER (ORDER BY mean DESC, segment) AS r FROM g) WHERE r <= 3
UNION ALL
SELECT 'bottom', CAST(r AS INTEGER), segment, mean, count FROM (
  SELECT *, row_number() OVER (ORDER BY mean, segment) AS r FROM g) WHERE r <= 3
"""

_ANOM = _MOMENTS + """
, top AS (SELECT column_name, max(c) / sum(c) AS share FROM (
            SELECT column_name, v, count(*) AS c FROM l WHERE v IS NOT NULL GROUP BY column_name, v)
          GROUP BY column_name),
ext AS (SELECT l.column_name, count(*) FILTER (WHERE v < q25 - 3 * (q75 - q25) OR v > q75 + 3 * (q75 - q25)) AS k
        FROM l JOIN q USING (column_name) WHERE v IS NOT NULL GROUP BY l.column_name),
a AS (SELECT b.column_name, n, mean, std, q25, q75, share, k,
             CASE WHEN n <= 2 OR m2 = 0 THEN 0 ELSE abs(m3 / power(m2, 1.5)) END AS sk
      FROM b JOIN m USING (column_name) JOIN q USING (column_name) JOIN top USING (column_name)
      JOIN ext USING (column_name) WHERE n >= 10)
"""

ANOMALY_FINDINGS_SQL = _ANOM + """
SELECT column_name, 'high_skew' AS finding, CASE WHEN sk >= 2.88 THEN 'high' ELSE 'medium' END AS importance,
       0.85 AS confidence, sk AS value FROM a WHERE sk > 2
UNION ALL
SELECT column_name, 'high_variance', 'medium', 0.75, std / abs(mean) FROM a WHERE mean <> 0 AND std / abs(mean) > 2
UNION ALL
SELECT column_name, 'dominant_value', 'low', 0.95, share FROM a WHERE share > 0.9
UNION ALL
SELECT column_name, 'extreme_values', CASE WHEN k < 0.01 * n THEN 'high' ELSE 'medium' END, 0.9, CAST(k AS DOUBLE)
FROM a WHERE q75 > q25 AND k > 0
"""

DAILY_REVENUE_SQL = f"""
SELECT day, count(*) AS rows, avg(v) AS mean_revenue, coalesce(sum(v), 0) AS total_revenue
FROM (SELECT day, {_v('revenue')} AS v FROM store_daily) GROUP BY day ORDER BY day
"""

REGION_FORMAT_REVENUE_SQL = f"""
SELECT region, store_format, coalesce(sum({_v('revenue')}), 0) AS total_revenue FROM store_daily
WHERE region IS NOT NULL AND store_format IS NOT NULL GROUP BY region, store_format
"""

CATEGORY_SHARES_SQL = """
SELECT category, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM order_export WHERE category IS NOT NULL GROUP BY category
"""

CATEGORY_AMOUNTS_SQL = f"""
SELECT category, coalesce(sum(amount), 0) AS total, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY coalesce(sum(amount), 0) DESC, category) AS INTEGER) AS rank
FROM (SELECT category, {money_sql('amount')} AS amount FROM order_export)
WHERE category IS NOT NULL GROUP BY category
"""

FORMAT_BOX_SQL = f"""
WITH r AS (SELECT store_format, {_v('revenue')} AS v FROM store_daily),
g AS (SELECT store_format, count(*) AS count, quantile_cont(v, 0.25) AS q1, median(v) AS median,
             quantile_cont(v, 0.75) AS q3 FROM r WHERE store_format IS NOT NULL AND v IS NOT NULL GROUP BY store_format)
SELECT g.store_format, count, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outlier_count
FROM g JOIN r USING (store_format) WHERE v IS NOT NULL
GROUP BY g.store_format, count, q1, median, q3
"""

REVENUE_TREND_LINE_SQL = """
WITH p AS (SELECT CAST(visitors AS DOUBLE) AS x, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS y
           FROM store_daily),
f AS (SELECT count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS icpt, min(x) AS lo, max(x) AS hi
      FROM p WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT CAST(i AS INTEGER) AS point_no, lo + i * (hi - lo) / 49 AS x, icpt + slope * (lo + i * (hi - lo) / 49) AS y
FROM f, range(50) AS t(i) WHERE n >= 2 AND hi > lo
"""

REVENUE_HISTOGRAM_SQL = f"""
WITH v AS (SELECT {_v('revenue')} AS v FROM store_daily),
s AS (SELECT count(v) AS n, min(v) AS lo, max(v) AS hi, quantile_cont(v, 0.25) AS q1,
             quantile_cont(v, 0.75) AS q3 FROM v),
w AS (SELECT *, CASE WHEN hi = lo THEN 1 ELSE CAST(ceil((hi - lo) / CASE WHEN q3 - q1 <= 0
                    THEN (hi - lo) / (log2(n) + 1)
                    ELSE least((hi - lo) / (log2(n) + 1), 2 * (q3 - q1) / cbrt(n)) END) AS INTEGER) END AS bins
      FROM s WHERE n > 0),
e AS (SELECT i AS bin, lo + i * (hi - lo) / bins AS lower, lo + (i + 1) * (hi - lo) / bins AS upper, bins, hi
      FROM w, range(bins) AS t(i))
SELECT CAST(bin AS INTEGER) AS bin, lower, upper,
       (SELECT count(*) FROM v WHERE v.v >= e.lower AND (v.v < e.upper OR (e.bin = e.bins - 1 AND v.v <= e.hi)))
         AS count
FROM e
"""

_FENCES = f"""
WITH r AS (SELECT *, {_v('revenue')} AS v FROM store_daily),
f AS (SELECT CASE WHEN count(v) >= 10 THEN quantile_cont(v, 0.25) - 1.5 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) END AS lo,
             CASE WHEN count(v) >= 10 THEN quantile_cont(v, 0.75) + 1.5 * (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) END AS hi
      FROM r)
"""

REVENUE_OUTLIER_FLAGS_SQL = _FENCES + """
SELECT store_code, day, reported_at, revenue, coalesce(v < lo OR v > hi, false) AS revenue_is_outlier FROM r, f
"""

REVENUE_WITHOUT_OUTLIERS_SQL = _FENCES + """
SELECT store_code, day, reported_at, region, store_format, revenue, visitors, transactions, returns_amount,
       marketing_spend, staff_hours, temperature_c FROM r, f WHERE NOT coalesce(v < lo OR v > hi, false)
"""

REVENUE_CAPPED_SQL = _FENCES + """
SELECT store_code, day, reported_at, CASE WHEN v < lo THEN lo WHEN v > hi THEN hi ELSE v END AS revenue FROM r, f
"""

REVENUE_GAP_FILLS_SQL = f"""
SELECT store_code, day, reported_at,
  last_value(v IGNORE NULLS) OVER (PARTITION BY store_code ORDER BY day, reported_at
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS revenue_ffill,
  first_value(v IGNORE NULLS) OVER (PARTITION BY store_code ORDER BY day, reported_at
                                    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS revenue_bfill
FROM (SELECT *, {_v('revenue')} AS v FROM store_daily)
"""

LATEST_STORE_DAY_SQL = """
SELECT DISTINCT * EXCLUDE (rn) FROM (
  SELECT *, rank() OVER (PARTITION BY store_code, day ORDER BY reported_at DESC) AS rn FROM store_daily)
WHERE rn = 1
"""

LATEST_ORDER_VERSION_SQL = """
SELECT DISTINCT * EXCLUDE (rn) FROM (
  SELECT *, rank() OVER (PARTITION BY order_ref ORDER BY loaded_at DESC, source_file DESC, row_no DESC) AS rn
  FROM order_export WHERE order_ref IS NOT NULL)
WHERE rn = 1
"""

LATE_LINES_SQL = f"""
SELECT source_file, count(*) AS dated_lines, count(*) FILTER (WHERE late > 30) AS late_lines,
       CAST(max(late) AS INTEGER) AS max_lateness_days
FROM (SELECT source_file, datediff('day', d, CAST(loaded_at AS DATE)) AS late
      FROM (SELECT source_file, loaded_at, {date_sql('order_date')} AS d FROM order_export) WHERE d IS NOT NULL)
GROUP BY source_file
"""

DAY_TOTALS_SQL = f"""
SELECT d AS order_day, count(*) AS lines, count(a) AS amount_lines, coalesce(sum(a), 0) AS total_amount
FROM (SELECT {date_sql('order_date')} AS d, {money_sql('amount')} AS a FROM order_export)
WHERE d IS NOT NULL GROUP BY d
"""

STORE_SEASONALITY_SQL = f"""
WITH r AS (SELECT store_code, day, {_v('revenue')} AS v FROM store_daily),
p AS (SELECT store_code, day, v, row_number() OVER (PARTITION BY store_code ORDER BY day, reported_at) AS i
      FROM (SELECT store_code, day, reported_at, {_v('revenue')} AS v FROM store_daily) WHERE v IS NOT NULL),
s AS (SELECT store_code, count(*) AS n, avg(v) AS m, var_pop(v) AS var,
             datediff('day', min(day), max(day)) AS span FROM p GROUP BY store_code),
lags AS (SELECT * FROM (VALUES (7, 'weekly', 60), (30, 'monthly', 180), (90, 'quarterly', 365)) AS t(lag, name, need)),
acf AS (SELECT a.store_code, lags.lag, lags.name, sum((a.v - s.m) * (b.v - s.m)) / (s.n * s.var) AS acf
        FROM p a JOIN s USING (store_code) CROSS JOIN lags
        JOIN p b ON b.store_code = a.store_code AND b.i = a.i + lags.lag
        WHERE s.n >= 30 AND s.var > 0 AND s.span >= lags.need AND lags.lag < floor(s.n / 2)
        GROUP BY a.store_code, lags.lag, lags.name, s.n, s.var),
best AS (SELECT store_code, name, acf FROM (
           SELECT *, row_number() OVER (PARTITION BY store_code ORDER BY acf DESC, lag) AS rk
           FROM acf WHERE acf > 0.3) WHERE rk = 1)
SELECT s.store_code, s.n, best.name IS NOT NULL AS detected, best.name AS period, best.acf
FROM s LEFT JOIN best USING (store_code)
"""

REVENUE_FAR_FROM_MEAN_SQL = f"""
SELECT store_code, day, reported_at, revenue,
       coalesce(n >= 10 AND s > 0 AND (v < m - 3 * s OR v > m + 3 * s), false) AS revenue_is_outlier
FROM (SELECT *, {_v("revenue")} AS v FROM store_daily),
     (SELECT avg(v) AS m, stddev_samp(v) AS s, count(v) AS n FROM (SELECT {_v("revenue")} AS v FROM store_daily))
"""

REVENUE_VISITORS_GRID_SQL = f"""
WITH p AS (SELECT * FROM (SELECT {_v("visitors")} AS x, {_v("revenue")} AS y FROM store_daily) WHERE x IS NOT NULL AND y IS NOT NULL),
e AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM p)
SELECT CASE WHEN x1 = x0 THEN 0 WHEN x = x1 THEN 49 ELSE floor(50 * (x - x0) / (x1 - x0)) END::INT AS x_bin,
       CASE WHEN y1 = y0 THEN 0 WHEN y = y1 THEN 49 ELSE floor(50 * (y - y0) / (y1 - y0)) END::INT AS y_bin,
       count(*) AS points, avg(x) AS x_mean, avg(y) AS y_mean
FROM p, e GROUP BY 1, 2
"""

REFERENCE_SQL = {
    "describe_numeric": DESCRIPTIVE_STATS_SQL,
    "normality": NORMALITY_TEST_SQL,
    "group_stats": FORMAT_GROUP_STATS_SQL,
    "segment_stats": FORMAT_REVENUE_STATS_SQL,
    "top_bottom_segments": REGION_RANKING_SQL,
    "stat_anomalies": ANOMALY_FINDINGS_SQL,
    "outlier_flag": REVENUE_OUTLIER_FLAGS_SQL,
    "outlier_remove": REVENUE_WITHOUT_OUTLIERS_SQL,
    "outlier_cap": REVENUE_CAPPED_SQL,
    "fill_forward_backward": REVENUE_GAP_FILLS_SQL,
    "store_daily_upsert": LATEST_STORE_DAY_SQL,
    "orders_upsert": LATEST_ORDER_VERSION_SQL,
    "late_arrivals": LATE_LINES_SQL,
    "stream_daily_revenue": DAY_TOTALS_SQL,
    "store_seasonality": STORE_SEASONALITY_SQL,
    "store_zscore_flag": REVENUE_FAR_FROM_MEAN_SQL,
}
