"""Reference SQL (DuckDB dialect) for the saved-result, report, summary,
run-log and upload queries, written independently of the Spark plans."""

from __future__ import annotations

FINDINGS_WITH_DEFAULTS_SQL = """
SELECT run_id, finding_no, coalesce(category, 'unknown') AS category,
       coalesce(title, 'Untitled Finding') AS title, coalesce(description, '') AS description,
       coalesce(affected_columns, []::VARCHAR[]) AS affected_columns, coalesce(importance, 'low') AS importance,
       coalesce(confidence, 0.5) AS confidence, coalesce(actionable, false) AS actionable, recommendation,
       coalesce(supporting_data, '{}') AS supporting_data
FROM (SELECT DISTINCT * FROM saved_findings)
"""

STATS_AS_NUMBERS_SQL = """
SELECT run_id, stat_no, column_name, count, mc AS missing_count,
       coalesce(missing_pct, CASE WHEN count + mc > 0 THEN 100.0 * mc / (count + mc) ELSE 0 END) AS missing_pct,
       coalesce(mean, 0) AS mean, coalesce(median, 0) AS median, coalesce(std, 0) AS std, coalesce(min, 0) AS min,
       coalesce(max, 0) AS max, coalesce(q25, 0) AS q25, coalesce(q75, 0) AS q75,
       coalesce(iqr, coalesce(q75, 0) - coalesce(q25, 0)) AS iqr, coalesce(skewness, 0) AS skewness,
       coalesce(kurtosis, 0) AS kurtosis,
       CASE WHEN regexp_full_match(lower(trim(cv)), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN CAST(trim(cv) AS DOUBLE)
            WHEN lower(trim(cv)) IN ('inf', '+inf', 'infinity', '+infinity') THEN 'inf'::DOUBLE
            WHEN lower(trim(cv)) IN ('-inf', '-infinity') THEN '-inf'::DOUBLE END AS cv
FROM (SELECT *, CASE WHEN regexp_full_match(trim(missing_count), '[+-]?[0-9]+')
                     THEN CAST(trim(missing_count) AS BIGINT) ELSE 0 END AS mc
      FROM (SELECT DISTINCT * FROM saved_stats))
"""

_F = f"({FINDINGS_WITH_DEFAULTS_SQL})"
_S = f"({STATS_AS_NUMBERS_SQL})"
_IMP = "CASE importance WHEN 'high' THEN 0 WHEN 'medium' THEN 1 WHEN 'low' THEN 2 ELSE 3 END"

TOP_THREE_FINDINGS_SQL = f"""
SELECT run_id, CAST(rk AS INTEGER) AS rank, finding_no, title,
       CASE WHEN length(description) > 150 THEN substr(description, 1, 147) || '...' ELSE description END AS impact,
       CASE WHEN recommendation IS NOT NULL THEN recommendation
            WHEN actionable THEN 'Investigate ' || array_to_string(affected_columns[1:2], ', ')
                                 || ' for optimization opportunities.'
            ELSE 'Monitor this metric for future changes.' END AS action,
       importance
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY {_IMP}, confidence DESC, finding_no) AS rk FROM {_F})
WHERE rk <= 3
"""

FINDING_COUNTS_SQL = f"""
SELECT run_id, count(*) AS total, count(*) FILTER (WHERE importance = 'high') AS high,
       count(*) FILTER (WHERE importance = 'medium') AS medium, count(*) FILTER (WHERE importance = 'low') AS low,
       count(*) FILTER (WHERE category = 'statistic') AS statistic,
       count(*) FILTER (WHERE category = 'correlation') AS correlation,
       count(*) FILTER (WHERE category = 'trend') AS trend, count(*) FILTER (WHERE category = 'segment') AS segment,
       count(*) FILTER (WHERE category = 'anomaly') AS anomaly
FROM {_F} GROUP BY run_id
"""

STYLED_RECOMMENDATIONS_SQL = f"""
WITH st AS (SELECT run_id, min(writing_style) AS style FROM run_log GROUP BY run_id),
c AS (SELECT f.*, CASE coalesce(st.style, 'business') WHEN 'technical' THEN 10 WHEN 'executive' THEN 3 ELSE 6 END AS lim,
             row_number() OVER (PARTITION BY f.run_id ORDER BY {_IMP}, confidence DESC, finding_no) AS rk
      FROM {_F} f LEFT JOIN st USING (run_id) WHERE actionable AND recommendation IS NOT NULL)
SELECT run_id, CAST(rk AS INTEGER) AS rank, finding_no, recommendation,
       CASE WHEN importance = 'high' THEN 'immediate' ELSE 'further' END AS tier
FROM c WHERE rk <= lim
"""

QUALITY_NOTES_SQL = f"""
SELECT run_id, CAST(rk AS INTEGER) AS rank, column_name, missing_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY stat_no) AS rk FROM {_S} WHERE missing_pct > 5)
WHERE rk <= 5
"""

SECTION_COUNTS_SQL = f"""
WITH runs AS (SELECT run_id FROM saved_findings UNION SELECT run_id FROM saved_correlations
              UNION SELECT run_id FROM saved_trends UNION SELECT run_id FROM saved_segments),
c AS (SELECT run_id, count(*) FILTER (WHERE strength IN ('strong', 'very_strong')) AS n
      FROM (SELECT DISTINCT * FROM saved_correlations) GROUP BY run_id),
t AS (SELECT run_id, count(*) FILTER (WHERE trend_direction = 'increasing') AS up,
             count(*) FILTER (WHERE trend_direction = 'decreasing') AS down
      FROM (SELECT DISTINCT * FROM saved_trends) GROUP BY run_id),
s AS (SELECT run_id, count(DISTINCT comparison_no) FILTER (WHERE variance_ratio >= 0.05) AS notable,
             count(DISTINCT comparison_no) FILTER (WHERE variance_ratio >= 0.1) AS guidance
      FROM (SELECT DISTINCT * FROM saved_segments) GROUP BY run_id),
f AS (SELECT run_id, count(*) FILTER (WHERE category = 'anomaly') AS anomaly,
             count(*) FILTER (WHERE category = 'statistic') AS statistic FROM {_F} GROUP BY run_id)
SELECT run_id, coalesce(c.n, 0) AS strong_correlations, coalesce(t.up, 0) AS rising_trends,
       coalesce(t.down, 0) AS falling_trends, coalesce(s.notable, 0) AS notable_segments,
       coalesce(s.guidance, 0) AS guidance_segments, coalesce(f.anomaly, 0) AS anomaly_findings,
       coalesce(f.statistic, 0) AS statistic_findings
FROM runs LEFT JOIN c USING (run_id) LEFT JOIN t USING (run_id) LEFT JOIN s USING (run_id)
LEFT JOIN f USING (run_id)
"""

KEY_METRICS_SQL = f"""
WITH seq AS (
  SELECT run_id, 0 AS tier, stat_no AS no, 'average' AS kind, column_name, mean AS value,
         NULL::DOUBLE AS change, NULL::VARCHAR AS direction,
         CASE WHEN missing_pct > 10 THEN 'warning' WHEN missing_pct > 0 THEN 'neutral' ELSE 'good' END AS status
  FROM {_S}
  UNION ALL
  SELECT run_id, 1, trend_no, 'trend', column_name, NULL, growth_rate_pct, trend_direction,
         CASE WHEN abs(growth_rate_pct) > 20 THEN CASE WHEN growth_rate_pct < 0 THEN 'critical' ELSE 'good' END
              WHEN growth_rate_pct > 0 THEN 'good' ELSE 'warning' END
  FROM (SELECT DISTINCT * FROM saved_trends) WHERE growth_rate_pct IS NOT NULL)
SELECT run_id, CAST(rk AS INTEGER) AS rank, kind, column_name, value, change, direction, status FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY tier, no) AS rk FROM seq)
WHERE rk <= 5
"""

SUMMARY_ACTIONS_SQL = f"""
WITH f AS (SELECT *, actionable AND recommendation IS NOT NULL AS act FROM {_F}),
seq AS (
  SELECT run_id, finding_no, 0 AS tier, {_IMP} AS o, recommendation AS action FROM f WHERE act
  UNION ALL
  SELECT run_id, finding_no, 1, 0,
         CASE WHEN category = 'correlation' AND len(affected_columns) >= 2
                THEN 'Analyze the relationship between ' || affected_columns[1] || ' and ' || affected_columns[2]
                     || ' for business opportunities.'
              WHEN category = 'trend' THEN 'Monitor ' || coalesce(affected_columns[1], 'the metric')
                     || ' trends and adjust strategy accordingly.'
              WHEN category = 'segment' THEN 'Review segment performance and consider targeted strategies.'
              WHEN category = 'anomaly' THEN 'Investigate anomalies to identify root causes.' END
  FROM f WHERE NOT act)
SELECT run_id, CAST(rk AS INTEGER) AS rank, finding_no, action FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY tier, o, finding_no) AS rk
  FROM seq WHERE action IS NOT NULL)
WHERE rk <= 3
"""

SUMMARY_RISKS_SQL = f"""
WITH runs AS (SELECT DISTINCT run_id, rows_analyzed FROM saved_results),
s AS (SELECT run_id, stat_no, column_name,
             CASE WHEN missing_pct > 5 THEN missing_pct
                  WHEN missing_count > 0 AND count > 0 AND 100.0 * missing_count / count > 5
                    THEN 100.0 * missing_count / count END AS value FROM {_S}),
seq AS (
  SELECT run_id, 0 AS tier, stat_no AS no, 'missing_values' AS kind, column_name, value FROM s
  WHERE value IS NOT NULL AND run_id IN (SELECT run_id FROM runs)
  UNION ALL
  SELECT run_id, 1, 0, 'low_confidence', NULL, CAST(count(*) FILTER (WHERE confidence < 0.6) AS DOUBLE)
  FROM {_F} WHERE run_id IN (SELECT run_id FROM runs) GROUP BY run_id
  HAVING count(*) FILTER (WHERE confidence < 0.6) > 0
  UNION ALL
  SELECT run_id, 2, 0, 'small_sample', NULL, CAST(coalesce(rows_analyzed, 0) AS DOUBLE) FROM runs
  WHERE coalesce(rows_analyzed, 0) < 100),
full_seq AS (
  SELECT * FROM seq
  UNION ALL
  SELECT run_id, 3, 0, 'general', NULL, NULL FROM runs WHERE run_id NOT IN (SELECT run_id FROM seq))
SELECT run_id, CAST(rk AS INTEGER) AS rank, kind, column_name, value FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY tier, no) AS rk FROM full_seq)
WHERE rk <= 3
"""

HEADLINES_SQL = f"""
WITH f AS {_F},
hi AS (SELECT run_id, description AS d, recommendation AS r, true AS has FROM (
         SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY finding_no) AS rk
         FROM f WHERE importance = 'high') WHERE rk = 1),
first AS (SELECT run_id, title AS t, description AS d FROM (
            SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY finding_no) AS rk FROM f) WHERE rk = 1),
tr AS (SELECT run_id, column_name AS c, trend_direction AS dir, growth_rate_pct AS g FROM (
         SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY trend_no) AS rk
         FROM (SELECT DISTINCT * FROM saved_trends)) WHERE rk = 1),
runs AS (SELECT DISTINCT run_id FROM saved_results)
SELECT run_id,
  CASE WHEN hi.has THEN concat_ws(' ', hi.d,
         CASE WHEN tr.g IS NOT NULL AND tr.g <> 0 THEN
           list_aggregate(list_transform(string_split(replace(tr.c, '_', ' '), ' '),
                                         lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), 'string_agg', ' ')
           || ' shows a ' || tr.dir || ' trend (' || printf('%+.1f', tr.g) || '%).' END,
         hi.r)
       WHEN first.run_id IS NOT NULL THEN first.t || '. ' || first.d
       ELSE 'Analysis complete. No critical findings identified.' END AS headline
FROM runs LEFT JOIN hi USING (run_id) LEFT JOIN first USING (run_id) LEFT JOIN tr USING (run_id)
"""

_STAGE = """CASE lower(trim(stage)) WHEN 'clean' THEN 'cleaning' WHEN 'cleaned' THEN 'cleaning'
  WHEN 'analyze' THEN 'analysis' WHEN 'analyzed' THEN 'analysis' WHEN 'viz' THEN 'visualization'
  WHEN 'visualized' THEN 'visualization' WHEN 'reported' THEN 'report' WHEN 'summarized' THEN 'summary'
  ELSE lower(trim(stage)) END"""
_ORDER = "list_position(['cleaning', 'analysis', 'visualization', 'report', 'summary'], st)"
_LOG = f"(SELECT * EXCLUDE (stage), {_STAGE} AS st FROM (SELECT DISTINCT ON (event_id) * FROM run_log))"

RESUME_POINTS_SQL = f"""
WITH l AS {_LOG},
d AS (SELECT run_id, min(source_file) AS source_file,
             list_sort(list_distinct(list({_ORDER}) FILTER (WHERE status = 'completed' AND {_ORDER} IS NOT NULL))) AS done
      FROM l GROUP BY run_id)
SELECT run_id, source_file,
       list_transform(coalesce(done, []), lambda i: ['cleaning', 'analysis', 'visualization', 'report', 'summary'][i])
         AS completed_stages,
       CASE WHEN len(coalesce(done, [])) > 0 THEN ['cleaning', 'analysis', 'visualization', 'report', 'summary'][done[-1]] END
         AS last_completed,
       CASE WHEN len(coalesce(done, [])) > 0 AND done[-1] < 5
            THEN ['cleaning', 'analysis', 'visualization', 'report', 'summary'][done[-1] + 1] END AS resume_from,
       len(coalesce(done, [])) > 0 AND done[-1] < 5 AS can_resume
FROM d
"""

RUN_RECORDS_SQL = f"""
WITH l AS {_LOG},
latest AS (SELECT run_id, st, arg_max(status, (attempt, started_at, event_id)) AS s FROM l GROUP BY run_id, st),
flags AS (SELECT run_id, bool_or(s = 'failed') AS failed, bool_or(s = 'running') AS running FROM latest GROUP BY run_id),
g AS (SELECT run_id, min(source_file) AS source_file, max(attempt) AS attempts, min(started_at) AS started_at,
             max(finished_at) AS finished_at, count(DISTINCT st) FILTER (WHERE status = 'completed') AS stage_count,
             count(DISTINCT output_path) AS output_count FROM l GROUP BY run_id)
SELECT run_id, source_file, CAST(attempts AS INTEGER) AS attempts, started_at, finished_at,
       CASE WHEN finished_at IS NOT NULL THEN epoch_us(finished_at) / 1e6 - epoch_us(started_at) / 1e6 END
         AS duration_seconds,
       stage_count, output_count,
       CASE WHEN failed THEN 'failed' WHEN running THEN 'stopped' WHEN stage_count > 0 THEN 'complete'
            ELSE 'empty' END AS status
FROM g JOIN flags USING (run_id)
"""

LATEST_RUNS_SQL = """
WITH r AS (SELECT source_file, run_id, min(started_at) AS start FROM run_log GROUP BY source_file, run_id)
SELECT source_file, arg_max(run_id, (start, run_id)) AS run_id, max(start) AS started_at, count(*) AS runs
FROM r GROUP BY source_file
"""

FILE_ENCODINGS_SQL = """
SELECT file_name, CASE WHEN invalid = 0 THEN 'utf-8' ELSE 'latin-1' END AS encoding, invalid AS invalid_lines,
       coalesce(bom, false) AS has_bom
FROM (SELECT file_name, count(*) FILTER (WHERE try(decode(raw)) IS NULL) AS invalid,
             bool_or(line_no = 1 AND octet_length(raw) >= 3 AND raw[1:3] = '\\xEF\\xBB\\xBF'::BLOB) AS bom
      FROM upload_lines GROUP BY file_name)
"""

FILE_AUDIT_SQL = """
WITH f AS (SELECT file_name, count(*) AS line_count, sum(octet_length(raw)) AS byte_count,
                  count(*) FILTER (WHERE line_no > 1 AND octet_length(raw) > 0) AS data_lines,
                  max(uploaded_at) AS uploaded_at,
                  string_agg(line_no || ':' || hex(raw), '|' ORDER BY line_no) AS content
           FROM upload_lines GROUP BY file_name),
e AS (SELECT *, lower(CASE WHEN regexp_matches(file_name, '\\.[^./]*$')
                           THEN regexp_extract(file_name, '\\.([^./]*)$', 1) ELSE '' END) AS extension FROM f)
SELECT file_name, extension, line_count, byte_count, data_lines,
       CASE WHEN extension NOT IN ('csv', 'xlsx', 'xls') THEN 'unsupported_format'
            WHEN byte_count = 0 THEN 'empty' ELSE 'ok' END AS status,
       count(*) OVER (PARTITION BY line_count, content) - 1 AS same_content_files, uploaded_at
FROM e
"""

MEAN_CHANGES_SQL = """
WITH m AS (SELECT run_id, column_name, source_file, created_at, CASE WHEN NOT isnan(mean) THEN mean END AS mean
           FROM (SELECT DISTINCT * FROM saved_stats) JOIN (SELECT DISTINCT * FROM saved_results) USING (run_id)),
p AS (SELECT *, last_value(CASE WHEN mean IS NOT NULL THEN {'id': run_id, 'mean': mean} END IGNORE NULLS) OVER (
                    PARTITION BY source_file, column_name ORDER BY created_at, run_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous FROM m),
c AS (SELECT *, 100 * (mean - previous.mean) / nullif(abs(previous.mean), 0) AS change_pct FROM p)
SELECT run_id, column_name, source_file, mean, previous.id AS previous_run_id, previous.mean AS previous_mean, change_pct,
       CASE WHEN change_pct > 10 THEN 'good' WHEN change_pct < -10 THEN 'critical' WHEN change_pct < 0 THEN 'warning'
            ELSE 'neutral' END AS status
FROM c
"""

FINDINGS_OVER_RUNS_SQL = f"""
WITH r AS (SELECT DISTINCT run_id, source_file, created_at FROM saved_results),
f AS (SELECT source_file, category, array_to_string(list_sort(list_distinct(affected_columns)), ', ') AS subject, run_id, created_at,
             importance = 'high' AS high FROM {_F} JOIN r USING (run_id)),
l AS (SELECT source_file, arg_max(run_id, (created_at, run_id)) AS latest FROM r GROUP BY source_file),
g AS (SELECT source_file, category, subject, count(DISTINCT run_id) AS run_count, count(DISTINCT run_id) FILTER (WHERE high) AS high_runs,
             arg_min(run_id, (created_at, run_id)) AS first_run_id, arg_max(run_id, (created_at, run_id)) AS last_run_id
      FROM f GROUP BY source_file, category, subject)
SELECT * EXCLUDE (latest), CASE WHEN last_run_id <> latest THEN 'gone' WHEN run_count = 1 THEN 'new' ELSE 'recurring' END AS status
FROM g JOIN l USING (source_file)
"""

REFERENCE_SQL = {
    "finding_history": FINDINGS_OVER_RUNS_SQL,
    "results_load": FINDINGS_WITH_DEFAULTS_SQL,
    "stats_load": STATS_AS_NUMBERS_SQL,
    "top_findings": TOP_THREE_FINDINGS_SQL,
    "findings_summary": FINDING_COUNTS_SQL,
    "report_recommendations": STYLED_RECOMMENDATIONS_SQL,
    "report_quality_notes": QUALITY_NOTES_SQL,
    "report_sections": SECTION_COUNTS_SQL,
    "key_metrics": KEY_METRICS_SQL,
    "summary_actions": SUMMARY_ACTIONS_SQL,
    "summary_risks": SUMMARY_RISKS_SQL,
    "headline": HEADLINES_SQL,
    "resume_point": RESUME_POINTS_SQL,
    "run_manifest": RUN_RECORDS_SQL,
    "latest_run_per_source": LATEST_RUNS_SQL,
    "encoding_pick": FILE_ENCODINGS_SQL,
    "file_audit": FILE_AUDIT_SQL,
    "run_comparison": MEAN_CHANGES_SQL,
}
