"""Reference SQL (DuckDB dialect) for the cleaning-stage queries, written
independently of the Spark plans and used by the tests to check them. Each
statement reads the tables as views named after them."""

from __future__ import annotations

from scour.sources.tables import ORDER_EXPORT

_STRINGS = [f.name for f in ORDER_EXPORT.fields if f.dataType.typeName() == "string"]
_FLOATS = [f.name for f in ORDER_EXPORT.fields if f.dataType.typeName() == "double"]
_ALL = ORDER_EXPORT.fieldNames()
_CONTENT = [c for c in _ALL if c not in ("source_file", "row_no", "loaded_at")]

# Unicode white space: tab to carriage return, next line, and the separators.
_WS = r"[\t-\r\x{85}\p{Z}]"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _FLOATS else f"{c} IS NULL"


def _per_column(select_for) -> str:
    return "\nUNION ALL\n".join(select_for(c) for c in _ALL)


def _per_string(select_for) -> str:
    return "\nUNION ALL\n".join(select_for(c) for c in _STRINGS)


MISSING_VALUES_SQL = f"""
SELECT column_name, missing_count, 100.0 * missing_count / n AS missing_pct,
       CASE WHEN 100.0 * missing_count / n > 50 THEN 'critical'
            WHEN 100.0 * missing_count / n > 10 THEN 'warning' ELSE 'info' END AS severity
FROM ({_per_column(lambda c: f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c)}) AS missing_count, count(*) AS n FROM order_export")})
WHERE missing_count > 0
"""

EDGE_WHITESPACE_SQL = f"""
SELECT column_name, affected_count FROM ({_per_string(lambda c: f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE regexp_matches({c}, '^{_WS}|{_WS}$')) AS affected_count FROM order_export")})
WHERE affected_count > 0
"""

_MOJIBAKE = ["Ã©", "Ã¨", "Ã ", "Ã¢", "â€™", "â€œ", "â€", "Ã§", "Ã¼", "Ã¶", "Ã¤"]


def _has_mojibake(c: str) -> str:
    return "(" + " OR ".join(f"contains({c}, '{m}')" for m in _MOJIBAKE) + ")"


MOJIBAKE_SQL = f"""
SELECT column_name, affected_count FROM ({_per_string(lambda c: f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_has_mojibake(c)}) AS affected_count FROM order_export")})
WHERE affected_count > 0
"""

_CURRENCY = [r"^[$€£¥]\s*[\d,]+\.?\d*$", r"^\([$€£¥]?\s*[\d,]+\.?\d*\)$", r"^[\d,]+\.?\d*\s*[$€£¥]$"]


def _is_currency(c: str) -> str:
    t = _trim(c)
    return "(" + " OR ".join(f"regexp_matches({t}, '{p}')" for p in _CURRENCY) + ")"


CURRENCY_TEXT_SQL = f"""
SELECT column_name, non_null_count, matching_count,
       non_null_count > 0 AND matching_count >= 0.5 * non_null_count AS flagged
FROM ({_per_string(lambda c: f"SELECT '{c}' AS column_name, count({c}) AS non_null_count, count(*) FILTER (WHERE {_is_currency(c)}) AS matching_count FROM order_export")})
"""

_DATE_START = [r"^\d{4}-\d{2}-\d{2}", r"^\d{1,2}/\d{1,2}/\d{4}", r"^\d{1,2}-\d{1,2}-\d{4}"]


def _starts_dated(c: str) -> str:
    t = _trim(c)
    return "(" + " OR ".join(f"regexp_matches({t}, '{p}')" for p in _DATE_START) + ")"


_AMBIG = r"^(\d{1,2})[/-](\d{1,2})[/-](\d{4})"

AMBIGUOUS_DATES_SQL = f"""
WITH gate AS (
  SELECT column_name FROM ({_per_string(lambda c: f"SELECT '{c}' AS column_name, count({c}) AS n, count(*) FILTER (WHERE {_starts_dated(c)}) AS dated FROM order_export")})
  WHERE n > 0 AND dated >= 0.5 * n),
cells AS ({_per_string(lambda c: f"SELECT source_file, row_no, '{c}' AS column_name, {c} AS value FROM order_export")})
SELECT source_file, row_no, cells.column_name, value FROM cells JOIN gate USING (column_name)
WHERE regexp_matches({_trim('value')}, '{_AMBIG}')
  AND CAST(regexp_extract({_trim('value')}, '{_AMBIG}', 1) AS INTEGER) <= 12
  AND CAST(regexp_extract({_trim('value')}, '{_AMBIG}', 2) AS INTEGER) <= 12
"""

_PART = ", ".join(_CONTENT)

REPEATED_LINES_SQL = f"""
SELECT source_file, row_no, loaded_at, first_source_file, first_row_no FROM (
  SELECT source_file, row_no, loaded_at,
         row_number() OVER w AS rn,
         first_value(source_file) OVER w AS first_source_file,
         first_value(row_no) OVER w AS first_row_no
  FROM order_export
  WINDOW w AS (PARTITION BY {_PART} ORDER BY loaded_at, source_file, row_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE rn > 1
"""

FIRST_COPIES_SQL = f"""
SELECT {", ".join(_ALL)} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_PART} ORDER BY loaded_at, source_file, row_no) AS rn
  FROM order_export)
WHERE rn = 1
"""

REPEAT_FLAGS_SQL = f"""
SELECT source_file, row_no,
       row_number() OVER (PARTITION BY {_PART} ORDER BY loaded_at, source_file, row_no) > 1 AS is_duplicate
FROM order_export
"""

KNOWN_CUSTOMER_SQL = "SELECT * FROM order_export WHERE customer_ref IS NOT NULL"

STATUS_FREQUENCY_SQL = """
SELECT status, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, status) AS INTEGER) AS rank
FROM order_export WHERE status IS NOT NULL GROUP BY status
"""

MOST_FREQUENT_VALUE_SQL = f"""
WITH v AS ({_per_string(lambda c: f"SELECT '{c}' AS column_name, {c} AS value FROM order_export WHERE {c} IS NOT NULL")}),
c AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY column_name, value),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rn,
             sum(n) OVER (PARTITION BY column_name) AS total FROM c)
SELECT column_name, value AS top_value, n AS top_count, n / total AS share, n / total > 0.9 AS dominant
FROM r WHERE rn = 1
"""

_MISSING_CELLS = " + ".join(f"count(*) FILTER (WHERE {_missing(c)})" for c in _ALL)
_NAMES = ", ".join(f"'{c}'" for c in _ALL)

TABLE_PROFILE_SQL = f"""
SELECT (SELECT count(*) FROM order_export) AS rows, {len(_ALL)} AS columns,
       (SELECT count(*) FROM order_export) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_export)) AS duplicate_rows,
       (SELECT count(*) FROM order_export) - (SELECT count(*) FROM (SELECT DISTINCT {_PART} FROM order_export)) AS duplicate_content_rows,
       (SELECT {_MISSING_CELLS} FROM order_export) AS missing_cells,
       [{_NAMES}] AS column_names
"""

_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2}$", "YYYY-MM-DD"), (r"^\d{4}/\d{2}/\d{2}$", "YYYY/MM/DD"),
    (r"^\d{2}-\d{2}-\d{4}$", "DD-MM-YYYY or MM-DD-YYYY"), (r"^\d{2}/\d{2}/\d{4}$", "DD/MM/YYYY or MM/DD/YYYY"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "D/M/YYYY or M/D/YYYY"), (r"^\d{1,2}-\d{1,2}-\d{4}$", "D-M-YYYY or M-D-YYYY"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", "ISO datetime"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "YYYY-MM-DD HH:MM:SS"),
]


def _format_of(c: str) -> str:
    t = _trim(c)
    return "CASE " + " ".join(f"WHEN regexp_matches({t}, '{p}') THEN '{label}'" for p, label in _FORMATS) + " END"


DATE_FORMAT_COUNTS_SQL = f"""
SELECT column_name, format, count(*) AS value_count FROM (
  {_per_string(lambda c: f"SELECT '{c}' AS column_name, {_format_of(c)} AS format FROM order_export WHERE {c} IS NOT NULL")})
WHERE format IS NOT NULL GROUP BY column_name, format
"""

TRIMMED_EXPORT_SQL = "SELECT " + ", ".join(
    (f"{_trim(c)} AS {c}" if c in _STRINGS else c) for c in _ALL) + " FROM order_export"

_REPAIRS = [("Ã©", "é"), ("Ã¨", "è"), ("Ã ", "à"), ("Ã¢", "â"), ("Ã§", "ç"), ("Ã¼", "ü"), ("Ã¶", "ö"),
            ("Ã¤", "ä"), ("Ã±", "ñ"), ("â€™", "'"), ("â€œ", '"'), ("â€", "—"), ('â€"', "–"), ("Â ", " "),
            ("Â", "")]


def _repair(c: str) -> str:
    out = c
    for bad, good in _REPAIRS:
        out = f"replace({out}, '{bad.replace(chr(39), chr(39) * 2)}', '{good.replace(chr(39), chr(39) * 2)}')"
    return out


REPAIRED_TEXT_SQL = f"""
SELECT source_file, row_no, {_repair('first_name')} AS first_name, {_repair('last_name')} AS last_name,
       {_repair('notes')} AS notes FROM order_export
"""


def money_sql(c: str) -> str:
    """Money text to a signed double, by positions of the separators."""
    s0 = _trim(c)
    br = f"(starts_with({s0}, '(') AND ends_with({s0}, ')') AND length({s0}) >= 2)"
    s1 = f"(CASE WHEN {br} THEN substr({s0}, 2, length({s0}) - 2) ELSE {s0} END)"
    s2 = f"regexp_replace({s1}, '[$€£¥]', '', 'g')"
    return f"""(SELECT CASE WHEN neg THEN -val ELSE val END FROM (
      SELECT (br OR starts_with(s4, '-')) AS neg,
             CASE WHEN regexp_full_match(CASE WHEN starts_with(s4, '-') THEN substr(s4, 2) ELSE s4 END,
                                         '[0-9]+\\.?[0-9]*|\\.[0-9]+')
                  THEN CAST(CASE WHEN starts_with(s4, '-') THEN substr(s4, 2) ELSE s4 END AS DOUBLE) END AS val
      FROM (SELECT br, regexp_replace(s3, '[^0-9.\\-]', '', 'g') AS s4 FROM (
        SELECT br, CASE
          WHEN lc > 0 AND ld > 0 AND lc > ld THEN replace(replace(s2, '.', ''), ',', '.')
          WHEN lc > 0 AND ld > 0 THEN replace(s2, ',', '')
          WHEN lc > 0 AND length(s2) - length(replace(s2, ',', '')) = 1 AND length(s2) - lc = 2
               THEN replace(s2, ',', '.')
          WHEN lc > 0 THEN replace(s2, ',', '')
          ELSE s2 END AS s3
        FROM (SELECT br, s2,
                     CASE WHEN strpos(reverse(s2), ',') > 0 THEN length(s2) - strpos(reverse(s2), ',') + 1 ELSE 0 END AS lc,
                     CASE WHEN strpos(reverse(s2), '.') > 0 THEN length(s2) - strpos(reverse(s2), '.') + 1 ELSE 0 END AS ld
              FROM (SELECT {br} AS br, {s2} AS s2))))))"""


PARSED_MONEY_SQL = f"""
SELECT source_file, row_no, amount AS amount_raw, {money_sql('amount')} AS amount FROM order_export
"""

LENIENT_NUMBER_SQL = f"""
SELECT source_file, row_no, amount AS amount_raw,
  CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CASE WHEN br THEN -CAST(s AS DOUBLE) ELSE CAST(s AS DOUBLE) END END AS amount
FROM (SELECT source_file, row_no, amount,
             starts_with({_trim('amount')}, '(') AND ends_with({_trim('amount')}, ')') AND length({_trim('amount')}) >= 2 AS br,
             regexp_replace({_trim('amount')}, '[$€£¥,%()]|{_WS}', '', 'g') AS s
      FROM order_export)
"""


def date_sql(c: str) -> str:
    """Free-form date text as a DATE (month first), null when not a date."""
    t = _trim(c)

    def ymd(y, m, d):
        return (f"try_strptime(concat(lpad({y}, 4, '0'), '-', lpad({m}, 2, '0'), '-', lpad({d}, 2, '0')), "
                f"'%Y-%m-%d')::DATE")

    iso = r"^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2}):(\d{2}))?$"
    sl = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
    da = r"^(\d{1,2})-(\d{1,2})-(\d{4})$"
    ymd_sl = r"^(\d{4})/(\d{2})/(\d{2})$"
    mon = r"^([A-Za-z]{3}) (\d{1,2}), (\d{4})$"

    def g(p, i):
        return f"regexp_extract({t}, '{p}', {i})"

    time_ok = (f"({g(iso, 4)} = '' OR (CAST({g(iso, 5)} AS INTEGER) <= 23 AND CAST({g(iso, 6)} AS INTEGER) <= 59 "
               f"AND CAST({g(iso, 7)} AS INTEGER) <= 59))")
    mpos = f"strpos('janfebmaraprmayjunjulaugsepoctnovdec', lower({g(mon, 1)}))"
    return f"""coalesce(
      CASE WHEN regexp_matches({t}, '{iso}') AND {time_ok} THEN {ymd(g(iso, 1), g(iso, 2), g(iso, 3))} END,
      CASE WHEN regexp_matches({t}, '{ymd_sl}') THEN {ymd(g(ymd_sl, 1), g(ymd_sl, 2), g(ymd_sl, 3))} END,
      CASE WHEN regexp_matches({t}, '{sl}') THEN {ymd(g(sl, 3), g(sl, 1), g(sl, 2))} END,
      CASE WHEN regexp_matches({t}, '{sl}') THEN {ymd(g(sl, 3), g(sl, 2), g(sl, 1))} END,
      CASE WHEN regexp_matches({t}, '{da}') THEN {ymd(g(da, 3), g(da, 1), g(da, 2))} END,
      CASE WHEN regexp_matches({t}, '{da}') THEN {ymd(g(da, 3), g(da, 2), g(da, 1))} END,
      CASE WHEN regexp_matches({t}, '{mon}') AND {mpos} % 3 = 1
           THEN {ymd(g(mon, 3), f"CAST(({mpos} + 2) // 3 AS VARCHAR)", g(mon, 2))} END)"""


ISO_ORDER_DATES_SQL = f"""
SELECT source_file, row_no, order_date AS order_date_raw, new AS order_date,
       new IS DISTINCT FROM order_date AS changed
FROM (SELECT source_file, row_no, order_date,
             CASE WHEN order_date IS NULL THEN NULL
                  ELSE coalesce(strftime({date_sql('order_date')}, '%Y-%m-%d'), order_date) END AS new
      FROM order_export)
"""

PRICE_FILLS_SQL = """
WITH p AS (SELECT source_file, row_no, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS v
           FROM order_export),
s AS (SELECT avg(v) AS m, median(v) AS md FROM p)
SELECT source_file, row_no, coalesce(v, m) AS unit_price_mean, coalesce(v, md) AS unit_price_median
FROM p, s
"""

CONSTANT_FILLS_SQL = """
WITH mode AS (SELECT region AS m FROM order_export WHERE region IS NOT NULL
              GROUP BY region ORDER BY count(*) DESC, region LIMIT 1)
SELECT source_file, row_no, coalesce(region, (SELECT m FROM mode)) AS region,
       coalesce(quantity, 0) AS quantity, coalesce(status, 'Unknown') AS status
FROM order_export
"""

REGION_FILL_DOWN_SQL = """
SELECT source_file, row_no, filled AS region, region IS NULL AND filled IS NOT NULL AS was_filled FROM (
  SELECT source_file, row_no, region,
         last_value(region IGNORE NULLS) OVER (PARTITION BY source_file ORDER BY row_no
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
  FROM order_export)
"""

AMBIGUOUS_DATE_RANGES_SQL = f"""
WITH r AS (SELECT DISTINCT source_file, row_no FROM ({AMBIGUOUS_DATES_SQL})),
g AS (SELECT source_file, row_no, row_no - row_number() OVER (PARTITION BY source_file ORDER BY row_no) AS grp FROM r),
i AS (SELECT source_file, min(row_no) AS a, max(row_no) AS b, count(*) AS n FROM g GROUP BY source_file, grp)
SELECT source_file, sum(n) AS row_count,
       string_agg(CASE WHEN b > a THEN a || '-' || b ELSE CAST(a AS VARCHAR) END, ', ' ORDER BY a) AS ranges
FROM i GROUP BY source_file
"""

REPEATED_CONTENTS_SQL = f"""
SELECT first.source_file AS first_source_file, first.row_no AS first_row_no, group_size, first_loaded_at, last_loaded_at,
       len(source_files) AS file_count, source_files
FROM (SELECT min({{'loaded_at': loaded_at, 'source_file': source_file, 'row_no': row_no}}) AS first, count(*) AS group_size,
             min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
             list_sort(list(DISTINCT source_file)) AS source_files
      FROM order_export GROUP BY {_PART} HAVING count(*) > 1)
"""

DAY_FIRST_DATES_SQL = f"""
SELECT source_file, row_no, order_date AS order_date_raw, coalesce(iso, order_date) AS order_date,
       coalesce(iso <> order_date, false) AS changed
FROM (SELECT *, CASE WHEN regexp_full_match({_trim("order_date")}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                     THEN strftime(try_strptime({_trim("order_date")}, '%d/%m/%Y'), '%Y-%m-%d') END AS iso FROM order_export)
"""

# The export after the automatic fixes.
_CLEANED = f"""(SELECT * REPLACE ({money_sql("amount")} AS amount) FROM (SELECT {", ".join(
    f"{_repair(_trim(c))} AS {c}" if c in _STRINGS else c for c in _ALL)} FROM order_export))"""

CLEANED_CATEGORY_DATA_SQL = f"""
WITH c AS {_CLEANED},
l AS ({" UNION ALL ".join(f"SELECT '{g}' AS category_column, {g} AS category_value, '{m}' AS measure, CASE WHEN NOT isnan({m}::DOUBLE) THEN {m}::DOUBLE END AS v FROM c WHERE {g} IS NOT NULL"
                           for g in ("status", "region", "category") for m in ("amount", "quantity", "unit_price", "discount"))}),
g AS (SELECT category_column, category_value, measure, count(v) AS value_count, coalesce(sum(v), 0) AS total, avg(v) AS mean
      FROM l GROUP BY ALL)
SELECT *, total / nullif(sum(total) OVER (PARTITION BY category_column, measure), 0) AS share FROM g
"""

ALL_FIXES_SQL = f"""
WITH f AS (SELECT * REPLACE (coalesce(strftime({date_sql("order_date")}, '%Y-%m-%d'), order_date) AS order_date,
                             coalesce(status, 'Unknown') AS status, coalesce(region, 'Unknown') AS region,
                             coalesce(category, 'Unknown') AS category) FROM {_CLEANED}),
k AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY {_PART} ORDER BY loaded_at, source_file, row_no) = 1),
q AS (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3, count(amount) AS n FROM k)
SELECT {", ".join(_ALL)},
       coalesce(n >= 10 AND (amount < q1 - 1.5 * (q3 - q1) OR amount > q3 + 1.5 * (q3 - q1)), false) AS amount_is_outlier
FROM k, q
"""

FILE_QUALITY_SQL = f"""
SELECT source_file, count(*) AS lines, sum({" + ".join(f"({_missing(c)})::INT" for c in _ALL)}) AS missing_values,
       sum({" + ".join(f"coalesce(regexp_matches({c}, '^{_WS}|{_WS}$'), false)::INT" for c in _STRINGS)}) AS padded_values,
       sum({" + ".join(f"coalesce({_has_mojibake(c)}, false)::INT" for c in _STRINGS)}) AS misread_values,
       count(*) FILTER (WHERE amount IS NOT NULL AND {money_sql("amount")} IS NULL) AS unread_amounts,
       count(*) FILTER (WHERE order_date IS NOT NULL AND {date_sql("order_date")} IS NULL) AS unread_dates
FROM order_export GROUP BY source_file
"""

_FILLED_CATEGORIES = ("status", "region", "category")

CHANGED_VALUES_SQL = f"""
WITH v AS ({_per_string(lambda c: f"SELECT source_file, row_no, '{c}' AS column_name, {c} AS v, {_trim(c)} AS t FROM order_export")}),
r AS (SELECT *, {_repair("t")} AS r FROM v),
f AS (SELECT * REPLACE (coalesce(strftime({date_sql("order_date")}, '%Y-%m-%d'), order_date) AS order_date,
                        {", ".join(f"coalesce({c}, 'Unknown') AS {c}" for c in _FILLED_CATEGORIES)}) FROM {_CLEANED})
SELECT source_file, row_no, 'trim_whitespace' AS operation, column_name, v AS old_value, t AS new_value, NULL::DOUBLE AS amount FROM r WHERE v <> t
UNION ALL SELECT source_file, row_no, 'fix_encoding', column_name, t, r, NULL FROM r WHERE t <> r
UNION ALL SELECT source_file, row_no, 'parse_currency', column_name, r, NULL, m
  FROM (SELECT *, {money_sql("r")} AS m FROM r WHERE column_name = 'amount') WHERE r <> CAST(m AS VARCHAR)
UNION ALL SELECT source_file, row_no, 'normalize_dates', column_name, r, d, NULL
  FROM (SELECT *, strftime({date_sql("r")}, '%Y-%m-%d') AS d FROM r WHERE column_name = 'order_date') WHERE r <> d
UNION ALL SELECT source_file, row_no, 'fill_missing_custom', column_name, NULL, 'Unknown', NULL FROM r WHERE v IS NULL AND column_name IN {_FILLED_CATEGORIES}
UNION ALL SELECT source_file, row_no, 'remove_duplicates', NULL, NULL, NULL, NULL
  FROM (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY {_PART} ORDER BY loaded_at, source_file, row_no) > 1)
UNION ALL SELECT source_file, row_no, 'flag_outliers', 'amount', NULL, NULL, amount FROM ({ALL_FIXES_SQL}) WHERE amount_is_outlier
"""

_NUMBERS = [f.name for f in ORDER_EXPORT.fields if f.dataType.typeName() in ("double", "long")]


def _as_number(c: str) -> str:
    if c in _STRINGS:
        return f"CASE WHEN regexp_full_match({_trim(c)}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST({_trim(c)} AS DOUBLE) END"
    return f"CASE WHEN NOT {_missing(c)} THEN CAST({c} AS DOUBLE) END"


ROWS_AT_FAULT_SQL = f"""
WITH c AS ({_per_column(lambda c: f"SELECT source_file, row_no, '{c}' AS column_name, {c if c in _STRINGS else 'NULL'} AS text_value, "
                                 f"{_as_number(c) if c in _NUMBERS else 'NULL'} AS number_value, "
                                 f"{_as_number(c) if c in _NUMBERS + _STRINGS else 'NULL'} AS number, {_missing(c)} AS missing FROM order_export")}),
q AS (SELECT column_name, quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.75) AS q3 FROM c GROUP BY column_name HAVING count(number) >= 10)
SELECT 'duplicate_rows' AS issue_type, NULL AS column_name, 'warning' AS severity, source_file, row_no, NULL AS text_value, NULL::DOUBLE AS number_value
  FROM ({REPEATED_LINES_SQL})
UNION ALL SELECT 'missing_values', column_name, severity, source_file, row_no, NULL, NULL FROM c JOIN ({MISSING_VALUES_SQL}) USING (column_name) WHERE missing
UNION ALL SELECT 'inconsistent_dates', column_name, 'warning', source_file, row_no, value, NULL FROM ({AMBIGUOUS_DATES_SQL})
UNION ALL SELECT 'currency_values', column_name, 'info', source_file, row_no, text_value, NULL
  FROM c JOIN ({CURRENCY_TEXT_SQL}) USING (column_name) WHERE flagged AND {_is_currency("text_value")}
UNION ALL SELECT 'whitespace', column_name, 'info', source_file, row_no, text_value, NULL FROM c WHERE regexp_matches(text_value, '^{_WS}|{_WS}$')
UNION ALL SELECT 'encoding_issues', column_name, 'warning', source_file, row_no, text_value, NULL FROM c WHERE {_has_mojibake("text_value")}
UNION ALL SELECT 'outliers', column_name, 'warning', source_file, row_no, text_value, number_value FROM c JOIN q USING (column_name)
  WHERE number < q1 - 1.5 * (q3 - q1) OR number > q3 + 1.5 * (q3 - q1)
"""


def _one_spelling(c: str) -> str:
    return f"""(SELECT lower(t) AS low, arg_min(t, {{'n': -n, 't': t}}) AS best
                FROM (SELECT {_trim(c)} AS t, count(*) AS n FROM order_export WHERE {c} IS NOT NULL GROUP BY t) GROUP BY low)"""


ONE_SPELLING_SQL = f"""
SELECT source_file, row_no, s.best AS status, r.best AS region, c.best AS category,
       s.best IS DISTINCT FROM e.status OR r.best IS DISTINCT FROM e.region OR c.best IS DISTINCT FROM e.category AS changed
FROM order_export e LEFT JOIN {_one_spelling("status")} s ON lower({_trim("e.status")}) = s.low
LEFT JOIN {_one_spelling("region")} r ON lower({_trim("e.region")}) = r.low
LEFT JOIN {_one_spelling("category")} c ON lower({_trim("e.category")}) = c.low
"""

MEASURES_BY_ORDER_DAY_SQL = f"""
WITH c AS (SELECT *, {date_sql("order_date")} AS order_day FROM {_CLEANED}),
l AS ({" UNION ALL ".join(f"SELECT order_day, loaded_at, source_file, row_no, '{m}' AS measure, CASE WHEN NOT isnan({m}::DOUBLE) THEN {m}::DOUBLE END AS v FROM c WHERE order_day IS NOT NULL"
                           for m in ("amount", "quantity", "unit_price", "discount"))})
SELECT order_day, measure, count(v) AS value_count, avg(v) AS mean, coalesce(sum(v), 0) AS total,
       arg_min(v, {{'l': loaded_at, 'f': source_file, 'r': row_no}}) FILTER (WHERE v IS NOT NULL) AS first_value
FROM l GROUP BY order_day, measure
"""

REFERENCE_SQL = {
    "change_details": CHANGED_VALUES_SQL,
    "issue_rows": ROWS_AT_FAULT_SQL,
    "standardize_categories": ONE_SPELLING_SQL,
    "check_missing": MISSING_VALUES_SQL,
    "check_whitespace": EDGE_WHITESPACE_SQL,
    "check_encoding": MOJIBAKE_SQL,
    "check_currency": CURRENCY_TEXT_SQL,
    "check_dates": AMBIGUOUS_DATES_SQL,
    "check_duplicates": REPEATED_LINES_SQL,
    "dedup_orders": FIRST_COPIES_SQL,
    "flag_duplicates": REPEAT_FLAGS_SQL,
    "drop_missing_customer": KNOWN_CUSTOMER_SQL,
    "value_counts": STATUS_FREQUENCY_SQL,
    "dominant_value": MOST_FREQUENT_VALUE_SQL,
    "profile_table": TABLE_PROFILE_SQL,
    "date_formats": DATE_FORMAT_COUNTS_SQL,
    "trim_text": TRIMMED_EXPORT_SQL,
    "repair_text": REPAIRED_TEXT_SQL,
    "parse_currency": PARSED_MONEY_SQL,
    "to_number": LENIENT_NUMBER_SQL,
    "normalize_dates": ISO_ORDER_DATES_SQL,
    "fill_mean_median": PRICE_FILLS_SQL,
    "fill_mode_zero_custom": CONSTANT_FILLS_SQL,
    "fill_down_region": REGION_FILL_DOWN_SQL,
    "row_ranges": AMBIGUOUS_DATE_RANGES_SQL,
    "duplicate_groups": REPEATED_CONTENTS_SQL,
    "dates_given_format": DAY_FIRST_DATES_SQL,
    "fix_all_job": ALL_FIXES_SQL,
    "stream_file_quality": FILE_QUALITY_SQL,
}
