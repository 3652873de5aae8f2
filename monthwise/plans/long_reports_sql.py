"""Reference SQL of the long-dataset reports, for DuckDB over the input tables.

Each constant computes the same rows as the report of the same name in
:mod:`monthwise.plans.long_reports`, written independently as plain SQL over
views named after the tables (``long_extract``, ``comparison_pairs``). The
tests run both and compare.
"""

# Lines with empty fields as null, the date parsed and measures as numbers.
_LINES = r"""
lines AS (
  SELECT part_file, line_no,
         nullif(date, '') AS date, nullif(series_id, '') AS series_id, nullif(series_key, '') AS series_key,
         nullif(series_name, '') AS series_name, nullif(value, '') AS value, nullif(unit, '') AS unit,
         nullif(source, '') AS source, nullif(yoy_change, '') AS yoy_change, nullif(rolling_3m, '') AS rolling_3m
  FROM long_extract
),
dated AS (
  SELECT *,
         CASE WHEN regexp_matches(date, '^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$')
              THEN try_strptime(substr(date, 1, 10), '%Y-%m-%d')::DATE END AS date_id
  FROM lines
),
kept AS (SELECT * FROM dated WHERE date_id IS NOT NULL AND series_key IS NOT NULL),
numbers AS (
  SELECT *,
         CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf(inity)?)$', 'i')
              THEN TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v,
         CASE WHEN regexp_full_match(regexp_replace(yoy_change, '^\s+|\s+$', '', 'g'), '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf(inity)?)$', 'i')
              THEN TRY_CAST(regexp_replace(yoy_change, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS y,
         CASE WHEN regexp_full_match(regexp_replace(rolling_3m, '^\s+|\s+$', '', 'g'), '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf(inity)?)$', 'i')
              THEN TRY_CAST(regexp_replace(rolling_3m, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS r
  FROM kept
),
finite AS (
  SELECT *,
         CASE WHEN isfinite(v) THEN v END AS value_d,
         CASE WHEN isfinite(y) THEN y END AS yoy_d,
         CASE WHEN isfinite(r) THEN r END AS rolling_d
  FROM numbers
),
decimals AS (
  SELECT *,
         value_d::VARCHAR::DECIMAL(18,6) AS value_dec,
         yoy_d::VARCHAR::DECIMAL(18,6) AS yoy_dec,
         rolling_d::VARCHAR::DECIMAL(18,6) AS rolling_dec
  FROM finite
)"""

# The star built from the kept lines.
_STAR = _LINES + r""",
dim_series AS (SELECT DISTINCT series_key, series_id, series_name, unit, source FROM kept),
dim_date AS (
  SELECT DISTINCT date_id, year(date_id)::INT AS year, month(date_id)::INT AS month,
         day(date_id)::INT AS day, day(date_id) = 1 AS is_month_start
  FROM kept
),
fact AS (
  SELECT series_key, date_id, value_dec AS value, yoy_dec AS yoy_change, rolling_dec AS rolling_3m
  FROM (SELECT *, row_number() OVER (PARTITION BY series_key, date_id ORDER BY part_file, line_no) AS rn FROM decimals)
  WHERE rn = 1
),
monthly AS (
  SELECT f.date_id, d.year, d.month, d.is_month_start, s.series_key, s.series_id, s.series_name, s.unit, s.source,
         f.value, f.yoy_change, f.rolling_3m
  FROM fact f JOIN dim_series s ON s.series_key = f.series_key JOIN dim_date d ON d.date_id = f.date_id
),
pairs AS (SELECT DISTINCT base_key, other_key FROM comparison_pairs),
pivoted AS (
  SELECT p.base_key, p.other_key, m.date_id, m.year, m.month,
         max(CASE WHEN m.series_key = p.base_key THEN m.value END) AS inflation_rate,
         max(CASE WHEN m.series_key = p.other_key THEN m.value END) AS wage_growth,
         max(CASE WHEN m.series_key = p.base_key THEN m.yoy_change END) AS inflation_yoy_change,
         max(CASE WHEN m.series_key = p.other_key THEN m.yoy_change END) AS wage_yoy_change,
         max(CASE WHEN m.series_key = p.base_key THEN m.rolling_3m END) AS inflation_rolling_3m,
         max(CASE WHEN m.series_key = p.other_key THEN m.rolling_3m END) AS wage_rolling_3m
  FROM pairs p, monthly m
  GROUP BY p.base_key, p.other_key, m.date_id, m.year, m.month
),
gaps AS (
  SELECT base_key, other_key, date_id, year, month, inflation_rate, wage_growth,
         wage_growth - inflation_rate AS wage_minus_inflation
  FROM pivoted WHERE inflation_rate IS NOT NULL AND wage_growth IS NOT NULL
)"""

SCAN_LONG_CSV_SQL = "WITH " + _LINES + """
SELECT part_file, line_no, date, series_id, series_key, series_name, value, unit, source, yoy_change, rolling_3m FROM lines"""

COERCE_DATE_SQL = "WITH " + _LINES + "\nSELECT part_file, line_no, date_id FROM dated"

KEEP_KEYED_ROWS_SQL = "WITH " + _LINES + "\nSELECT part_file, line_no, series_key, date_id FROM kept"

NULL_NON_FINITE_SQL = "WITH " + _LINES + """
SELECT part_file, line_no, value_d AS value, yoy_d AS yoy_change, rolling_d AS rolling_3m FROM finite"""

TO_STORAGE_DECIMAL_SQL = "WITH " + _LINES + """
SELECT part_file, line_no, value_dec AS value, yoy_dec AS yoy_change, rolling_dec AS rolling_3m FROM decimals"""

QUARANTINE_LONG_ROWS_SQL = "WITH " + _LINES + """
SELECT part_file, line_no, series_key, date AS date_text,
       CASE WHEN series_key IS NULL THEN 'key' ELSE 'date' END AS reason
FROM dated WHERE series_key IS NULL OR date_id IS NULL"""

FACT_CONFLICTS_SQL = "WITH " + _LINES + """
SELECT series_key, date_id, count(*) AS lines,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       arg_min(part_file, (part_file, line_no)) AS kept_part_file,
       arg_min(line_no, (part_file, line_no)) AS kept_line_no
FROM kept GROUP BY series_key, date_id HAVING count(*) >= 2"""

BUILD_DIM_SERIES_SQL = "WITH " + _STAR + "\nSELECT * FROM dim_series"

BUILD_DIM_DATE_SQL = "WITH " + _STAR + "\nSELECT * FROM dim_date"

DEDUPE_FACT_SQL = "WITH " + _STAR + "\nSELECT * FROM fact"

CHECK_PRIMARY_KEYS_SQL = "WITH " + _STAR + """
SELECT 'dim_series' AS table_name, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS distinct_keys,
       count(*) FILTER (WHERE n > 1)::BIGINT AS duplicate_keys
FROM (SELECT series_key, count(*) AS n FROM dim_series GROUP BY series_key)
UNION ALL
SELECT 'dim_date', sum(n)::BIGINT, count(*)::BIGINT, count(*) FILTER (WHERE n > 1)::BIGINT
FROM (SELECT date_id, count(*) AS n FROM dim_date GROUP BY date_id)
UNION ALL
SELECT 'fact_series_values', sum(n)::BIGINT, count(*)::BIGINT, count(*) FILTER (WHERE n > 1)::BIGINT
FROM (SELECT series_key, date_id, count(*) AS n FROM fact GROUP BY series_key, date_id)"""

CHECK_NOT_NULL_SQL = "WITH " + _STAR + """
SELECT 'dim_series' AS table_name, 'series_key' AS column_name, count(*) FILTER (WHERE series_key IS NULL) AS null_count FROM dim_series
UNION ALL SELECT 'dim_series', 'series_id', count(*) FILTER (WHERE series_id IS NULL) FROM dim_series
UNION ALL SELECT 'dim_series', 'series_name', count(*) FILTER (WHERE series_name IS NULL) FROM dim_series
UNION ALL SELECT 'dim_date', 'date_id', count(*) FILTER (WHERE date_id IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'year', count(*) FILTER (WHERE year IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'month', count(*) FILTER (WHERE month IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'day', count(*) FILTER (WHERE day IS NULL) FROM dim_date
UNION ALL SELECT 'dim_date', 'is_month_start', count(*) FILTER (WHERE is_month_start IS NULL) FROM dim_date
UNION ALL SELECT 'fact_series_values', 'series_key', count(*) FILTER (WHERE series_key IS NULL) FROM fact
UNION ALL SELECT 'fact_series_values', 'date_id', count(*) FILTER (WHERE date_id IS NULL) FROM fact"""

CHECK_FOREIGN_KEYS_SQL = "WITH " + _STAR + """
SELECT 'series' AS reference, count(*) AS orphan_rows FROM fact f
WHERE NOT EXISTS (SELECT 1 FROM dim_series s WHERE s.series_key = f.series_key)
UNION ALL
SELECT 'date', count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = f.date_id)"""

MONTHLY_SERIES_SQL = "WITH " + _STAR + "\nSELECT * FROM monthly ORDER BY date_id, series_key"

FILTER_SERIES_SQL = "WITH " + _STAR + """
SELECT * FROM fact
WHERE series_key IN (SELECT base_key FROM comparison_pairs UNION SELECT other_key FROM comparison_pairs)"""

PIVOT_PAIR_SQL = "WITH " + _STAR + "\nSELECT * FROM pivoted"

SORT_BY_DATE_SQL = "WITH " + _STAR + "\nSELECT * FROM pivoted ORDER BY base_key, other_key, date_id"

GAP_SUMMARY_SQL = "WITH " + _STAR + "\nSELECT * FROM gaps ORDER BY base_key, other_key, date_id"

BIGGEST_GAPS_SQL = "WITH " + _STAR + """
SELECT base_key, other_key, date_id, year, month, inflation_rate, wage_growth, wage_minus_inflation
FROM (
  SELECT *, row_number() OVER (PARTITION BY base_key, other_key ORDER BY abs(wage_minus_inflation) DESC, date_id) AS rn
  FROM gaps
) WHERE rn <= 20
ORDER BY base_key, other_key, abs(wage_minus_inflation) DESC, date_id"""

PAIR_SELF_JOIN_SQL = "WITH " + _STAR + """
SELECT p.base_key, p.other_key, d.date_id, d.year, d.month, i.value AS inflation_rate, w.value AS wage_growth,
       w.value - i.value AS wage_minus_inflation
FROM pairs p
JOIN fact i ON i.series_key = p.base_key
JOIN fact w ON w.series_key = p.other_key AND w.date_id = i.date_id
JOIN dim_date d ON d.date_id = i.date_id
ORDER BY p.base_key, p.other_key, d.date_id"""

GAP_STREAKS_SQL = "WITH " + _STAR + """,
months AS (
  SELECT base_key, other_key, year * 12 + month AS month_index, min(date_id) AS first_date, max(date_id) AS last_date,
         min(wage_minus_inflation) AS widest_gap, max(wage_minus_inflation) AS smallest_gap
  FROM gaps GROUP BY base_key, other_key, year * 12 + month
),
below AS (
  SELECT *, month_index - row_number() OVER (PARTITION BY base_key, other_key ORDER BY month_index) AS island
  FROM months WHERE smallest_gap < 0
)
SELECT base_key, other_key, min(first_date) AS start_date, max(last_date) AS end_date, count(*)::BIGINT AS months,
       min(widest_gap) AS widest_gap
FROM below GROUP BY base_key, other_key, island
ORDER BY base_key, other_key, start_date"""
