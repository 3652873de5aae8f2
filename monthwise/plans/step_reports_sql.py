"""Reference SQL of the single-step reports, for DuckDB over the input tables."""

from monthwise.plans.landing_reports_sql import SNAPSHOTS_TO_LONG_SQL
from monthwise.plans.long_reports_sql import _LINES, _STAR

PROJECT_LONG_SQL = SNAPSHOTS_TO_LONG_SQL

SORT_BY_SERIES_SQL = SNAPSHOTS_TO_LONG_SQL

PROJECT_FACT_SQL = "WITH " + _LINES + """
SELECT part_file, line_no, series_key, date_id, value_d AS value, yoy_d AS yoy_change, rolling_d AS rolling_3m FROM finite"""

CALENDAR_PARTS_SQL = "WITH " + _LINES + """
SELECT part_file, line_no, date_id, year(date_id)::INT AS year, month(date_id)::INT AS month, day(date_id)::INT AS day
FROM kept"""

FLAG_MONTH_START_SQL = "WITH " + _LINES + """
SELECT part_file, line_no, date_id, day(date_id) = 1 AS is_month_start FROM kept"""

MEASURE_FOR_SERIES_SQL = "WITH " + _STAR + """,
roles AS (
  SELECT base_key, other_key, base_key AS series_key, 'base' AS role FROM pairs
  UNION ALL
  SELECT base_key, other_key, other_key AS series_key, 'other' AS role FROM pairs
)
SELECT r.base_key, r.other_key, m.series_key, m.date_id,
       CASE WHEN r.role = 'base' THEN m.value END AS inflation_rate,
       CASE WHEN r.role = 'other' THEN m.value END AS wage_growth
FROM monthly m JOIN roles r ON r.series_key = m.series_key"""

SERIES_GAP_SQL = "WITH " + _STAR + "\nSELECT base_key, other_key, date_id, wage_minus_inflation FROM gaps"

GAP_MAGNITUDE_SQL = "WITH " + _STAR + "\nSELECT base_key, other_key, date_id, abs(wage_minus_inflation) AS gap_magnitude FROM gaps"
