"""Reference SQL of the load jobs, for DuckDB over the input tables.

What a load writes can be stated without writing anything: the long
dataset equals the landing-area transform, and the star tables equal the
star built from ``long_extract``. Each constant gives the rows the job of
the same name in :mod:`monthwise.plans.load_jobs` returns after its writes.
"""

from monthwise.plans.landing_reports_sql import SNAPSHOTS_TO_LONG_SQL
from monthwise.plans.long_reports_sql import _STAR

WRITE_LONG_CSV_SQL = SNAPSHOTS_TO_LONG_SQL

LAYOUT_FACT_SQL = "WITH " + _STAR + """
SELECT year(date_id)::INT AS year, series_key, date_id, value, yoy_change, rolling_3m FROM fact"""

# Rows built per table and their violations: repeated keys, nulls in required columns, orphan facts.
_STAR_COUNTS = _STAR + r""",
counts AS (
  SELECT 'dim_series' AS table_name, 1 AS pos, count(*)::BIGINT AS row_count,
         ((SELECT count(*) FROM (SELECT series_key FROM dim_series GROUP BY series_key HAVING count(*) > 1))
          + count(*) FILTER (WHERE series_key IS NULL) + count(*) FILTER (WHERE series_id IS NULL)
          + count(*) FILTER (WHERE series_name IS NULL))::BIGINT AS violations
  FROM dim_series
  UNION ALL
  SELECT 'dim_date', 2, count(*)::BIGINT,
         ((SELECT count(*) FROM (SELECT date_id FROM dim_date GROUP BY date_id HAVING count(*) > 1))
          + count(*) FILTER (WHERE date_id IS NULL) + count(*) FILTER (WHERE year IS NULL)
          + count(*) FILTER (WHERE month IS NULL) + count(*) FILTER (WHERE day IS NULL)
          + count(*) FILTER (WHERE is_month_start IS NULL))::BIGINT
  FROM dim_date
  UNION ALL
  SELECT 'fact_series_values', 3, count(*)::BIGINT,
         ((SELECT count(*) FROM (SELECT series_key, date_id FROM fact GROUP BY series_key, date_id HAVING count(*) > 1))
          + count(*) FILTER (WHERE series_key IS NULL) + count(*) FILTER (WHERE date_id IS NULL)
          + (SELECT count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM dim_series s WHERE s.series_key = f.series_key))
          + (SELECT count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = f.date_id)))::BIGINT
  FROM fact
)"""

LONG_TO_STAR_SQL = "WITH " + _STAR_COUNTS + """
SELECT table_name, row_count, violations, (SELECT sum(violations) FROM counts) = 0 AS written
FROM counts ORDER BY pos"""

LOAD_ROW_COUNTS_SQL = "WITH " + _STAR_COUNTS + """
SELECT 'long_dataset' AS output_name, (SELECT count(*) FROM (""" + SNAPSHOTS_TO_LONG_SQL + """))::BIGINT AS rows_written
UNION ALL
SELECT table_name, CASE WHEN (SELECT sum(violations) FROM counts) = 0 THEN row_count ELSE 0 END::BIGINT FROM counts"""

REGISTER_VIEWS_SQL = "WITH " + _STAR + """,
biggest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY base_key, other_key ORDER BY abs(wage_minus_inflation) DESC, date_id) AS rn FROM gaps)
  WHERE rn <= 20
)
SELECT 'vw_monthly_series' AS view_name, (SELECT count(*) FROM monthly)::BIGINT AS row_count
UNION ALL SELECT 'vw_inflation_vs_wages', (SELECT count(*) FROM pivoted)::BIGINT
UNION ALL SELECT 'vw_gap_summary', (SELECT count(*) FROM gaps)::BIGINT
UNION ALL SELECT 'vw_biggest_gaps', (SELECT count(*) FROM biggest)::BIGINT"""
