"""Reference SQL of the landing-area reports, for DuckDB over the input tables.

Each constant computes the same rows as the report of the same name in
:mod:`monthwise.plans.landing_reports`, written independently as plain SQL
over views named after the tables (``series_catalog``, ``landed_files``,
``file_records``, ``fetch_attempts``). The tests run both and compare.
"""

# Snapshots, their profile, the chosen one per registered series and the
# cleaned records, shared by the queries below.
_PRELUDE = r"""
named AS (
  SELECT file_id, path, file_name, modified_at,
         CASE WHEN regexp_full_match(file_name, '(.+)_([0-9]{8}_[0-9]{6})\.csv')
              THEN try_strptime(regexp_extract(file_name, '^(.+)_([0-9]{8}_[0-9]{6})\.csv$', 2), '%Y%m%d_%H%M%S')::TIMESTAMP END AS snapshot_ts,
         regexp_extract(file_name, '^(.+)_([0-9]{8}_[0-9]{6})\.csv$', 1) AS name_key
  FROM landed_files
),
profile AS (
  SELECT file_id, count(*) AS records, count(cell_3) AS filled_records,
         min(CASE WHEN record_no < 200 AND cell_1 IS NOT NULL
                   AND length(regexp_replace(cell_1, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) >= 8
                   AND regexp_matches(regexp_replace(cell_1, '^[ \t\n\r\f\v]+', '', 'g'), '^[0-9]{4}')
                  THEN record_no END) AS data_start
  FROM file_records GROUP BY file_id
),
catalog AS (
  SELECT n.file_id, n.path, n.file_name, n.modified_at, n.snapshot_ts,
         CASE WHEN n.snapshot_ts IS NOT NULL THEN n.name_key END AS series_key,
         (n.snapshot_ts IS NOT NULL AND coalesce(p.records, 0) > 0) AS is_snapshot,
         coalesce(p.records, 0) AS records, coalesce(p.filled_records, 0) AS filled_records,
         p.data_start, coalesce(p.filled_records, 0) > 0 AS too_wide
  FROM named n LEFT JOIN profile p USING (file_id)
),
snaps AS (SELECT * FROM catalog WHERE is_snapshot),
registered AS (SELECT * FROM snaps WHERE series_key IN (SELECT series_key FROM series_catalog)),
chosen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY series_key ORDER BY modified_at DESC, path DESC) AS rn FROM registered)
  WHERE rn = 1
),
parsed AS (
  SELECT r.file_id, r.record_no, r.cell_1 AS period, r.cell_2 AS value,
         CASE WHEN regexp_full_match(trim(regexp_replace(r.cell_1, '[ \t\n\r\f\v]+', ' ', 'g')), '[0-9]{4} [A-Za-z]{3}')
                   AND upper(right(trim(regexp_replace(r.cell_1, '[ \t\n\r\f\v]+', ' ', 'g')), 3))
                       IN ('JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC')
                   AND left(trim(regexp_replace(r.cell_1, '[ \t\n\r\f\v]+', ' ', 'g')), 4) <> '0000'
              THEN strptime(left(trim(regexp_replace(r.cell_1, '[ \t\n\r\f\v]+', ' ', 'g')), 4) || ' ' ||
                            upper(right(trim(regexp_replace(r.cell_1, '[ \t\n\r\f\v]+', ' ', 'g')), 3)), '%Y %b')::DATE END AS date,
         CASE WHEN regexp_full_match(regexp_replace(r.cell_2, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'),
                                     '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf(inity)?)', 'i')
              THEN CAST(regexp_replace(r.cell_2, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS DOUBLE) END AS number
  FROM file_records r
),
chosen_data AS (
  SELECT c.series_key, p.* FROM parsed p JOIN chosen c USING (file_id) WHERE p.record_no >= c.data_start
),
numeric_rows AS (
  SELECT series_key, file_id, record_no, date, number AS value FROM chosen_data
  WHERE date IS NOT NULL AND number IS NOT NULL
),
featured AS (
  SELECT *,
         lag(value, 12) OVER w AS base,
         lag(value, 1) OVER w AS prev1, lag(value, 2) OVER w AS prev2
  FROM numeric_rows WINDOW w AS (PARTITION BY series_key ORDER BY date, record_no)
),
features AS (
  SELECT series_key, file_id, record_no, date, value,
         CASE WHEN base <> 0 AND NOT isnan(value / base - 1) THEN (value / base - 1) * 100 END AS yoy_change,
         CASE WHEN prev2 IS NOT NULL AND NOT isnan((prev2 + prev1 + value) / 3) THEN (prev2 + prev1 + value) / 3 END AS rolling_3m
  FROM featured
)"""

SNAPSHOT_IDENTITY_SQL = f"WITH {_PRELUDE} SELECT file_id, series_key, snapshot_ts, is_snapshot FROM catalog"

LATEST_SNAPSHOT_SQL = f"WITH {_PRELUDE} SELECT series_key, file_id, path, modified_at, snapshot_ts FROM chosen"

SCAN_RAW_CSV_SQL = f"""WITH {_PRELUDE}
SELECT c.series_key, r.file_id, r.record_no, r.cell_1 AS period, r.cell_2 AS value
FROM file_records r JOIN chosen c USING (file_id)"""

SKIP_PREAMBLE_SQL = f"""WITH {_PRELUDE}
SELECT r.file_id, r.record_no, r.cell_1 AS period, r.cell_2 AS value
FROM file_records r JOIN snaps s USING (file_id) WHERE r.record_no >= s.data_start"""

CHECK_RAW_SHAPE_SQL = f"""WITH {_PRELUDE}
SELECT file_id, file_name, series_key, filled_records::BIGINT AS filled_records FROM snaps WHERE too_wide"""

CLEAN_PERIOD_TEXT_SQL = r"""
SELECT file_id, record_no, trim(regexp_replace(cell_1, '[ \t\n\r\f\v]+', ' ', 'g')) AS period_clean FROM file_records"""

PERIOD_TO_DATE_SQL = f"WITH {_PRELUDE} SELECT file_id, record_no, date FROM parsed"

COERCE_NUMERIC_SQL = f"WITH {_PRELUDE} SELECT file_id, record_no, number AS value FROM parsed"

KEEP_MONTHLY_ROWS_SQL = f"""WITH {_PRELUDE}
SELECT series_key, file_id, record_no, date, value AS value_text FROM chosen_data WHERE date IS NOT NULL"""

KEEP_NUMERIC_ROWS_SQL = f"WITH {_PRELUDE} SELECT series_key, file_id, record_no, date, value FROM numeric_rows"

ATTACH_METADATA_SQL = f"""WITH {_PRELUDE}
SELECT n.series_key, n.file_id, n.record_no, n.date, n.value, s.series_id, s.series_name, s.unit, s.source
FROM numeric_rows n JOIN series_catalog s USING (series_key)"""

YOY_CHANGE_SQL = f"WITH {_PRELUDE} SELECT series_key, file_id, record_no, date, value, yoy_change FROM features"

ROLLING_MEAN_SQL = f"WITH {_PRELUDE} SELECT series_key, file_id, record_no, date, value, rolling_3m FROM features"

SNAPSHOTS_TO_LONG_SQL = f"""WITH {_PRELUDE}
SELECT f.date, s.series_id, f.series_key, s.series_name, f.value, s.unit, s.source, f.yoy_change, f.rolling_3m
FROM features f JOIN series_catalog s USING (series_key)
ORDER BY f.series_key, f.date, f.record_no"""

# Every usable snapshot of a registered series, featured within its file.
_STANDARDISED = _PRELUDE + r""",
usable AS (SELECT * FROM registered WHERE data_start IS NOT NULL AND NOT too_wide),
usable_rows AS (
  SELECT u.series_key, u.path, u.modified_at, p.file_id, p.record_no, p.date, p.number AS value
  FROM parsed p JOIN usable u USING (file_id)
  WHERE p.record_no >= u.data_start AND p.date IS NOT NULL AND p.number IS NOT NULL
),
usable_lags AS (
  SELECT *, lag(value, 12) OVER w AS base, lag(value, 1) OVER w AS prev1, lag(value, 2) OVER w AS prev2
  FROM usable_rows WINDOW w AS (PARTITION BY file_id ORDER BY date, record_no)
),
standardised AS (
  SELECT l.file_id, l.record_no, l.date, s.series_id, l.series_key, s.series_name, l.value, s.unit, s.source,
         CASE WHEN base <> 0 AND NOT isnan(value / base - 1) THEN (value / base - 1) * 100 END AS yoy_change,
         CASE WHEN prev2 IS NOT NULL AND NOT isnan((prev2 + prev1 + value) / 3) THEN (prev2 + prev1 + value) / 3 END AS rolling_3m,
         l.path, l.modified_at
  FROM usable_lags l JOIN series_catalog s USING (series_key)
),
first_days AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, date ORDER BY record_no) AS rn FROM standardised)
  WHERE rn = 1
)"""

STANDARDISE_SQL = f"""WITH {_STANDARDISED}
SELECT file_id, record_no, date, series_id, series_key, series_name, value, unit, source, yoy_change, rolling_3m
FROM standardised"""

SERIES_COVERAGE_SQL = f"""WITH {_PRELUDE}
SELECT series_key, min(date) AS first_month, max(date) AS last_month, count(*) AS row_count,
       count(DISTINCT date) AS months,
       (date_diff('month', min(date), max(date)) + 1 - count(DISTINCT date))::BIGINT AS missing_months,
       (count(*) - count(DISTINCT date))::BIGINT AS repeated_rows
FROM numeric_rows GROUP BY series_key"""

VINTAGE_REVISIONS_SQL = f"""WITH {_STANDARDISED}
SELECT series_key, date, count(*) AS vintages, count(DISTINCT value) AS distinct_values,
       arg_min(value, (modified_at, path)) AS first_value, arg_max(value, (modified_at, path)) AS latest_value,
       CASE WHEN isfinite(arg_min(value, (modified_at, path))) AND isfinite(arg_max(value, (modified_at, path)))
            THEN arg_max(value, (modified_at, path)) - arg_min(value, (modified_at, path)) END AS revision
FROM first_days GROUP BY series_key, date"""

SNAPSHOT_CHANGES_SQL = f"""WITH {_STANDARDISED},
files AS (
  SELECT series_key, file_id,
         row_number() OVER (PARTITION BY series_key ORDER BY modified_at DESC, path DESC) AS recency
  FROM (SELECT DISTINCT series_key, file_id, modified_at, path FROM standardised)
),
pairs AS (
  SELECT a.series_key, a.file_id AS chosen_file_id, b.file_id AS previous_file_id
  FROM files a JOIN files b ON a.series_key = b.series_key AND a.recency = 1 AND b.recency = 2
),
c AS (SELECT p.series_key, d.date, d.value FROM pairs p JOIN first_days d ON d.file_id = p.chosen_file_id),
v AS (SELECT p.series_key, d.date, d.value FROM pairs p JOIN first_days d ON d.file_id = p.previous_file_id),
both_sides AS (
  SELECT coalesce(c.series_key, v.series_key) AS series_key, c.value AS cv, v.value AS pv,
         c.date IS NOT NULL AS in_c, v.date IS NOT NULL AS in_p
  FROM c FULL OUTER JOIN v ON c.series_key = v.series_key AND c.date = v.date
)
SELECT p.series_key, p.chosen_file_id, p.previous_file_id,
       count(*) FILTER (WHERE in_c AND NOT in_p) AS added,
       count(*) FILTER (WHERE in_p AND NOT in_c) AS dropped,
       count(*) FILTER (WHERE in_c AND in_p AND cv <> pv) AS revised,
       count(*) FILTER (WHERE in_c AND in_p AND cv = pv) AS unchanged
FROM pairs p LEFT JOIN both_sides b USING (series_key)
GROUP BY p.series_key, p.chosen_file_id, p.previous_file_id"""

FILE_QUALITY_REPORT_SQL = f"""WITH {_PRELUDE},
data AS (SELECT p.* FROM parsed p JOIN snaps s USING (file_id) WHERE p.record_no >= s.data_start),
per_file AS (
  SELECT file_id,
         count(*) FILTER (WHERE date IS NULL) AS non_monthly,
         count(*) FILTER (WHERE date IS NOT NULL AND number IS NULL) AS non_numeric,
         count(*) FILTER (WHERE date IS NOT NULL AND number IS NOT NULL) AS kept,
         count(DISTINCT CASE WHEN date IS NOT NULL AND number IS NOT NULL THEN date END) AS kept_months
  FROM data GROUP BY file_id
)
SELECT s.file_id, s.series_key, s.records::BIGINT AS records, s.data_start::INT AS data_start, s.too_wide,
       coalesce(non_monthly, 0) AS non_monthly, coalesce(non_numeric, 0) AS non_numeric,
       coalesce(kept, 0) AS kept, coalesce(kept, 0) - coalesce(kept_months, 0) AS repeated_months
FROM snaps s LEFT JOIN per_file USING (file_id)"""

QUARANTINE_BAD_RECORDS_SQL = f"""WITH {_PRELUDE}
SELECT series_key, file_id, record_no, period, value,
       CASE WHEN date IS NULL THEN 'period' ELSE 'value' END AS reason
FROM chosen_data WHERE date IS NULL OR number IS NULL"""

REGISTRY_RECONCILIATION_SQL = f"""WITH {_PRELUDE},
keys AS (SELECT series_key FROM series_catalog UNION SELECT series_key FROM snaps)
SELECT k.series_key,
       k.series_key IN (SELECT series_key FROM series_catalog) AS registered,
       (SELECT count(*) FROM snaps s WHERE s.series_key = k.series_key) AS snapshots,
       c.file_id AS chosen_file_id
FROM keys k LEFT JOIN chosen c USING (series_key)"""

FETCH_RUN_STATUS_SQL = r"""
WITH attempts AS (SELECT DISTINCT * FROM fetch_attempts),
latest AS (
  SELECT run_stamp, series_key, status_code FROM (
    SELECT *, row_number() OVER (PARTITION BY run_stamp, series_key ORDER BY requested_at DESC, attempt_id DESC) AS rn
    FROM attempts)
  WHERE rn = 1
)
SELECT a.run_stamp, a.series_key, count(DISTINCT a.attempt_id) AS attempts,
       coalesce(bool_or(a.status_code = 200 AND a.file_id IS NOT NULL), false) AS delivered,
       any_value(l.status_code) AS last_status,
       a.series_key IN (SELECT series_key FROM series_catalog) AS registered
FROM attempts a JOIN latest l USING (run_stamp, series_key)
GROUP BY a.run_stamp, a.series_key"""

ARCHIVE_SNAPSHOTS_SQL = f"""WITH {_PRELUDE}
SELECT c.series_key, c.snapshot_ts, CAST(c.snapshot_ts AS DATE) AS snapshot_date, r.file_id, r.record_no,
       r.cell_1, r.cell_2, r.cell_3
FROM catalog c JOIN file_records r USING (file_id)
WHERE c.is_snapshot"""
