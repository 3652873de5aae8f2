"""Reference SQL of the trend reports, for DuckDB over the input tables.

Written independently of :mod:`monthwise.plans.trend_reports`; the tests run both and
compare. Weeks are joined to all snapshots and months to all lags, which is short to
state and only fit for small tables.
"""

from monthwise.plans.landing_reports_sql import _PRELUDE, _STANDARDISED
from monthwise.plans.long_reports_sql import _STAR

REFRESH_HISTORY_SQL = f"""WITH {_STANDARDISED},
days AS MATERIALIZED (
  SELECT file_id, date, CASE WHEN isfinite(v) THEN v::VARCHAR::DECIMAL(18,6) END AS value
  FROM (SELECT file_id, date, arg_min(value, record_no) AS v FROM standardised GROUP BY ALL)
),
files AS MATERIALIZED (SELECT * FROM registered WHERE file_id IN (SELECT file_id FROM days)),
mondays AS (
  SELECT unnest(generate_series(date_trunc('week', min(modified_at)), max(modified_at) + INTERVAL 7 DAY, INTERVAL 7 DAY)) AS monday FROM files
),
weeks AS (
  SELECT monday FROM mondays, (SELECT min(modified_at) AS a, max(modified_at) AS b FROM files) WHERE monday >= a AND monday < b + INTERVAL 7 DAY
),
seen AS MATERIALIZED (
  SELECT monday, series_key, arg_max(file_id, (modified_at, path)) AS file_id FROM weeks JOIN files ON modified_at <= monday GROUP BY ALL
),
compared AS MATERIALIZED (
  SELECT b.monday, p.base_key, p.other_key, b.file_id AS base_file_id, o.file_id AS other_file_id
  FROM (SELECT DISTINCT base_key, other_key FROM comparison_pairs) p
  JOIN seen b ON b.series_key = p.base_key JOIN seen o ON o.series_key = p.other_key AND o.monday = b.monday
),
measured AS MATERIALIZED (
  SELECT base_file_id, other_file_id, x.date, y.value - x.value AS gap
  FROM (SELECT DISTINCT base_file_id, other_file_id FROM compared)
  JOIN days x ON x.file_id = base_file_id JOIN days y ON y.file_id = other_file_id AND y.date = x.date
  WHERE x.value IS NOT NULL AND y.value IS NOT NULL
)
SELECT monday::DATE AS refresh_date, base_key, other_key, base_file_id, other_file_id, max(date) AS latest_date, arg_max(gap, date) AS latest_gap,
       arg_min(date, (-abs(gap), date)) AS widest_date, arg_min(gap, (-abs(gap), date)) AS widest_gap
FROM compared JOIN measured USING (base_file_id, other_file_id) GROUP BY monday, base_key, other_key, base_file_id, other_file_id"""

LEAD_LAG_SQL = f"""WITH {_STAR},
matched AS (
  SELECT p.base_key, p.other_key, lag, b.value::DOUBLE AS x, o.value::DOUBLE AS y
  FROM (SELECT DISTINCT base_key, other_key FROM comparison_pairs) p, (SELECT unnest(range(-12, 13)) AS lag) l
  JOIN fact b ON b.series_key = p.base_key AND b.value IS NOT NULL
  JOIN fact o ON o.series_key = p.other_key AND o.value IS NOT NULL
    AND o.date_id = (b.date_id + to_months(lag::INTEGER))::DATE AND day(o.date_id) = day(b.date_id)
)
SELECT p.base_key, p.other_key, l.lag::INTEGER AS lag, count(x) AS matches,
       CASE WHEN count(x) >= 24 AND min(x) < max(x) AND min(y) < max(y) THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS correlation
FROM (SELECT DISTINCT base_key, other_key FROM comparison_pairs) p CROSS JOIN (SELECT unnest(range(-12, 13)) AS lag) l
LEFT JOIN matched m ON m.base_key = p.base_key AND m.other_key = p.other_key AND m.lag = l.lag
GROUP BY p.base_key, p.other_key, l.lag"""

REAL_TERMS_BY_YEAR_SQL = f"""WITH {_STAR},
steps AS (
  SELECT base_key, other_key, year, count(*) AS n, count(*) FILTER (WHERE wage_minus_inflation < 0) AS behind,
         (sum(inflation_rate) * 1000000)::HUGEINT AS i, (sum(wage_growth) * 1000000)::HUGEINT AS w, (sum(wage_minus_inflation) * 1000000)::HUGEINT AS g,
         CASE WHEN count(*) > 1 THEN stddev_samp(wage_minus_inflation::DOUBLE) END AS gap_stddev
  FROM gaps GROUP BY ALL
),
years AS (
  SELECT *, (sign(i) * ((2 * abs(i) + n) // (2 * n)))::DECIMAL(38,0) * 0.000001 AS mi, (sign(w) * ((2 * abs(w) + n) // (2 * n)))::DECIMAL(38,0) * 0.000001 AS mw,
         (sign(g) * ((2 * abs(g) + n) // (2 * n)))::DECIMAL(38,0) * 0.000001 AS mg
  FROM steps
)
SELECT y.base_key, y.other_key, y.year, n AS observations, behind, mi::DECIMAL(18,6) AS mean_inflation, mw::DECIMAL(18,6) AS mean_wage_growth, mg::DECIMAL(19,6) AS mean_gap, gap_stddev,
       CASE WHEN y.base_key IN (SELECT series_key FROM series_catalog WHERE unit = 'percent') AND y.other_key IN (SELECT series_key FROM series_catalog WHERE unit = 'percent')
                 AND min(least(mi, mw)) OVER w > -100
            THEN 100 * product(CASE WHEN mi > -100 THEN (1 + mw::DOUBLE / 100) / (1 + mi::DOUBLE / 100) END) OVER w END AS real_index
FROM years y WINDOW w AS (PARTITION BY base_key, other_key ORDER BY year)"""

SEASONAL_ADJUSTMENT_SQL = f"""WITH {_STAR},
months AS (SELECT series_key, date_id, value FROM fact WHERE day(date_id) = 1 AND value IS NOT NULL),
trends AS (
  SELECT m.series_key, m.date_id, m.value,
         CASE WHEN count(*) = 13 THEN sum(CASE WHEN abs(date_diff('month', m.date_id, o.date_id)) = 6 THEN 1 ELSE 2 END * o.value)::DOUBLE / 24 END AS trend
  FROM months m JOIN months o ON o.series_key = m.series_key AND abs(date_diff('month', m.date_id, o.date_id)) <= 6
  WHERE NOT ends_with(m.series_key, '_sa') GROUP BY ALL
),
kinds AS (SELECT series_key, coalesce(min(trend) > 0, false) AS ratio FROM trends GROUP BY ALL),
effects AS (
  SELECT series_key, ratio, month(date_id) AS month, median(CASE WHEN ratio THEN value::DOUBLE / trend ELSE value::DOUBLE - trend END) AS effect
  FROM trends JOIN kinds USING (series_key) WHERE trend IS NOT NULL GROUP BY ALL
),
levels AS (SELECT series_key, avg(effect) AS level FROM effects GROUP BY ALL HAVING count(*) = 12),
factors AS (SELECT series_key, month, CASE WHEN ratio THEN effect / level ELSE effect - level END AS factor FROM effects JOIN levels USING (series_key))
SELECT t.series_key, t.date_id, t.value, t.trend, f.factor, CASE WHEN ratio THEN t.value::DOUBLE / nullif(f.factor, 0) ELSE t.value::DOUBLE - f.factor END AS adjusted, p.value AS published_adjusted
FROM trends t JOIN kinds k USING (series_key) LEFT JOIN factors f ON f.series_key = t.series_key AND f.month = month(t.date_id)
LEFT JOIN months p ON p.series_key = t.series_key || '_sa' AND p.date_id = t.date_id"""

CHECK_PERIOD_AVERAGES_SQL = rf"""WITH {_PRELUDE},
figures AS (
  SELECT c.series_key, p.file_id, p.record_no, trim(regexp_replace(p.period, '[ \t\n\r\f\v]+', ' ', 'g')) AS period, p.number::VARCHAR::DECIMAL(18,6) AS published
  FROM parsed p JOIN chosen c USING (file_id)
  WHERE isfinite(p.number) AND regexp_full_match(trim(regexp_replace(p.period, '[ \t\n\r\f\v]+', ' ', 'g')), '[0-9]{{4}}( [Qq][1-4])?')
),
months AS (
  SELECT file_id, date, v::VARCHAR::DECIMAL(18,6) AS value FROM (SELECT file_id, date, arg_min(value, record_no) AS v FROM numeric_rows GROUP BY ALL) WHERE isfinite(v)
),
counted AS (
  SELECT f.series_key, f.file_id, f.record_no, f.period, f.published, count(m.value) AS months, (sum(m.value) * 1000000)::HUGEINT AS s
  FROM figures f LEFT JOIN months m ON m.file_id = f.file_id AND year(m.date) = left(f.period, 4)::INT AND (length(f.period) = 4 OR quarter(m.date) = right(f.period, 1)::INT)
  GROUP BY ALL
),
averaged AS (SELECT * EXCLUDE (s), ((sign(s) * ((2 * abs(s) + months) // (2 * nullif(months, 0))))::DECIMAL(38,0) * 0.000001)::DECIMAL(18,6) AS monthly_mean FROM counted)
SELECT *, CASE WHEN months = CASE WHEN length(period) = 4 THEN 12 ELSE 3 END THEN published - monthly_mean END AS difference FROM averaged"""

REGISTRY_UPDATE_SQL = rf"""WITH {_PRELUDE},
newest AS (SELECT series_key, arg_max(file_id, (modified_at, path)) AS file_id FROM snaps GROUP BY series_key),
labelled AS (
  SELECT file_id, label, nullif(cell_2, '') AS cell FROM (
    SELECT file_id, cell_2, regexp_replace(cell_1, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS label, row_number() OVER (PARTITION BY file_id, label ORDER BY record_no) AS place
    FROM file_records) WHERE place = 1
),
said AS (
  SELECT series_key, file_id, (SELECT cell FROM labelled l WHERE l.file_id = n.file_id AND label = 'CDID') AS series_id,
         (SELECT cell FROM labelled l WHERE l.file_id = n.file_id AND label = 'Title') AS series_name, (SELECT cell FROM labelled l WHERE l.file_id = n.file_id AND label = 'Unit') AS unit
  FROM newest n
)
SELECT s.*, CASE WHEN c.series_key IS NULL THEN 'new' WHEN s.series_id IS DISTINCT FROM nullif(c.series_id, '') OR s.series_name IS DISTINCT FROM nullif(c.series_name, '')
                      OR s.unit IS DISTINCT FROM nullif(c.unit, '') THEN 'changed' ELSE 'same' END AS status
FROM said s LEFT JOIN series_catalog c USING (series_key)"""

RELEASE_CALENDAR_SQL = rf"""WITH {_PRELUDE},
cells AS (
  SELECT file_id, record_no, trim(regexp_replace(cell_1, '[ \t\n\r\f\v]+', ' ', 'g')) AS label, trim(regexp_replace(cell_2, '[ \t\n\r\f\v]+', ' ', 'g')) AS cell FROM file_records
),
said AS (
  SELECT file_id, (SELECT arg_min(coalesce(cell, ''), record_no) FROM cells c WHERE c.file_id = r.file_id AND label = 'Release date') AS released,
         (SELECT arg_min(coalesce(cell, ''), record_no) FROM cells c WHERE c.file_id = r.file_id AND label = 'Next release') AS promised
  FROM registered r
),
dated AS (
  SELECT r.series_key, r.file_id, r.modified_at, r.path, CASE WHEN regexp_full_match(released, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN try_strptime(released, '%d-%m-%Y')::DATE END AS release_date,
         CASE WHEN regexp_full_match(promised, '[0-9]{{1,2}} [A-Za-z]+ [0-9]{{4}}') THEN try_strptime(promised, '%d %B %Y')::DATE END AS promised_next
  FROM registered r JOIN said USING (file_id)
),
releases AS (
  SELECT * FROM dated WHERE release_date IS NOT NULL QUALIFY row_number() OVER (PARTITION BY series_key, release_date ORDER BY modified_at DESC, path DESC) = 1
),
followed AS (SELECT *, lead(release_date) OVER (PARTITION BY series_key ORDER BY release_date) AS next_release FROM releases)
SELECT series_key, release_date, file_id, promised_next, next_release, (next_release - promised_next)::INTEGER AS days_late,
       next_release IS NULL AND coalesce(promised_next < (SELECT max(release_date) FROM releases), false) AS overdue
FROM followed"""

SIMILAR_SERIES_SQL = f"""WITH {_STAR},
months AS (SELECT series_key, date_id, value FROM fact WHERE day(date_id) = 1 AND value IS NOT NULL),
moves AS MATERIALIZED (
  SELECT m.series_key, m.date_id, (m.value - b.value)::DOUBLE AS move
  FROM months m JOIN months b ON b.series_key = m.series_key AND b.date_id = m.date_id - INTERVAL 1 MONTH
),
compared AS (
  SELECT a.series_key, b.series_key AS similar_key, count(*) AS months,
         CASE WHEN min(a.move) < max(a.move) AND min(b.move) < max(b.move) THEN round(corr(a.move, b.move), 12) END AS correlation
  FROM moves a JOIN moves b ON b.date_id = a.date_id AND b.series_key <> a.series_key
  GROUP BY ALL HAVING count(*) >= 60
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_key ORDER BY correlation DESC, similar_key)::INT AS rank
  FROM compared WHERE correlation IS NOT NULL
)
SELECT series_key, similar_key, rank, months, correlation FROM ranked WHERE rank <= 10"""
