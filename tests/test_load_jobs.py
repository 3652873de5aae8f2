"""Jobs that write: the long dataset, the star, its copy and its views.

Each job writes to a fresh folder under the session's checkpoint folder and
returns what it wrote read back, which must equal independent SQL over the
input tables. Refused loads must leave the earlier tables untouched.
"""

from __future__ import annotations

import datetime
import glob
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from monthwise.errors import StarNotLoadedError
from monthwise.operators import star
from monthwise.plans import landing_reports, load_jobs, load_jobs_sql, long_reports
from monthwise.plans.landing_reports_sql import SNAPSHOTS_TO_LONG_SQL
from monthwise.sinks import fact_layout, long_csv, star_store
from monthwise.sources.long_csv import read_long_csv
from monthwise.sources.storage import run_folder
from tests.oracle import assert_same, normalise

CASES = [
    ("snapshots_to_long", SNAPSHOTS_TO_LONG_SQL, True),
    ("write_long_csv", load_jobs_sql.WRITE_LONG_CSV_SQL, True),
    ("long_to_star", load_jobs_sql.LONG_TO_STAR_SQL, True),
    ("load_row_counts", load_jobs_sql.LOAD_ROW_COUNTS_SQL, True),
    ("register_views", load_jobs_sql.REGISTER_VIEWS_SQL, False),
    ("layout_fact", load_jobs_sql.LAYOUT_FACT_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, medium_folder, name, sql, ordered):
    result = getattr(load_jobs, name)(spark, medium_folder)
    assert_same(result, medium_folder, sql, ordered=ordered)


def test_long_csv_has_header_and_replaces(spark, small_folder):
    path = run_folder(spark, "long-dataset")
    load_jobs.write_long_dataset(spark, small_folder, path)
    load_jobs.write_long_dataset(spark, small_folder, path)
    parts = sorted(glob.glob(os.path.join(path.removeprefix("file:"), "part-*.csv")))
    with open(parts[0], encoding="utf-8") as handle:
        assert handle.readline().rstrip("\n") == "date,series_id,series_key,series_name,value,unit,source,yoy_change,rolling_3m"
    again = load_jobs.read_long_dataset(spark, path)
    assert again.count() == landing_reports.snapshots_to_long(spark, small_folder).count()


def test_long_dataset_comes_with_its_count_and_quarantine(spark, small_folder):
    path = run_folder(spark, "long-dataset")
    rows = load_jobs.write_long_dataset(spark, small_folder, path)
    assert [tuple(row) for row in spark.read.parquet(f"{path}-counts").collect()] == [("long_dataset", rows.count())]
    assert read_long_csv(spark, path).count() == rows.count()
    set_aside = spark.read.parquet(f"{path}-quarantine")
    assert sorted(map(str, set_aside.collect())) == sorted(map(str, landing_reports.quarantine_bad_records(spark, small_folder).collect()))


def test_long_csv_round_trips_odd_rows(spark):
    inf = float("inf")
    day = datetime.date
    # Made-up rows: names with a comma, quotes and a line break, empty text, infinities, nulls.
    rows = [
        Row(date=day(2020, 1, 1), series_id="A", series_key="a", series_name=' Prices, "all" items\nnew ', value=1.5,
            unit="", source=None, yoy_change=inf, rolling_3m=-inf, record_no=1),
        Row(date=day(2020, 2, 1), series_id="A", series_key="a", series_name="Prices", value=0.1 + 0.2,
            unit="index", source="Office", yoy_change=None, rolling_3m=1e-7, record_no=2),
        Row(date=day(2019, 12, 1), series_id="B", series_key="b", series_name="x", value=-5e-7,
            unit=None, source="s", yoy_change=123456789.123456789, rolling_3m=None, record_no=3),
    ]
    frame = spark.createDataFrame(rows)
    path = run_folder(spark, "long-dataset")
    long_csv.write_long_csv(frame, path)
    back = load_jobs.read_long_dataset(spark, path).collect()
    expected = sorted(rows, key=lambda r: (r.series_key, r.date, r.record_no))
    got = [tuple(r) for r in back]
    want = [(r.date, r.series_id, r.series_key, r.series_name, r.value, r.unit or None, r.source, r.yoy_change, r.rolling_3m)
            for r in expected]
    assert got[0][3] == want[0][3]
    assert [g[4] for g in got] == [w[4] for w in want]
    assert [g[7] for g in got] == [w[7] for w in want]
    assert [g[8] for g in got] == [w[8] for w in want]
    assert [g[0] for g in got] == [w[0] for w in want]


def test_refused_load_keeps_old_tables(spark, medium_folder):
    target = run_folder(spark, "star")
    first = load_jobs.load_long_extract(spark, medium_folder, target)
    assert first.written
    before = normalise(star_store.read_star(spark, target).fact_series_values.collect())
    kept = long_reports.kept_lines(spark, medium_folder)
    # A made-up line whose value cannot be stored as DECIMAL(18,6).
    overflow = kept.limit(1).withColumn("value", F.lit("1e13")).withColumn("line_no", F.lit(-1).cast("bigint"))
    refused = star_store.load_star(spark, kept.unionByName(overflow), target)
    assert not refused.written and refused.overflow
    assert refused.rows_written("fact_series_values") == 0
    after = normalise(star_store.read_star(spark, target).fact_series_values.collect())
    assert sorted(after) == sorted(before)


def test_duplicate_keys_refuse_the_load(spark, medium_folder):
    target = run_folder(spark, "star")
    kept = long_reports.kept_lines(spark, medium_folder)
    # Made-up clash: one series key carried by two different names.
    clash = kept.limit(1).withColumn("series_name", F.concat(F.col("series_name"), F.lit(" (renamed)")))
    outcome = star_store.load_star(spark, kept.unionByName(clash), target)
    assert not outcome.written
    assert outcome.counts["dim_series"]["violations"] >= 1
    assert star_store.load_state(spark, target) is None
    with pytest.raises(StarNotLoadedError):
        star_store.read_star(spark, target)


def test_landing_to_gaps_ranks_the_landed_series(spark, small_folder):
    ranked = load_jobs.landing_to_gaps(spark, small_folder)
    assert ranked.columns == long_reports.biggest_gaps(spark, small_folder).columns
    per_pair = ranked.groupBy("base_key", "other_key").count().collect()
    assert per_pair and all(r["count"] <= 20 for r in per_pair)
    gaps = [abs(r.wage_minus_inflation) for r in ranked.collect()]
    assert gaps[0] == max(gaps[:20])


def test_growth_too_large_to_store_is_set_aside(spark, scratch_dir):
    rows = [("a", "2020-01-01", "-1.27e13", "1"), ("a", "2020-02-01", "inf", "2"), ("a", "2020-03-01", "5.5", "1e13"), ("a", "2020-04-01", None, "4")]
    lines = spark.createDataFrame(rows, "series_key string, date string, yoy_change string, value string")
    kept = load_jobs.storable_growth(lines, f"{scratch_dir}/too-large")
    assert sorted(map(tuple, kept.collect()), key=lambda row: row[1]) == [("a", "2020-01-01", None, "1"), *rows[1:]]
    set_aside = spark.read.parquet(f"{scratch_dir}/too-large").collect()
    assert list(map(tuple, set_aside)) == [("a", datetime.date(2020, 1, 1), -1.27e13)]


def test_landing_to_gaps_loads_overflowing_growth(spark, medium_folder):
    # The landed values here include tiny ones, whose growth a year later exceeds DECIMAL(18,6).
    assert load_jobs.landing_to_gaps(spark, medium_folder).count() > 0


def test_union_series_keeps_every_row(spark, small_folder):
    stacked = load_jobs.union_series(spark, small_folder)
    new = landing_reports.snapshots_to_long(spark, small_folder)
    assert stacked.columns == new.columns
    assert stacked.count() == new.count() + long_reports.scan_long_csv(spark, small_folder).count()


def test_written_long_lines_load_back(spark, medium_folder):
    path = run_folder(spark, "long-dataset")
    lines = long_reports.kept_lines(spark, medium_folder)
    typed = long_csv.type_long_lines(lines.select("part_file", "line_no", *[c for c in long_csv.LONG_FIELDS]))
    long_csv.write_long_csv(typed.withColumn("record_no", F.lit(0)), path)
    target = run_folder(spark, "star")
    outcome = load_jobs.load_long_dataset(spark, path, target)
    assert outcome.written, outcome.refusal()
    assert read_long_csv(spark, path).count() == lines.count()


def test_layout_fact_prunes_by_year_and_series(spark, medium_folder):
    path = run_folder(spark, "fact-by-year")
    fact = long_reports.star_of(spark, medium_folder).fact_series_values
    fact_layout.write_fact_layout(fact, path)
    copy = fact_layout.read_fact_layout(spark, path)
    picked = copy.where((F.col("year") == 2020) & (F.col("date_id") == datetime.date(2020, 6, 1)))
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    expected = fact.where(F.col("date_id") == datetime.date(2020, 6, 1))
    assert sorted(normalise(picked.drop("year").collect())) == sorted(normalise(expected.collect()))
    key = fact.first().series_key
    by_series = copy.where(F.col("series_key") == key).drop("year")
    assert sorted(normalise(by_series.collect())) == sorted(normalise(fact.where(F.col("series_key") == key).collect()))


def test_views_answer_sql(spark, medium_folder):
    load_jobs.register_views(spark, medium_folder)
    top = spark.sql("SELECT base_key, count(*) AS n FROM vw_biggest_gaps GROUP BY base_key").collect()
    assert top and all(r.n <= 20 * 10 for r in top)
    first = spark.sql("SELECT count(*) AS n FROM vw_gap_summary").first().n
    load_jobs.register_views(spark, medium_folder)
    assert spark.sql("SELECT count(*) AS n FROM vw_gap_summary").first().n == first


def test_create_star_tables_only_adds_missing_ones(spark, medium_folder):
    target = run_folder(spark, "star")
    assert star_store.create_star_tables(spark, target) == list(star_store.LOAD_ORDER)
    empty = spark.read.parquet(star_store.table_path(target, "fact_series_values"))
    assert empty.count() == 0 and empty.columns == ["series_key", "date_id", "value", "yoy_change", "rolling_3m"]
    assert load_jobs.load_long_extract(spark, medium_folder, target).written
    assert star_store.create_star_tables(spark, target) == []
    assert star_store.read_star(spark, target).fact_series_values.count() > 0
