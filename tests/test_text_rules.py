"""Dates, periods, names and measures at the edges of their rules, and runs of months, by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from monthwise.functions.dates import coerce_date
from monthwise.functions.names import snapshot_key, snapshot_ts
from monthwise.functions.numbers import to_storage_decimal
from monthwise.functions.periods import period_to_date
from monthwise.operators.analysis import gap_streaks
from monthwise.schemas import LONG_FIELDS
from monthwise.sources.long_csv import read_long_csv


def results(spark, texts, rule):
    frame = spark.createDataFrame(list(enumerate(texts)), "place int, text string")
    return [row["found"] for row in frame.select("place", rule(F.col("text")).alias("found")).orderBy("place").collect()]


def test_dates_take_only_a_time_after_them(spark):
    texts = ["2020-01-15", "2020-01-15T10:30:00Z", "2020-01-15 10:30", "2020-01-15Tgarbage", "2020-01-15\n", "2020-01-15 25:00", "2021-02-30", "2020"]
    assert results(spark, texts, coerce_date) == [date(2020, 1, 15)] * 3 + [None] * 5


def test_periods_end_with_the_month(spark):
    assert results(spark, ["2010 JAN", " 2010  jan\n", "2010 JAN\u0085", "2010 Q1"], period_to_date) == [date(2010, 1, 1)] * 2 + [None] * 2


def test_snapshot_names_hold_a_time_that_exists(spark):
    names = ["x_20240101_000059.csv", "x_20240101_000060.csv", "x_20240101_000059.csv\n", "x_20240101_250000.csv"]
    assert results(spark, names, snapshot_ts) == [datetime(2024, 1, 1, 0, 0, 59), None, None, None]
    assert results(spark, names, snapshot_key) == ["x", None, None, None]


@pytest.mark.parametrize("strict", ["true", "false"])
def test_measures_too_large_to_store_fail(spark, strict):
    spark.conf.set("spark.sql.ansi.enabled", strict)
    try:
        stored = results(spark, ["4.0000005", None], lambda text: to_storage_decimal(text.cast("double")))
        assert list(map(str, stored)) == ["4.000001", "None"]
        with pytest.raises(Exception, match="overflows"):
            results(spark, ["1e12"], lambda text: to_storage_decimal(text.cast("double")))
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_a_month_with_two_dates_is_one_month_of_a_run(spark):
    days = [(date(2020, 1, 1), -1.0), (date(2020, 1, 15), -3.0), (date(2020, 2, 1), -2.0), (date(2020, 3, 1), -1.0), (date(2020, 3, 9), 0.0), (date(2020, 4, 1), -5.0)]
    gaps = spark.createDataFrame([("a", "b", day, day.year, day.month, gap) for day, gap in days], "base_key string, other_key string, date_id date, year int, month int, wage_minus_inflation double")
    found = sorted(tuple(row)[2:] for row in gap_streaks(gaps).collect())
    assert found == [(date(2020, 1, 1), date(2020, 2, 1), 2, -3.0), (date(2020, 4, 1), date(2020, 4, 1), 1, -5.0)]


def test_long_dataset_is_read_by_header_name(spark, scratch_dir):
    names = LONG_FIELDS[::-1]
    spark.createDataFrame([tuple(f"text of {name}" for name in names)], list(names)).write.csv(f"{scratch_dir}/long", header=True)
    row = read_long_csv(spark, f"{scratch_dir}/long").first()
    assert row["line_no"] == 2
    assert [row[name] for name in LONG_FIELDS] == [f"text of {name}" for name in LONG_FIELDS]


def test_filters_do_not_repeat_the_parsing(spark):
    """Kept rows are filtered on their parsed values, each parsed by one expression a row."""
    from monthwise.operators import cleaning

    records = spark.range(3).selectExpr("'a' series_key", "id file_id", "0 record_no", "concat('2024 ', element_at(array('JAN', 'Q1', 'feb'), int(id + 1))) period", "' 1.5 ' value").checkpoint()
    kept = cleaning.keep_numeric_rows(cleaning.keep_monthly_rows(records))
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_cast") == 1 and plan.count("make_date") == 1
    assert sorted((r.file_id, r.date.isoformat(), r.value) for r in kept.collect()) == [(0, "2024-01-01", 1.5), (2, "2024-02-01", 1.5)]
