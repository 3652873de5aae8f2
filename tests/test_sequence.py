"""The spread plan of the row features equals the per-series window plan."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from monthwise.operators import features, sequence
from monthwise.plans import landing_reports
from tests.oracle import normalise


def _rows(df):
    cols = ["series_key", "file_id", "record_no", "date", "value", "yoy_change", "rolling_3m"]
    return sorted(normalise(df.select(*cols).collect()), key=lambda r: (r[0], r[1], r[2]))


def test_spread_matches_window_on_the_tables(spark, medium_folder):
    area = landing_reports.Landing(spark, medium_folder)
    rows = area.numeric(area.chosen)
    spread = sequence.spread_row_features(rows, ["series_key"], ["date", "record_no"])
    window = features.with_features(rows, ["series_key"], ["date", "record_no"])
    assert _rows(spread) == _rows(window)


def test_spread_handles_odd_rows(spark):
    day = datetime.date
    inf = float("inf")
    # Made-up series: a repeated month, a zero base, infinities of both signs.
    values = [1.0, 2.0, 0.0, inf, -inf, 5.0, 5.0, 7.0, 8.0, 9.0, 10.0, 11.0, 12.0, 13.0, 14.0, 15.0]
    data = [("a", 1, i, day(2000 + i // 12, i % 12 + 1, 1), v) for i, v in enumerate(values)]
    data += [("a", 1, 99, day(2000, 3, 1), 3.5), ("b", 2, 0, day(2010, 1, 1), 4.0)]
    rows = spark.createDataFrame(data, "series_key string, file_id long, record_no int, date date, value double")
    spread = sequence.spread_row_features(rows, ["series_key"], ["date", "record_no"])
    window = features.with_features(rows, ["series_key"], ["date", "record_no"])
    assert _rows(spread) == _rows(window)
    assert spread.count() == len(data)


def test_row_numbers_are_dense_per_group(spark):
    rows = spark.range(0, 5000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 7).cast("string")).alias("k"),
        F.col("id"),
    )
    numbered = sequence.with_row_numbers(rows.repartition(16), ["k"], ["id"])
    check = numbered.groupBy("k").agg(F.min("row_no"), F.max("row_no"), F.count("*"), F.countDistinct("row_no")).collect()
    for _, low, high, count, distinct in check:
        assert (low, high, distinct) == (1, count, count)
    ranked = numbered.where("k = 'hot'").orderBy("id").select("row_no").collect()
    assert [r[0] for r in ranked] == list(range(1, len(ranked) + 1))
