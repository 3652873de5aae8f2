"""Reports over time agree with independent SQL, or with a plain search where SQL can't state them."""

from __future__ import annotations

import datetime
import random
from decimal import Decimal
from functools import cache

import numpy as np
import pytest

from monthwise.functions import long_date, rounded_mean
from monthwise.functions.numbers import STORAGE_DECIMAL
from monthwise.operators import pair_trends, refreshes, seasonality, similar_series
from monthwise.plans import trend_reports, trend_reports_sql
from pyspark.sql import functions as F
from tests.oracle import assert_same

CASES = ["refresh_history", "lead_lag", "real_terms_by_year", "seasonal_adjustment", "check_period_averages", "registry_update", "release_calendar", "similar_series"]
FACT = "series_key string, date_id date, value decimal(18,6)"
PAIRS = "base_key string, other_key string"


@pytest.mark.parametrize("name", CASES)
def test_report_matches_sql(spark, medium_folder, odd_folder, name):
    for folder in (medium_folder, odd_folder):
        assert assert_same(getattr(trend_reports, name)(spark, folder), folder, getattr(trend_reports_sql, f"{name.upper()}_SQL")) > 0


def month(number: int, day: int = 1) -> datetime.date:
    return datetime.date(2000 + number // 12, number % 12 + 1, day)


def test_lagged_correlation_needs_the_same_day(spark):
    rng = random.Random(1)
    moves = [Decimal(rng.randint(1, 99)) for _ in range(60)]
    # Made-up series: pay repeats prices three months later, flat never moves; one fact lies on the 31st.
    rows = [("prices", month(at), value) for at, value in enumerate(moves)] + [("pay", month(at + 3), value) for at, value in enumerate(moves)]
    rows += [("flat", month(at), Decimal(5)) for at in range(60)] + [("late", datetime.date(2000, 1, 31), Decimal(1)), ("short", datetime.date(2000, 2, 28), Decimal(1))]
    pairs = [("prices", "pay"), ("pay", "prices"), ("prices", "flat"), ("late", "short"), ("none", "pay")]
    found = {tuple(row)[:3]: (row["matches"], row["correlation"]) for row in pair_trends.lead_lag(spark.createDataFrame(rows, FACT), spark.createDataFrame(pairs, PAIRS)).collect()}
    assert len(found) == 25 * len(pairs)
    assert found["prices", "pay", 3] == (60, pytest.approx(1.0))
    for lag in range(-12, 13):
        assert found["prices", "pay", lag][0] == found["pay", "prices", -lag][0]
        assert found["prices", "pay", lag][1] == pytest.approx(found["pay", "prices", -lag][1])
        assert found["prices", "flat", lag][1] is None
        assert found["late", "short", lag][0] == found["none", "pay", lag][0] == 0


def test_purchasing_power_ends_once_a_mean_wipes_out_a_side(spark):
    values = {2001: (2, 4), 2002: (-100, 5), 2004: (3, 3)}
    rows = [("prices", "pay", month(12 * (year - 2000)), year, Decimal(base), Decimal(other), Decimal(other - base)) for year, (base, other) in values.items()]
    gaps = spark.createDataFrame(rows, "base_key string, other_key string, date_id date, year int, inflation_rate decimal(18,6), wage_growth decimal(18,6), wage_minus_inflation decimal(19,6)")
    for unit, first in (("percent", pytest.approx(100 * 1.04 / 1.02)), ("Percent", None)):
        catalog = spark.createDataFrame([("prices", "percent"), ("pay", unit)], "series_key string, unit string")
        found = {row["year"]: row["real_index"] for row in pair_trends.real_terms_by_year(gaps, catalog).collect()}
        assert found == {2001: first, 2002: None, 2004: None}


def test_later_snapshots_leave_earlier_weeks_unchanged(spark, medium_folder):
    area = trend_reports.Landing(spark, medium_folder)
    usable, pairs = area.usable_snapshots(), trend_reports.pairs_of(spark, medium_folder)
    early = usable.where("modified_at < '2025-06-02 00:00:00'")
    whole, part = ({tuple(row) for row in refreshes.refresh_history(area.numeric(files), files, pairs).collect()} for files in (usable, early))
    last = max(row[0] for row in part)
    assert part and part == {row for row in whole if row[0] <= last}


def cheapest(gaps: list[int]) -> list[int]:
    """The ends of the best division, by trying all."""

    def cost(values: list[int]) -> int:
        middle = sorted(values)[len(values) // 2]
        return sum(abs(value - middle) for value in values)

    whole = cost(gaps)

    @cache
    def best(start: int) -> tuple[int, int, tuple[int, ...]]:
        if start == len(gaps):
            return 0, 0, ()
        ways = []
        for end in range(start + 12, len(gaps) + 1):
            rest = best(end)
            if rest[0] >= 0:
                ways.append((20 * cost(gaps[start:end]) + whole + rest[0], 1 + rest[1], (end, *rest[2])))
        return min(ways, default=(-1, 0, ()))

    return list(best(0)[2])


def test_steady_periods_match_a_search_of_all_divisions():
    rng = random.Random(4)
    divided = 0
    for _ in range(60):
        gaps = [level + rng.randint(-3, 3) for _ in range(rng.randint(1, 5)) for level in [rng.choice([-20, 0, 1, 15])] for _ in range(rng.randint(5, 25))]
        if rng.random() < 0.2:
            gaps = [7] * len(gaps)
        found = pair_trends.steady_periods(gaps)
        assert [end for _, end, _ in found] == (cheapest(gaps) if len(gaps) >= 24 else [len(gaps)])
        for start, end, level in found:
            values = sorted(gaps[start:end])
            assert level == values[(end - start) // 2] + values[(end - start - 1) // 2]
        divided += len(found) > 2
    assert divided > 5


def test_periods_cover_every_gap_once(spark, medium_folder):
    periods = trend_reports.gap_periods(spark, medium_folder)
    rows = trend_reports._gaps(spark, medium_folder)
    assert periods.agg(F.sum("observations")).first()[0] == rows.count()
    assert {row[0] for row in periods.where("period = 1").select("shift").collect()} == {None}


def test_seasons_of_a_made_up_series(spark):
    rows = [(key, month(at), Decimal(sign * (100 + 10 * (at % 12 == 11)))) for key, sign in (("up", 1), ("down", -1)) for at in range(48)] + [("up_sa", month(3), Decimal(99))]
    found = seasonality.seasonal_adjustment(spark.createDataFrame(rows, FACT)).collect()
    assert len(found) == 96
    for row in found:
        level = 100 + 10 / 12 if row["series_key"] == "up" else -100 - 10 / 12
        assert row["adjusted"] == pytest.approx(level)
        assert row["published_adjusted"] == (99 if (row["series_key"], row["date_id"]) == ("up", month(3)) else None)


def test_means_are_rounded_once_and_away_from_zero(spark):
    rows = [(Decimal("0.000001"), 2), (Decimal("-0.000001"), 2), (Decimal("0.000001"), 3), (Decimal("-10.000000"), 3), (None, 0)]
    found = spark.createDataFrame(rows, "total decimal(28,6), n bigint").select(rounded_mean(F.col("total"), F.col("n"), STORAGE_DECIMAL)).collect()
    assert [row[0] and str(row[0]) for row in found[:1] + found[1:2] + found[3:]] == ["0.000001", "-0.000001", "-3.333333", None]
    assert found[2][0] == 0


def test_long_dates(spark):
    texts = ["5 February 2025", "05 FEBRUARY 2025", "29 February 2025", "5 Feb 2025", "To be announced", "5 February 25", None]
    found = spark.createDataFrame([(text,) for text in texts], "text string").select(long_date(F.col("text"))).collect()
    assert [row[0] for row in found] == [datetime.date(2025, 2, 5)] * 2 + [None] * 5


def test_similar_series_are_the_same_in_many_blocks(spark, medium_folder):
    fact = trend_reports.star_of(spark, medium_folder).fact_series_values
    whole, cut = (sorted(map(tuple, similar_series.similar_series(fact, block_series=size).collect())) for size in (1000, 5))
    assert whole and cut == whole


def test_correlations_of_gappy_and_nearly_constant_rows():
    rng = np.random.default_rng(3)
    rows = np.round(rng.normal(size=(9, 80)), 2)
    rows[rng.random(rows.shape) < 0.2] = np.nan
    rows[0] = 0
    rows[1] = 5
    rows[2] = 1e6 + rng.integers(0, 2, 80)
    months, found = similar_series.correlations(rows, rows)
    for a in range(len(rows)):
        for b in range(len(rows)):
            shared = ~np.isnan(rows[a]) & ~np.isnan(rows[b])
            assert months[a, b] == shared.sum()
            if min(np.ptp(rows[a][shared]), np.ptp(rows[b][shared])) == 0:
                assert np.isnan(found[a, b])
            else:
                assert found[a, b] == pytest.approx(np.corrcoef(rows[a][shared], rows[b][shared])[0, 1], abs=1e-9)


def test_published_figures_are_parsed_once(spark):
    from monthwise.operators import published_facts

    records = spark.createDataFrame([("a", 1, 0, "2020", "1.5"), ("a", 1, 1, "2020 Q5", "2")], "series_key string, file_id long, record_no int, cell_1 string, cell_2 string").checkpoint()
    monthly = spark.createDataFrame([(1, datetime.date(2020, 1, 1), 1.0, 2)], "file_id long, date date, value double, record_no int").checkpoint()
    checked = published_facts.check_period_averages(records, monthly)
    assert checked._jdf.queryExecution().optimizedPlan().toString().count("inf(inity)") == 1
    assert [(row.period, row.months) for row in checked.collect()] == [("2020", 1)]
