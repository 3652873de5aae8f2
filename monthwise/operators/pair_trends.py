"""How the two series of a pair relate over time: delays, yearly purchasing power, and periods with a steady gap."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthwise.functions.numbers import rounded_mean
from monthwise.operators.analysis import PAIR_KEY, distinct_pairs

MAX_LAG = 12
MIN_MATCHES = 24
_BLOCK = MAX_LAG

#: Fewest months of a period, and the share of a pair's undivided cost that each period adds.
PERIOD_MONTHS = 12
PERIOD_COST = 20


def lead_lag(fact: DataFrame, comparison_pairs: DataFrame) -> DataFrame:
    """Per pair and lag of -12 to 12 months, how the other series correlates with the base that many months before.

    Facts match on the same day of the month, exactly ``lag`` calendar months apart.
    Each base fact goes to the three year-long blocks that its matches can lie in, so
    the shuffle carries it three times, not once for each lag. A correlation needs 24
    matches and two values that vary.
    """
    pairs = distinct_pairs(comparison_pairs)
    facts = fact.where(F.col("value").isNotNull()).select(
        "series_key", (12 * F.year("date_id") + F.month("date_id")).alias("month"), F.dayofmonth("date_id").alias("day"), F.col("value").cast("double").alias("value")
    )
    block = F.floor(F.col("month") / _BLOCK)
    base = facts.join(pairs, facts["series_key"] == pairs["base_key"]).select(
        *PAIR_KEY, "day", F.explode(F.sequence(block - 1, block + 1)).alias("block"), F.col("month").alias("base_month"), F.col("value").alias("base_value")
    )
    other = facts.join(pairs, facts["series_key"] == pairs["other_key"]).select(*PAIR_KEY, "day", block.alias("block"), "month", "value")
    lag = (F.col("month") - F.col("base_month")).cast("int")
    matched = base.join(other, [*PAIR_KEY, "day", "block"]).withColumn("lag", lag).where(F.abs("lag") <= MAX_LAG)
    varies = (F.min("value") < F.max("value")) & (F.min("base_value") < F.max("base_value"))
    # Spark's own correlation fails on a constant side, where this gives null.
    correlation = F.try_divide(F.covar_pop("base_value", "value"), F.stddev_pop("base_value") * F.stddev_pop("value"))
    measured = matched.groupBy(*PAIR_KEY, "lag").agg(
        F.count(F.lit(1)).alias("matches"), F.when((F.count(F.lit(1)) >= MIN_MATCHES) & varies, correlation).alias("correlation")
    )
    lags = pairs.withColumn("lag", F.explode(F.sequence(F.lit(-MAX_LAG), F.lit(MAX_LAG))))
    return lags.join(measured, [*PAIR_KEY, "lag"], "left").select(*PAIR_KEY, "lag", F.coalesce("matches", F.lit(0)).alias("matches"), "correlation")


def real_terms_by_year(gaps: DataFrame, series_catalog: DataFrame) -> DataFrame:
    """Per pair and year, the average gap, its spread, and what pay buys against the time before the first year.

    The index multiplies yearly growth of pay over prices, so both series must be
    percentages. A year with a mean of -100 or less wipes one side out; from then on
    there is no index.
    """
    means = {"mean_inflation": "inflation_rate", "mean_wage_growth": "wage_growth", "mean_gap": "wage_minus_inflation"}
    years = gaps.groupBy(*PAIR_KEY, "year").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count(F.when(F.col("wage_minus_inflation") < 0, 1)).alias("behind"),
        *[rounded_mean(F.sum(column), F.count(column), gaps.schema[column].dataType).alias(name) for name, column in means.items()],
        F.when(F.count(F.lit(1)) > 1, F.stddev_samp(F.col("wage_minus_inflation").cast("double"))).alias("gap_stddev"),
    )
    percent = series_catalog.where(F.col("unit") == "percent").select("series_key").distinct()
    for side in PAIR_KEY:
        keys = percent.select(F.col("series_key").alias(side), F.lit(True).alias(f"{side}_percent"))
        years = years.join(keys, side, "left")
    so_far = Window.partitionBy(*PAIR_KEY).orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lost = F.max((F.col("mean_inflation") <= -100) | (F.col("mean_wage_growth") <= -100)).over(so_far)
    growth = F.try_divide(1 + F.col("mean_wage_growth").cast("double") / 100, 1 + F.col("mean_inflation").cast("double") / 100)
    index = F.when(F.col("base_key_percent") & F.col("other_key_percent") & ~lost, 100 * F.product(growth).over(so_far))
    return years.select(*PAIR_KEY, "year", "observations", "behind", *means, "gap_stddev", index.alias("real_index"))


def gap_periods(gaps: DataFrame) -> DataFrame:
    """Each pair's months divided into periods around a steady gap, at the least cost.

    A period costs the distances of its gaps from their median, and a twentieth of the
    undivided pair's cost. Costs are whole numbers, so equal ones are found equal. Of
    equal divisions the one with fewest periods counts, then the one that ends its
    periods earliest. A pair's months, one number each, are divided in one task.
    """
    gap = (F.col("wage_minus_inflation") * 1_000_000).cast("bigint")
    months = gaps.groupBy(*PAIR_KEY).agg(F.sort_array(F.collect_list(F.struct("date_id", gap.alias("gap")))).alias("months"))

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            divided = [steady_periods(values) for values in batch.column("gaps").to_pylist()]
            periods = pa.array([[{"first": a, "last": b - 1, "level": level} for a, b, level in found] for found in divided], pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("level", pa.int64())])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], periods], [*PAIR_KEY, "dates", "periods"])

    wide = months.select(*PAIR_KEY, F.col("months.date_id").alias("dates"), F.col("months.gap").alias("gaps"))
    found = wide.mapInArrow(divide, "base_key string, other_key string, dates array<date>, periods array<struct<first:int,last:int,level:bigint>>")
    period = found.select(*PAIR_KEY, "dates", F.posexplode("periods").alias("place", "now"), F.when(F.col("place") > 0, F.get("periods", F.col("place") - 1)["level"]).alias("before"))

    def in_points(doubled: Column, precision: int) -> Column:
        return (doubled.cast("decimal(20,0)") * F.lit("0.0000005").cast("decimal(8,7)")).cast(f"decimal({precision},7)")

    return period.select(
        *PAIR_KEY, (F.col("place") + 1).alias("period"), F.get("dates", F.col("now.first")).alias("first_date"), F.get("dates", F.col("now.last")).alias("last_date"),
        (F.col("now.last") - F.col("now.first") + 1).cast("bigint").alias("observations"), in_points(F.col("now.level"), 20).alias("level"), in_points(F.col("now.level") - F.col("before"), 21).alias("shift"),
    )


def steady_periods(gaps: list[int]) -> list[tuple[int, int, int]]:
    """Start, end and doubled median of each period of the cheapest division."""
    size = len(gaps)
    whole, middle = _costs(gaps, 0)[size]
    if size < 2 * PERIOD_MONTHS:
        return [(0, size, middle)]
    # Cheapest way to divide the months from each place on: cost, periods, end and level of the first one.
    best: list[tuple[int, int, int, int] | None] = [None] * size + [(0, 0, size, 0)]
    for start in range(size - PERIOD_MONTHS, -1, -1):
        for end, (cost, level) in _costs(gaps, start).items():
            if end - start >= PERIOD_MONTHS and (rest := best[end]) is not None:
                way = PERIOD_COST * cost + whole + rest[0], rest[1] + 1, end, level
                if best[start] is None or way < best[start]:
                    best[start] = way
    periods, start = [], 0
    while start < size:
        _, _, end, level = best[start]
        periods.append((start, end, level))
        start = end
    return periods


def _costs(gaps: list[int], start: int) -> dict[int, tuple[int, int]]:
    """For each end, the distances of the gaps from their median, summed up, and the doubled median."""
    ordered: list[int] = []
    low = high = 0  # sums of the smaller and the larger half; a middle value is in neither
    found = {}
    for end in range(start, len(gaps)):
        value, half = gaps[end], len(ordered) // 2
        if len(ordered) % 2:
            middle = ordered[half]
            low, high = low + min(middle, value), high + max(middle, value)
        elif ordered:
            left, right = ordered[half - 1], ordered[half]
            if value < left:
                low += value - left
            elif value > right:
                high += value - right
        ordered.insert(bisect_left(ordered, value), value)
        half = len(ordered) // 2
        found[end + 1] = high - low, ordered[half] + ordered[half if len(ordered) % 2 else half - 1]
    return found
