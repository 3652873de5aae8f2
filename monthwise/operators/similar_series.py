"""Find the series that move most like each other.

Correlations of all series with each other come from products of matrices with one
row for each series. Series are dealt into blocks, and a task takes two blocks at a
time and keeps only each series' best partners, so no pair leaves its task unranked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from monthwise.sources.storage import ensure_checkpoint_dir

PARTNERS = 10
MIN_MONTHS = 60
#: A task holds a few matrices of so many rows and columns, 8 MB each.
BLOCK_SERIES = 1000
_BEST = "series_key string, similar_key string, months bigint, correlation double"


def monthly_movements(fact: DataFrame) -> DataFrame:
    """The change of each monthly value against the calendar month before, where both exist."""
    monthly = fact.where((F.dayofmonth("date_id") == 1) & F.col("value").isNotNull())
    month = (12 * F.year("date_id") + F.month("date_id")).cast("int")
    before = F.lag(F.struct("month", "value")).over(Window.partitionBy("series_key").orderBy("month"))
    moved = monthly.select("series_key", month.alias("month"), "value").withColumn("before", before).where("before.month = month - 1")
    return moved.select("series_key", "month", (F.col("value") - F.col("before.value")).cast("double").alias("movement"))


def similar_series(fact: DataFrame, partners: int = PARTNERS, min_months: int = MIN_MONTHS, block_series: int = BLOCK_SERIES) -> DataFrame:
    """For each series, the others whose monthly movements correlate most with its own.

    ``months`` counts the months in which both move; below ``min_months``, or if one
    side's movements are all equal, a pair has no correlation. Correlations are rounded
    to 12 places, and equal ones go to the smaller key.
    """
    ensure_checkpoint_dir(fact.sparkSession)
    moved = F.sort_array(F.collect_list(F.struct("month", "movement")))
    series = monthly_movements(fact).groupBy("series_key").agg(moved.alias("moved")).where(F.size("moved") >= min_months).checkpoint()
    blocks = series.count() // block_series + 1
    dealt = series.select(
        "series_key", F.col("moved.month").alias("months"), F.col("moved.movement").alias("movements"), F.pmod(F.xxhash64("series_key"), F.lit(blocks)).alias("block"),
    ).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def best(pair: tuple[pa.Scalar, pa.Scalar], table: pa.Table) -> pa.Table:
        table = table.sort_by("series_key")
        keys, block = np.array(table.column("series_key").to_pylist(), object), table.column("block").to_numpy()
        moves = _dense(table.column("months").combine_chunks(), table.column("movements").combine_chunks())
        left, right = (np.flatnonzero(block == number.as_py()) for number in pair)
        meetings = [(left, right), (right, left)][: 1 + (pair[0] != pair[1])]
        return pa.concat_tables([_best_partners(keys, moves, *sides, partners, min_months) for sides in meetings])

    ranked = dealt.groupBy(F.least("block", "other"), F.greatest("block", "other")).applyInArrow(best, _BEST)
    rank = F.row_number().over(Window.partitionBy("series_key").orderBy(F.desc("correlation"), "similar_key"))
    return ranked.withColumn("rank", rank).where(F.col("rank") <= partners).select("series_key", "similar_key", "rank", "months", "correlation")


def correlations(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shared months and correlation of each row of ``a`` with each of ``b``; NaN marks missing months and undefined results."""
    in_a, in_b = (~np.isnan(side) * 1.0 for side in (a, b))
    x, y = (np.nan_to_num(side) for side in (a, b))
    months = in_a @ in_b.T
    sum_x, sum_y = x @ in_b.T, in_a @ y.T
    squares_x, squares_y = months * ((x * x) @ in_b.T), months * (in_a @ (y * y).T)
    spread_x, spread_y = squares_x - sum_x**2, squares_y - sum_y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (months * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x) / np.sqrt(spread_y)
    found[(squares_x == 0) | (squares_y == 0)] = np.nan
    # Where nearly all of a sum of squares cancels out, the few pairs concerned are worked out one by one.
    close = (squares_x > 0) & (squares_y > 0) & ((spread_x <= 1e-6 * squares_x) | (spread_y <= 1e-6 * squares_y))
    for row, other in np.argwhere(close):
        shared = ~np.isnan(a[row]) & ~np.isnan(b[other])
        pair = a[row][shared], b[other][shared]
        found[row, other] = np.nan if min(np.ptp(side) for side in pair) == 0 else np.corrcoef(*[side - side[0] for side in pair])[0, 1]
    return months.astype(np.int64), np.clip(found, -1, 1)


def _dense(months: pa.ListArray, movements: pa.ListArray) -> np.ndarray:
    """One row for each series and one column for each month that occurs, centred and NaN where missing."""
    known, column = np.unique(months.flatten().to_numpy(), return_inverse=True)
    dense = np.full((len(months), len(known)), np.nan)
    dense[np.repeat(np.arange(len(months)), months.value_lengths().to_numpy()), column] = movements.flatten().to_numpy()
    return dense - np.nanmedian(dense, axis=1, keepdims=True)


def _best_partners(keys: np.ndarray, moves: np.ndarray, rows: np.ndarray, others: np.ndarray, partners: int, min_months: int) -> pa.Table:
    """The best partners in ``others`` for each of ``rows``; keys are in order, so a stable sort settles ties."""
    months, found = correlations(moves[rows], moves[others])
    usable = (months >= min_months) & ~np.isnan(found) & (rows[:, None] != others)
    found = np.round(found, 12)
    order = np.argsort(np.where(usable, -found, np.inf), axis=1, kind="stable")[:, :partners]
    row, place = np.nonzero(np.take_along_axis(usable, order, 1))
    other = order[row, place]
    return pa.table({"series_key": pa.array(keys[rows[row]], pa.string()), "similar_key": pa.array(keys[others[other]], pa.string()), "months": months[row, other], "correlation": found[row, other]})
