"""Row-based features of a series: year-on-year change and rolling mean.

Both count rows, not months: after a missing month the change compares with
thirteen months back, and a repeated month counts as a row. Both features
share one window specification, so Spark sorts each series once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

YOY_LAG = 12
ROLLING_ROWS = 3


def series_window(partition_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*partition_by).orderBy(*order_by)


def yoy_change(value: Column, window: WindowSpec, lag: int = YOY_LAG) -> Column:
    """(value / base - 1) * 100 against the value ``lag`` rows earlier.

    Null for the first ``lag`` rows, for a zero base and for a NaN result;
    infinite results are kept.
    """
    base = F.lag(value, lag).over(window)
    change = (F.try_divide(value, F.when(base != 0, base)) - 1) * 100
    return F.when(~F.isnan(change), change)


def rolling_mean(value: Column, window: WindowSpec, rows: int = ROLLING_ROWS) -> Column:
    """Mean of this value and the ``rows - 1`` before it; null until the frame is full.

    Spark's ``avg`` would also average a partial frame, hence the count
    guard. A NaN mean (opposite infinities) is null.
    """
    frame = window.rowsBetween(-(rows - 1), Window.currentRow)
    mean = F.when(F.count(value).over(frame) == rows, F.avg(value).over(frame))
    return F.when(~F.isnan(mean), mean)


def with_features(
    rows: DataFrame,
    partition_by: Sequence[str] = ("series_key",),
    order_by: Sequence[str] = ("date", "record_no"),
    lag: int = YOY_LAG,
    window_rows: int = ROLLING_ROWS,
) -> DataFrame:
    """Add ``yoy_change`` and ``rolling_3m`` computed per partition in the given order."""
    window = series_window(partition_by, order_by)
    return rows.select(
        "*",
        yoy_change(F.col("value"), window, lag).alias("yoy_change"),
        rolling_mean(F.col("value"), window, window_rows).alias("rolling_3m"),
    )
