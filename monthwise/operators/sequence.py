"""Row-based features that stay balanced when one series holds most rows.

The features compare each row with rows a fixed number of positions earlier
in its series (ordered by date, then record order). A window partitioned by
series would put every row of a series in one task, so a series holding a
third of the data would run in a single task. Instead:

1. The rows are sorted globally on (group, order). Range partitioning splits
   a large group over many partitions, each sorted.
2. Each row gets its global position from its partition's offset plus its
   place inside the partition. The sorted, tagged rows are checkpointed to
   reliable storage first, so the positions are fixed and a lost executor
   recomputes nothing upstream.
3. A group's row number is its global position minus the group's first
   position (a map-side combined minimum per group).
4. Each row is sent to the positions that need it (itself, one and two rows
   later for the mean, twelve rows later for the change) and one aggregation
   keyed by (group, position) gathers the values. Positions are unique, so
   that shuffle spreads evenly whatever the group sizes.

When every group is small enough for one task, a plain window over the group
is cheaper; :func:`with_row_features` measures the largest group and picks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from monthwise.operators.features import ROLLING_ROWS, YOY_LAG, with_features
from monthwise.sources.storage import ensure_checkpoint_dir

# Largest group handled by one window task; beyond it rows are spread out.
MAX_WINDOW_GROUP_ROWS = 5_000_000

# Bits of monotonically_increasing_id that hold the position inside a partition.
_ROW_BITS = 33


def with_row_numbers(rows: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "row_no") -> DataFrame:
    """Add the 1-based position of each row within its group, in ``order``.

    No task ever holds a whole group. Ties in ``order`` are broken
    arbitrarily, so pass an order that is unique within a group.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    ordered = rows.orderBy(*group, *order).withColumn("_mid", F.monotonically_increasing_id())
    fixed = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    local = F.col("_mid") - F.shiftleft(part, _ROW_BITS)
    sizes = fixed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a bounded table, so broadcasting it is safe.
    offsets = sizes.select(
        "_part", (F.sum("_size").over(_all_before("_part")) - F.col("_size")).alias("_offset")
    )
    placed = fixed.join(F.broadcast(offsets), part == F.col("_part")).select(
        "*", (F.col("_offset") + local).alias("_pos")
    )
    firsts = placed.groupBy(*group).agg(F.min("_pos").alias("_first"))
    numbered = placed.join(firsts, list(group), "inner")
    return numbered.select(
        *rows.columns, (F.col("_pos") - F.col("_first") + 1).alias(name)
    )


def _all_before(column: str) -> WindowSpec:
    return Window.orderBy(column).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _yoy(value: Column, base: Column) -> Column:
    change = (F.try_divide(value, F.when(base != 0, base)) - 1) * 100
    return F.when(~F.isnan(change), change)


def spread_row_features(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    lag: int = YOY_LAG,
    window_rows: int = ROLLING_ROWS,
) -> DataFrame:
    """``yoy_change`` and ``rolling_3m`` without gathering any group in one task."""
    numbered = with_row_numbers(rows, group, order)
    payload = F.struct(*[F.col(c) for c in rows.columns])
    shifts = sorted({*range(window_rows), lag})
    sent = numbered.select(
        *group,
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("shift"), (F.col("row_no") + d).alias("target")) for d in shifts])
        ).alias("s"),
        "value",
        payload.alias("row"),
    ).select(
        *group,
        F.col("s.target").alias("target"),
        F.col("s.shift").alias("shift"),
        "value",
        F.when(F.col("s.shift") == 0, F.col("row")).alias("row"),
    )

    def at(shift: int) -> Column:
        return F.max(F.when(F.col("shift") == shift, F.col("value"))).alias(f"v{shift}")

    gathered = sent.groupBy(*group, "target").agg(
        F.max("row").alias("row"),
        F.count(F.when(F.col("shift") < window_rows, F.lit(1))).alias("filled"),
        *[at(d) for d in shifts],
    )
    # Oldest value first, as a running sum over the frame would add them.
    total = F.col(f"v{window_rows - 1}")
    for d in range(window_rows - 2, -1, -1):
        total = total + F.col(f"v{d}")
    mean = F.when(F.col("filled") == window_rows, total / window_rows)
    return gathered.where(F.col("row").isNotNull()).select(
        "row.*",
        _yoy(F.col("v0"), F.col(f"v{lag}")).alias("yoy_change"),
        F.when(~F.isnan(mean), mean).alias("rolling_3m"),
    )


def largest_group(rows: DataFrame, group: Sequence[str]) -> int:
    """Row count of the largest group; one small aggregate reaches the driver."""
    top = rows.groupBy(*group).count().agg(F.max("count")).first()[0]
    return int(top or 0)


def with_row_features(
    rows: DataFrame,
    group: Sequence[str] = ("series_key",),
    order: Sequence[str] = ("date", "record_no"),
    max_window_rows: int = MAX_WINDOW_GROUP_ROWS,
    size_bound: int | None = None,
) -> DataFrame:
    """Add ``yoy_change`` and ``rolling_3m`` per group, choosing the plan by size.

    Groups up to ``max_window_rows`` rows use one sorted window per group;
    otherwise :func:`spread_row_features` keeps every task bounded.
    ``size_bound``, a known upper bound on any group's rows (such as the
    record count of the largest file when each group is one file), saves
    the pass that measures the largest group.
    """
    if size_bound is not None and size_bound <= max_window_rows:
        return with_features(rows, group, order)
    if largest_group(rows, group) <= max_window_rows:
        return with_features(rows, group, order)
    return spread_row_features(rows, group, order)
