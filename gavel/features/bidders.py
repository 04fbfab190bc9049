"""Bidder statistics over four-day sliding windows: bid timing, prices, bid count and wins.

Bids are pre-aggregated to exact sums per bidder and clock-aligned half-hour slot. The windows run
over those sums, which avoids skew: a bidder with a third of all bids costs no more than one who
bids twice an hour.
"""

from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.clock import WINDOW_SLOTS, time_to_slot, slot_start
from gavel.functions.moments import mean, moment_names, moment_sums, sample_stddev
from gavel.operators.joins import join_with_bounded_tasks
from gavel.operators.ordered import asof_join
from gavel.operators.windows import (
    SLOT,
    explode_window_runs,
    sliding_sum,
    aggregate_window_runs,
)

BIDDER_STAT_COLUMNS = [
    "avg_delta",
    "std_delta",
    "total_spend",
    "avg_bid_price",
    "std_bid_price",
    "wins",
]

_BIDDER_KEY = ["username"]
_SUM_COLUMNS = [*moment_names("delta"), *moment_names("price"), "wins"]


class Direction(StrEnum):
    """Direction of the four-day statistics window relative to a bid."""

    # The 192 half-hour slots before the bid's slot: only data available at bid time.
    TRAILING = "trailing"
    # The bid's slot and the next 191. `wins` then counts the bid itself if it is final, so
    # training on this direction leaks the label.
    FORWARD = "forward"

    def window_sum(self, column: str) -> Column:
        """Sum a column over this direction's window. Expects one row per bidder and `SLOT`."""
        start_offset = 0 if self is Direction.FORWARD else -WINDOW_SLOTS
        return sliding_sum(
            column, _BIDDER_KEY, start_offset, start_offset + WINDOW_SLOTS - 1
        )

    @property
    def prefix(self) -> str:
        """Column prefix that distinguishes this direction's statistics from another's."""
        return f"{self.value}_"


def aggregate_by_slot(bids: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the sums for `BIDDER_STAT_COLUMNS`, plus `extra_aggs`, per bidder and `SLOT`."""
    return bids.groupBy("username", time_to_slot("bid_time").alias(SLOT)).agg(
        *moment_sums("delta"),
        *moment_sums("price"),
        F.count_if("final_bid").alias("wins"),
        *extra_aggs,
    )


def is_after_first_slot() -> Column:
    """Return whether the bidder has an earlier slot. Expects one row per bidder and `SLOT`."""
    return F.lag(SLOT).over(Window.partitionBy(*_BIDDER_KEY).orderBy(SLOT)).isNotNull()


def with_bidder_stats(
    bids: DataFrame,
    direction: Direction,
    source_bids: DataFrame | None = None,
    also: Direction | None = None,
    **count_conditions: Column,
) -> DataFrame:
    """Add the `BIDDER_STAT_COLUMNS` to bids that have `delta` and `final_bid`.

    Trailing counts are 0 when there is no history. Forward statistics are all null in a bidder's
    first slot, because their first window starts after it. Each entry in `count_conditions` adds a
    column counting the bids in the window that match the condition.

    `source_bids` optionally gives the stored bids that `bids` derives from, used to size the join.
    `also` adds a second direction's statistics under its `prefix`, reusing the same sums and join.
    """
    slot_sums = aggregate_by_slot(
        bids, *(F.count_if(cond).alias(name) for name, cond in count_conditions.items())
    )
    totals = _window_totals(direction, [*_SUM_COLUMNS, *count_conditions])
    stat_exprs = [*_stat_columns(F.col("defined")), *count_conditions]
    if also is not None:
        totals += _window_totals(also, _SUM_COLUMNS, also.prefix)
        stat_exprs += _stat_columns(F.col(f"{also.prefix}defined"), also.prefix)
    stats = slot_sums.select("username", SLOT, *totals).select(
        "username", SLOT, *stat_exprs
    )
    # Including the slot in the join key spreads a high-volume bidder across partitions. Both sides
    # are shuffled, so adaptive query execution or salting can also split a single skewed slot.
    join_keys = ["username", SLOT]
    slot_column = {SLOT: time_to_slot("bid_time")}
    if source_bids is None:
        joined = bids.withColumns(slot_column).join(stats, join_keys, "left")
    else:
        joined = join_with_bounded_tasks(
            bids.withColumns(slot_column),
            stats,
            join_keys,
            like=source_bids.withColumns(slot_column),
        )
    return joined.select(*bids.columns, *stats.drop(*join_keys).columns)


def compute_window_stats(bids: DataFrame) -> DataFrame:
    """Compute `BIDDER_STAT_COLUMNS` per bidder and non-empty window, keyed by `window_start`."""
    runs = _find_window_runs(aggregate_by_slot(bids))
    windows = explode_window_runs(
        runs.select("username", "first_start", "last_start", *_stat_columns())
    )
    return windows.select(
        "username", slot_start(F.col(SLOT)).alias("window_start"), *BIDDER_STAT_COLUMNS
    )


def compute_distinct_window_stats(indexed_bids: DataFrame) -> DataFrame:
    """Compute `BIDDER_STAT_COLUMNS` per bidder and window, deduplicating windows of the same bids.

    `idx` is the index of the window's first bid; with `total_spend` it identifies the set of bids.
    """
    runs = _find_window_runs(
        aggregate_by_slot(indexed_bids, F.min("idx").alias("idx")), "idx"
    )
    return runs.select("username", "idx", *_stat_columns())


def attach_stored_stats(indexed_bids: DataFrame, stored_stats: DataFrame) -> DataFrame:
    """As-of join bids to the output of `compute_distinct_window_stats`.

    Each bid matches its bidder's latest row at or before its `idx`, recorded as `stats_idx`.
    """
    return asof_join(
        indexed_bids,
        stored_stats,
        _BIDDER_KEY,
        "idx",
        matched="stats_idx",
        ties=["total_spend"],
    )


def _find_window_runs(slot_sums: DataFrame, *min_columns: str) -> DataFrame:
    """Find runs of identical windows, limited to windows starting after the bidder's first bid."""
    return (
        aggregate_window_runs(
            slot_sums, _BIDDER_KEY, WINDOW_SLOTS, _SUM_COLUMNS, min_columns
        )
        .withColumn("first_start", F.greatest("first_start", F.col("first_slot") + 1))
        .filter("first_start <= last_start")
    )


def _window_totals(
    direction: Direction, sum_columns: list[str], prefix: str = ""
) -> list[Column]:
    is_defined = (
        is_after_first_slot() if direction is Direction.FORWARD else F.lit(True)
    )
    totals = {"defined": is_defined} | {
        name: direction.window_sum(name) for name in sum_columns
    }
    return [expr.alias(prefix + name) for name, expr in totals.items()]


def _stat_columns(is_defined: Column | None = None, prefix: str = "") -> list[Column]:
    stat_exprs = [
        mean(f"{prefix}delta"),
        sample_stddev(f"{prefix}delta"),
        F.col(f"{prefix}price_count"),
        mean(f"{prefix}price"),
        sample_stddev(f"{prefix}price"),
        F.col(f"{prefix}wins"),
    ]
    if is_defined is not None:
        stat_exprs = [F.when(is_defined, expr) for expr in stat_exprs]
    return [
        expr.alias(prefix + name)
        for name, expr in zip(BIDDER_STAT_COLUMNS, stat_exprs, strict=True)
    ]
