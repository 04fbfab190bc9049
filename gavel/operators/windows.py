"""Sliding time windows over data pre-aggregated to one row per key and time slot.

Pre-aggregation bounds the rows per key by the time range, even for hot keys: half-hour slots give
17,520 rows a year. None of these operators duplicates a row into every window that contains it, so
their cost is independent of the window size.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.session import shuffle_partitions

SLOT = "slot"


def sliding_sum(
    column: str, keys: Sequence[str], start_offset: int, end_offset: int
) -> Column:
    """Sum an exact numeric column over an inclusive range of offsets from the current row's slot.

    Spark recomputes a sliding frame for every row but updates an expanding frame incrementally, so
    this takes the difference of two cumulative sums.
    """
    slot_window = Window.partitionBy(*keys).orderBy(SLOT)

    def cumulative_sum(offset: int) -> Column:
        frame = slot_window.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum(column).over(frame), F.lit(0))

    return cumulative_sum(end_offset) - cumulative_sum(start_offset - 1)


def aggregate_window_runs(
    slots: DataFrame,
    keys: Sequence[str],
    width: int,
    sum_cols: Sequence[str],
    first_value_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the non-empty windows of `width` slots, returning one row per run.

    A run is a sequence of consecutive windows that contain the same slots, with start slots from
    `first_start` to `last_start`. Each row has the totals of the exact numeric `sum_cols`, the
    `first_value_cols` of the earliest slot in those windows, and `first_slot`, the key's earliest
    slot overall.

    A window's contents change only when a slot enters or exits it, so each slot is expanded into
    an entry event and an exit event, which are then aggregated with a running total.
    """
    entry_event = F.struct(
        (F.col(SLOT) - width + 1).alias("first_start"), F.lit(1).alias("_sign")
    )
    exit_event = F.struct(
        (F.col(SLOT) + 1).alias("first_start"), F.lit(-1).alias("_sign")
    )
    # An explicit count stops AQE coalescing partitions before `explode_window_runs` expands them.
    repartitioned = slots.repartition(shuffle_partitions(slots.sparkSession), *keys)
    events = repartitioned.select("*", F.inline(F.array(entry_event, exit_event)))

    sign = F.col("_sign")
    asc_window = Window.partitionBy(*keys).orderBy("first_start", "_sign")
    running_frame = asc_window.rowsBetween(Window.unboundedPreceding, 0)
    desc_window = Window.partitionBy(*keys).orderBy(
        F.desc("first_start"), F.desc("_sign")
    )
    lookahead_frame = desc_window.rowsBetween(Window.unboundedPreceding, -1)

    def apply_sign(name: str) -> Column:
        return F.when(sign > 0, F.col(name)).otherwise(-F.col(name))

    def get_next_exit_value(name: str) -> Column:
        return F.last(F.when(sign < 0, F.col(name)), ignorenulls=True).over(
            lookahead_frame
        )

    runs = events.select(
        *keys,
        "first_start",
        (F.lead("first_start").over(asc_window) - 1).alias("last_start"),
        F.min(SLOT).over(running_frame).alias("first_slot"),
        F.sum(sign).over(running_frame).alias("_held"),
        *(F.sum(apply_sign(name)).over(running_frame).alias(name) for name in sum_cols),
        *(get_next_exit_value(name).alias(name) for name in first_value_cols),
    )
    return runs.filter("_held > 0 AND first_start <= last_start").drop("_held")


def explode_window_runs(runs: DataFrame) -> DataFrame:
    """Explode runs into one row per window, with `SLOT` set to the window's start slot."""
    start_slots = F.explode(F.sequence("first_start", "last_start"))
    return runs.withColumn(SLOT, start_slots).drop(
        "first_start", "last_start", "first_slot"
    )


def merge_windows(
    slots: DataFrame, width: int, merge_fns: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Compute non-invertible aggregates, returning one row per non-empty window of `width` slots.

    `merge_fns` maps each column to the aggregate that combines it, such as a sketch union. Time is
    split into tiles (tumbling windows) of `width` slots. Every sliding window is then a suffix of
    one tile plus a prefix of the next, and all of these come from one pass over each tile in each
    direction.
    """
    slot = F.col(SLOT)
    tile_start = slot - F.pmod(slot, F.lit(width))
    asc_window = Window.partitionBy("_tile").orderBy(slot)
    desc_window = Window.partitionBy("_tile").orderBy(slot.desc())
    previous_slot = F.coalesce(F.lag(slot).over(asc_window), F.col("_tile") - 1)
    next_slot = F.coalesce(F.lead(slot).over(asc_window), F.col("_tile") + width - 1)

    def build_partial_agg(
        first_start: Column, last_start: Column, window_spec
    ) -> Column:
        merged = (
            merge(name).over(window_spec).alias(name)
            for name, merge in merge_fns.items()
        )
        return F.struct(
            first_start.alias("first_start"), last_start.alias("last_start"), *merged
        )

    suffix_agg = build_partial_agg(previous_slot + 1, slot, desc_window)
    prefix_agg = build_partial_agg(slot - width + 1, next_slot - width, asc_window)
    partial_aggs = (
        slots.withColumn("_tile", tile_start)
        .select(F.array(suffix_agg, prefix_agg).alias("_pieces"))
        .select(F.inline("_pieces"))
        .filter("first_start <= last_start")
    )
    windows = explode_window_runs(partial_aggs).groupBy(SLOT)
    return windows.agg(*(merge(name).alias(name) for name, merge in merge_fns.items()))
