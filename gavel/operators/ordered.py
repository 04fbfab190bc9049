"""Running totals, row numbers and as-of joins over groups of any size.

A plain window sends an entire group to one task. These operators instead range-partition the rows
into buckets of roughly equal size, using boundaries sampled from the data. Each bucket is
aggregated, and the running totals of those few aggregates give each bucket its starting offset.
Hot keys and dense value ranges simply get more buckets. The boundaries affect only load balancing,
never the result.
"""

import itertools
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType

from gavel.functions.arithmetic import integer_divide, sum_where
from gavel.operators.sketches import coalesce_for_sketch
from gavel.session import shuffle_partitions

RANGE_BUCKET = "_slice"

_BUCKETS_PER_PARTITION = 8
_SAMPLES_PER_BUCKET = 16
_MIN_SLICE_ROWS = 256
_MAX_BUCKETS = 2**16
_MAX_SAMPLES = 2**18


class RangeBuckets:
    """Ascending ranges of the `order` columns that split `sample` into roughly equal buckets.

    `sample` is scanned once and can be any cheap DataFrame distributed like the rows to be
    bucketed. Its values are hashed into at most `_MAX_SAMPLES` groups, and one value is sampled per
    group. One boundary per bucket is then collected from the sorted samples.
    """

    def __init__(self, sample: DataFrame, order: Sequence[str]) -> None:
        max_buckets = min(
            _BUCKETS_PER_PARTITION * shuffle_partitions(sample.sparkSession),
            _MAX_BUCKETS,
        )
        sorted_samples = (
            coalesce_for_sketch(sample)
            .select(*order, F.xxhash64(*order).alias("_draw"))
            .groupBy(
                F.pmod(
                    "_draw", F.lit(min(_SAMPLES_PER_BUCKET * max_buckets, _MAX_SAMPLES))
                )
            )
            .agg(
                F.count("*").alias("_rows"),
                *(F.min_by(x, "_draw").alias(x) for x in order),
            )
            .agg(
                F.sort_array(F.collect_list(F.struct(*order))).alias("draws"),
                F.least(
                    integer_divide(sum_where("_rows"), _MIN_SLICE_ROWS),
                    F.lit(max_buckets),
                ).alias("slices"),
            )
        )
        bounds_sql = (
            "transform(sequence(0, slices - 1), n -> draws[n * size(draws) div slices])"
        )
        bounds = (
            sorted_samples.filter("slices > 1")
            .select(F.inline(F.expr(bounds_sql)))
            .collect()
        )
        self._lowest_values = [row.asDict() for row in bounds]
        self.order = list(order)
        self.count = max(1, len(bounds))

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add `RANGE_BUCKET`. Boundaries are literals, so retried tasks assign the same buckets."""
        key_schema = rows.select(*self.order).schema
        index = F.col("_found")
        search_df = rows.withColumns(
            {"_position": F.struct(*self.order), "_found": F.lit(0)}
        )
        # Unroll the binary search into one projection per step, since a lambda would not support
        # codegen. Each step embeds only the boundaries that it can compare against.
        stride = 2 ** (self.count - 1).bit_length()
        while stride > 1:
            midpoints = _array_literal(
                self._lowest_values[stride // 2 :: stride], key_schema
            )
            upper_half = F.when(
                F.get(midpoints, index) <= F.col("_position"), 1
            ).otherwise(0)
            search_df = search_df.withColumn("_found", 2 * index + upper_half)
            stride = stride // 2
        # `explode` prevents the optimizer from inlining all the steps when it traces a join key.
        return search_df.select(
            *rows.columns, F.explode(F.array(index)).alias(RANGE_BUCKET)
        )


def with_running_totals(
    rows: DataFrame,
    buckets: RangeBuckets,
    sums: Sequence[str],
    summary: DataFrame | None = None,
) -> DataFrame:
    """Add global running totals of integer columns, in the sort order of `buckets`.

    For each column `x` in `sums`, this adds `x_before`, the sum of the preceding rows (0 for the
    first), and `x_total`. Summing a column of ones gives row numbers. The order must have no ties.

    Per-bucket totals are collected first. This scans `rows` an extra time, unless `summary`
    provides a cheaper DataFrame with the same totals of `sums` in each `RANGE_BUCKET`.
    """
    bucketed = buckets.assign(rows)
    by_bucket = (bucketed if summary is None else summary).groupBy(RANGE_BUCKET)
    totals = {
        row[RANGE_BUCKET]: row
        for row in by_bucket.agg(*(sum_where(x).alias(x) for x in sums)).collect()
    }
    new_columns = {}
    for name in sums:
        bucket_sums = (
            totals[i][name] if i in totals else 0 for i in range(buckets.count)
        )
        *offsets, grand_total = itertools.accumulate(bucket_sums, initial=0)
        local_sum = F.zeroifnull(
            F.sum(name).over(_preceding_rows_window([RANGE_BUCKET], buckets.order))
        )
        new_columns[f"{name}_before"] = (
            F.get(_array_literal(offsets, LongType()), RANGE_BUCKET) + local_sum
        )
        new_columns[f"{name}_total"] = F.lit(grand_total).cast("long")
    return bucketed.withColumns(new_columns).drop(RANGE_BUCKET)


def with_running_totals_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add running totals within each group, with the same columns as `with_running_totals`.

    The number of groups is unbounded, so no totals are collected to the driver. For each column `x`
    in `maxima`, this adds `x_before`, the maximum of the preceding rows. `keys` must not be null.
    `rows` is scanned twice, and a third time unless `sample` is given to build the `RangeBuckets`.
    """
    bucketed = RangeBuckets(rows if sample is None else sample, [*keys, *order]).assign(
        rows
    )
    bucket_keys = [*keys, RANGE_BUCKET]
    group_window = Window.partitionBy(*keys)
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)

    def aggregate_over(window: WindowSpec, suffix: str) -> dict[str, Column]:
        return {
            name + suffix: agg_func(name).over(window)
            for name, agg_func in agg_funcs.items()
        }

    bucket_offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .withColumns(
            aggregate_over(_preceding_rows_window(keys, [RANGE_BUCKET]), "_before")
        )
        .withColumns({f"{name}_total": F.sum(name).over(group_window) for name in sums})
        .drop(*agg_funcs)
    )
    local_aggs = aggregate_over(_preceding_rows_window(bucket_keys, order), "_within")
    running_aggs = {
        f"{name}_before": F.zeroifnull(f"{name}_before")
        + F.zeroifnull(f"{name}_within")
        for name in sums
    } | {
        f"{name}_before": F.greatest(f"{name}_before", f"{name}_within")
        for name in maxima
    }
    # The window already partitions and sorts the rows, so a sort-merge join won't reshuffle them.
    joined = bucketed.withColumns(local_aggs).join(
        bucket_offsets.hint("merge"), bucket_keys
    )
    return joined.withColumns(running_aggs).drop(RANGE_BUCKET, *local_aggs)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    on: str,
    matched: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Join each left row to the same-key right row with the latest `on` at or before its own.

    Ties are broken by the greatest `ties` values. The match's `on` is returned as `matched`; it and
    the other right columns are null if there is no match. `keys` and `on` must not be null.

    Both sides are merged in order and the entire right row is forward-filled, so the work is linear
    and a null in the matched row is never filled from an older row.
    """
    payload = [name for name in right.columns if name not in (*keys, on)]
    tiebreakers = [*ties, *(name for name in payload if name not in ties)]
    candidates = right.select(
        *keys,
        on,
        F.lit(False).alias("_asks"),
        F.struct(on, *tiebreakers).alias("_match"),
    )
    unioned = left.withColumn("_asks", F.lit(True)).unionByName(
        candidates, allowMissingColumns=True
    )
    # Left rows with equal keys and `on` get the same match in any order, so a hash can safely
    # distribute them across buckets.
    unioned = unioned.withColumn("_spread", F.xxhash64(*left.columns))
    filled = with_running_totals_by_key(
        unioned, keys, [on, "_asks", "_spread"], maxima=["_match"]
    )
    match = F.col("_match_before")
    return filled.filter("_asks").select(
        *left.columns,
        match[on].alias(matched),
        *(match[name].alias(name) for name in payload),
    )


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _array_literal(values: list, element_type: DataType) -> Column:
    """Build an array literal from JSON, which takes one JVM call instead of one per value."""
    return F.from_json(F.lit(json.dumps(values, default=str)), ArrayType(element_type))
