"""Four-day sliding windows of bidder activity, updated incrementally from the live feed."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.arithmetic import sum_where
from gavel.functions.clock import WINDOW_SLOTS, time_to_slot, slot_start
from gavel.functions.moments import mean, moment_names, moment_sums, sample_stddev
from gavel.operators.windows import SLOT, explode_window_runs, aggregate_window_runs
from gavel.sources.commits import VersionedTable
from gavel.streaming.bids import BidStreamJob, to_signed_changelog

# Lateness is based on `received_at`, not a watermark, so it is independent of batch boundaries.
ALLOWED_DELAY = "1 HOUR"

_KEY = [SLOT, "name_hash", "username"]
_SUMS = moment_names("price")


class BidderWindows(BidStreamJob):
    """Maintains exact sums per bidder and half-hour slot by applying each batch's deltas.

    A new bid updates a single row, which is expanded into its 192 windows at read time. A bid
    superseded by an earlier message is retracted, since the two may differ in bidder or time.
    Batches never scan a bidder's bid history.
    """

    @cached_property
    def half_hours(self) -> VersionedTable:
        schema_ddl = """
            slot bigint, name_hash bigint, username string,
            price_count bigint, price_sum decimal(38,0), price_squares decimal(38,0)
        """
        return self.table("half_hours", schema_ddl, _KEY)

    @cached_property
    def lateness(self) -> VersionedTable:
        return self.table("lateness", "batch_id bigint, rows bigint, late_rows bigint")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = F.expr(
            f"received_at - bid_time > INTERVAL {ALLOWED_DELAY}"
        ).eqNullSafe(True)
        counts = batch_df.agg(
            F.count("*").alias("rows"), F.count_if(is_late).alias("late_rows")
        )
        self.lateness.write_batch(
            counts.withColumn("batch_id", F.lit(batch_id)), batch_id
        )

        changelog = to_signed_changelog(
            self.count_bids(batch_df.filter(~is_late), batch_id)
        )
        with_slot = changelog.withColumn(SLOT, time_to_slot("bid_time"))
        signed_sums = {name: F.expr(f"if(sign > 0, {name}, -{name})") for name in _SUMS}
        deltas = (
            with_slot.groupBy(*_KEY, "sign")
            .agg(*moment_sums("price"))
            .withColumns(signed_sums)
        )
        existing = self.half_hours.read_keys(with_slot.select(*_KEY), before=batch_id)
        grouped = existing.unionByName(deltas.drop("sign")).groupBy(*_KEY)
        sums = grouped.agg(*(F.sum(name).alias(name) for name in _SUMS))
        self.half_hours.write_batch(sums, batch_id)

    def result(self) -> DataFrame:
        sums = self.half_hours.read().filter(F.col("price_count") > 0)
        return explode_window_runs(
            aggregate_window_runs(sums, ["username"], WINDOW_SLOTS, _SUMS)
        ).select(
            "username",
            slot_start(F.col(SLOT)).alias("window_start"),
            F.col("price_count").alias("total_spend"),
            mean("price").alias("avg_bid_price"),
            sample_stddev("price").alias("std_bid_price"),
        )

    def late_rows(self) -> int:
        """Return the number of late rows dropped so far."""
        return self.lateness.read().select(sum_where("late_rows")).first()[0]
