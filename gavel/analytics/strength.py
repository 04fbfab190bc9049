"""Bidder strength ratings: wins adjusted for opponent strength.

Each auction is modelled as a contest in which a bidder's win probability is proportional to their
strength. The update is the minorise-maximise (MM) step for that model (Hunter, 2004), with a prior
of one pseudo-win and one unit of exposure to keep every strength positive and finite.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators.joins import SALT, KeySalter
from gavel.sources.scratch import cached, keeping_only_result, materialize

ITERATIONS = 20

_CHECKPOINT_INTERVAL = 2
_ROWS_PER_PARTITION = 5_000_000


@keeping_only_result
def rate_bidders(entries: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Compute each bidder's `auctions`, `wins` and `strength`.

    `entries` is the output of `aggregate_complete_bids` by username. Each iteration aggregates it
    once by auction and once by bidder, which avoids a pairwise self-join of bidders.
    """
    entries = materialize(entries.select("auction_id", "username", "wins"), "entries")
    wins = F.sum("wins")
    with _prepare_salted_join(
        entries, "auction_id"
    ) as join_on_auction, _prepare_salted_join(entries, "username") as join_on_username:
        rated_entries = entries.withColumn("strength", F.lit(1.0))
        for iteration in range(1, iterations + 1):
            auction_totals = rated_entries.groupBy("auction_id").agg(
                F.sum("strength").alias("field")
            )
            by_bidder = join_on_auction(auction_totals).groupBy("username")
            ratings = by_bidder.agg(
                F.count("*").alias("auctions"),
                wins.alias("wins"),
                ((1 + wins) / (1 + F.sum(1 / F.col("field")))).alias("strength"),
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < iterations:
                ratings = materialize(ratings, "ratings")
            rated_entries = join_on_username(ratings.select("username", "strength"))
        return materialize(ratings, "ratings")


@contextmanager
def _prepare_salted_join(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins a lookup to `rows`, which are salted, shuffled and sorted once."""
    spark = rows.sparkSession
    salter = KeySalter(rows, [key])
    join_keys = [key, SALT]
    # AQE does not coalesce cached partitions, so set the partition count explicitly.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, rows.count() // _ROWS_PER_PARTITION
    )
    salted_df = salter.spread(rows).repartition(num_partitions, *join_keys)
    with cached(salted_df.sortWithinPartitions(*join_keys)) as sorted_df:
        yield lambda lookup: sorted_df.join(
            salter.copy(lookup).hint("merge"), join_keys
        )
