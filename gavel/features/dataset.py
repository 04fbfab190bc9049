"""Build the feature table and the 84 model inputs.

Every row keeps its key, `auction_id` and `price`, so inputs, labels and scores are joined by key
and never by their position in a file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.features.auctions import (
    DEFAULT_PERIODS,
    CYCLICAL_START_COLUMNS,
    TERM_COLUMNS,
    Periods,
    with_context,
)
from gavel.features.bidders import BIDDER_STAT_COLUMNS, Direction, with_bidder_stats
from gavel.features.bids import (
    bid_features,
    build_complete_blocks,
    build_block_features,
    is_last_block,
    get_bid_count,
)
from gavel.features.splits import SPLITS, filter_splits, with_split
from gavel.functions.wide import in_short_methods
from gavel.operators.blocks import BLOCK, with_lags
from gavel.sources.schemas import AUCTIONS, BID_KEY, BIDS
from gavel.sources.scratch import Scratch, materialize

LABEL = "final_bid"

# Each input sequence contains the current bid (step 0) and the eight preceding bids.
SEQUENCE_LENGTH = 9
STEP_FEATURES = ["prior_bid_dist", "delta", *BIDDER_STAT_COLUMNS]
SEQUENCE_INPUTS = [
    f"{name}_{step}" for step in range(SEQUENCE_LENGTH) for name in STEP_FEATURES
]
CONTEXT_INPUTS = ["price", *TERM_COLUMNS, *CYCLICAL_START_COLUMNS]
INPUTS = [*SEQUENCE_INPUTS, *CONTEXT_INPUTS]

FEATURE_TABLE_COLUMNS = [
    *BIDS.names,
    "delta",
    "prior_bid_dist",
    LABEL,
    *BIDDER_STAT_COLUMNS,
    *AUCTIONS.names[1:],
    *CYCLICAL_START_COLUMNS,
]
DATASET_COLUMNS = [
    *BID_KEY,
    "split",
    *SEQUENCE_INPUTS,
    *TERM_COLUMNS,
    *CYCLICAL_START_COLUMNS,
    LABEL,
]


def build_features(
    auctions: DataFrame,
    bids: DataFrame,
    direction: Direction,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Build one row per bid of a complete auction, with at least the `FEATURE_TABLE_COLUMNS`.

    Extra columns in `auctions` are passed through to the bids.
    """
    return _finalize_features(
        bid_features(with_context(auctions, periods), bids), bids, direction, periods
    )


def build_split_features(
    auctions: DataFrame,
    bids: DataFrame,
    direction: Direction,
    periods: Periods = DEFAULT_PERIODS,
    also: Direction | None = None,
) -> DataFrame:
    """Build the same features as `build_features`, plus each auction's split and rank.

    Warm-up auctions are retained because they supply the history for the first training bids.
    `also` adds statistics for a second window direction, for use by `materialize_dataset_pair`.
    """
    with Scratch(bids.sparkSession, "blocks") as scratch:
        blocks = scratch.keep(
            build_complete_blocks(with_context(auctions, periods), bids)
        )
        ranked_blocks = materialize(
            with_split(blocks, BLOCK, is_last=is_last_block()), "ranked-blocks"
        )
    return _finalize_features(
        build_block_features(ranked_blocks, bids), bids, direction, periods, also
    )


def get_feature_config(df: DataFrame) -> dict:
    """Return the `direction` and `periods` used to build the features, or an empty dict if unknown.

    They are stored in the label column's metadata, which propagates to derived DataFrames and
    Parquet files.
    """
    return df.schema[LABEL].metadata


def with_lag_features(features: DataFrame) -> DataFrame:
    """Replace `STEP_FEATURES` with the lagged `SEQUENCE_INPUTS`; steps before bid 1 are null."""
    # Sort by split before adding the lag columns, so the writer need not sort the wider rows.
    sort_columns = ["split"] if "split" in features.columns else []
    bid_count = get_bid_count(features)
    lagged = with_lags(
        features,
        ["auction_id"],
        "bid_no",
        STEP_FEATURES,
        SEQUENCE_LENGTH - 1,
        bid_count,
        sort_columns,
    )
    return lagged.withColumnsRenamed({name: f"{name}_0" for name in STEP_FEATURES})


def split_dataset(features: DataFrame, splits: Sequence[str] = SPLITS) -> DataFrame:
    """Return the `DATASET_COLUMNS` for the given splits, plus `bid_time` for score breakdowns."""
    return with_lag_features(filter_splits(features, *splits)).select(
        *DATASET_COLUMNS, "bid_time"
    )


def materialize_dataset(
    features: DataFrame, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Return `split_dataset` backed by a scratch table, for reuse across a few passes.

    The table omits the lag columns: recomputing them costs about as much as reading them, and much
    less than writing them.
    """
    return split_dataset(_materialize_without_lags(features, splits), splits)


def materialize_dataset_pair(
    features: DataFrame, also: Direction, splits: Sequence[str] = SPLITS
) -> tuple[DataFrame, DataFrame]:
    """Return `materialize_dataset` results for the primary direction and `also`, from one table."""
    rename_map = {also.prefix + name: name for name in BIDDER_STAT_COLUMNS}
    primary_df = _materialize_without_lags(features, splits, *rename_map)
    config = get_feature_config(primary_df) | {"direction": also.value}
    secondary_df = (
        primary_df.drop(*BIDDER_STAT_COLUMNS)
        .withColumnsRenamed(rename_map)
        .withMetadata(LABEL, config)
    )
    return split_dataset(primary_df, splits), split_dataset(secondary_df, splits)


def as_tensors(dataset: DataFrame) -> DataFrame:
    """Pack the inputs into a 9x8 `sequence` and a 12-element `context`, with a 0/1 `label`."""

    def to_double_array(names: list[str]) -> Column:
        return F.expr(f"array({', '.join(f'double({name})' for name in names)})")

    steps = [
        to_double_array([f"{name}_{step}" for name in STEP_FEATURES])
        for step in range(SEQUENCE_LENGTH)
    ]
    return dataset.select(
        *BID_KEY,
        "split",
        F.array(*steps).alias("sequence"),
        to_double_array(CONTEXT_INPUTS).alias("context"),
        F.expr(in_short_methods(f"int({LABEL})")).alias("label"),
    )


def _materialize_without_lags(
    features: DataFrame, splits: Sequence[str], *extra_columns: str
) -> DataFrame:
    columns = [
        *BID_KEY,
        "split",
        "bid_no",
        *STEP_FEATURES,
        *TERM_COLUMNS,
        *CYCLICAL_START_COLUMNS,
        LABEL,
        *extra_columns,
    ]
    return materialize(
        filter_splits(features, *splits).select(*columns, "bid_time"), "features"
    )


def _finalize_features(
    bids: DataFrame,
    source_bids: DataFrame,
    direction: Direction,
    periods: Periods,
    also: Direction | None = None,
) -> DataFrame:
    config = {"direction": direction.value, "periods": list(periods)}
    return with_bidder_stats(bids, direction, source_bids, also).withMetadata(
        LABEL, config
    )
