"""Training weights, standardized features and model experiments on a data directory's snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.features.bidders import Direction
from gavel.features.dataset import (
    LABEL,
    build_split_features,
    materialize_dataset,
    materialize_dataset_pair,
    split_dataset,
    with_lag_features,
)
from gavel.features.splits import SPLITS, TEST, TRAIN, VAL, filter_splits, rank_auctions
from gavel.operators.joins import hot_key_condition, salted_join
from gavel.sources.schemas import BID_KEY
from gavel.sources.scratch import Scratch, materialize, create_scratch_dir
from gavel.sources.tables import read_snapshots, write_table


def _build_features(
    spark: SparkSession, data_dir: str, also: Direction | None = None
) -> DataFrame:
    return build_split_features(
        *read_snapshots(spark, data_dir), Direction.TRAILING, also=also
    )
