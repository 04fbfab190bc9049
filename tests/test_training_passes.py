"""The 84 input features are expensive to compute and store, so jobs must avoid redundant passes."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from gavel.features.bidders import Direction
from gavel.features.dataset import (
    build_split_features,
    get_feature_config,
    materialize_dataset_pair,
    split_dataset,
)
from gavel.sources.schemas import BID_KEY
from gavel.sources.tables import read_snapshots
from gavel.training import queries


def test_dataset_pair_matches_directions_built_separately(spark, awkward_dir):
    snapshots, (primary, secondary) = read_snapshots(spark, awkward_dir), Direction
    dataset_pair = materialize_dataset_pair(
        build_split_features(*snapshots, primary, also=secondary), secondary
    )
    sort_keys = [(name, "ascending") for name in BID_KEY]
    for direction, paired_df in zip((primary, secondary), dataset_pair, strict=True):
        standalone_df = split_dataset(build_split_features(*snapshots, direction))
        actual, expected = (
            df.toArrow().sort_by(sort_keys).to_pylist()
            for df in (paired_df, standalone_df)
        )
        assert actual and actual == expected
        assert get_feature_config(paired_df) == get_feature_config(standalone_df)
