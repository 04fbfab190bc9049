"""DuckDB reference queries used to test the deterministic training queries."""

from gavel.features.dataset import INPUTS
from gavel.features.sql import WITH_BIDS, WITH_TRAILING

TRAINING_WEIGHTS = f"""{WITH_BIDS}
SELECT auction_id, price, final_bid::INT AS label,
       count(*) OVER () / (2 * count(*) OVER (PARTITION BY final_bid)) AS class_weight,
       2 * bin_price / nullif(max(bin_price) OVER (), 0) AS value_weight
FROM placed JOIN ranked USING (auction_id) WHERE split = 'train'
"""

STANDARDIZED_FEATURES = f"""{WITH_TRAILING}, cells AS (
    SELECT auction_id, price, split, unnest(range({len(INPUTS)})) AS place,
           unnest([{", ".join(f"coalesce({name}::DOUBLE, 0)" for name in INPUTS)}]) AS x
    FROM dataset
), scaling AS (
    SELECT place, avg(x) AS mean, if(min(x) < max(x), stddev_samp(x), NULL) AS deviation
    FROM cells WHERE split = 'train' GROUP BY place
)
SELECT auction_id, price, split,
       list(coalesce((x - mean) / deviation, 0) ORDER BY place) AS features
FROM cells JOIN scaling USING (place) GROUP BY ALL
"""
