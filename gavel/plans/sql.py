"""DuckDB reference SQL for the deterministic batch jobs, used for expected results in tests."""

from gavel.evaluation.sql import SPECIFICITY, WITH_SWEEP
from gavel.features.dataset import FEATURE_TABLE_COLUMNS
from gavel.features.sql import (
    AUCTION_SPLITS,
    STATISTIC_NAMES,
    WITH_FORWARD,
    WITH_TRAILING,
    WITH_WINDOWS,
)
from gavel.functions.sql import to_cents, parsed
from gavel.sources.schemas import SOURCE_AUCTIONS

# Defines the `new_auctions` and `new_bids` CTEs, extracted from the collector's tables.
WITH_EXTRACT = f"""
WITH new_auctions AS (
    SELECT id AS auction_id, start_time, {to_cents("buy_it_now_price")} AS bin_price,
           {to_cents("a.no_jumper_limit")} AS no_jumper_limit, exchangeable, one_per_user, no_re_entry,
           is_bindolence, percent_off, auction_end AS end_time
    FROM source_auctions a WHERE buy_it_now_price >= 0 AND a.no_jumper_limit >= 0
), new_bids AS (
    SELECT auction_id, {to_cents("b.price")} AS price, bid_time, username, b.price AS dollars
    FROM source_bids b WHERE b.price >= 0 AND bid_time > TIMESTAMP '2023-01-01 07:00:00'
)"""

EXTRACT_SNAPSHOT = f"""{WITH_EXTRACT}
SELECT 'auction' AS kind, * FROM new_auctions
UNION ALL BY NAME SELECT 'bid' AS kind, * EXCLUDE dollars FROM new_bids
"""

REFRESH_SNAPSHOT = f"""{WITH_EXTRACT}, merged_auctions AS (
    SELECT * EXCLUDE age, CASE WHEN count(*) OVER (PARTITION BY auction_id) = 2 THEN 'replaced'
                               WHEN age = 0 THEN 'added' ELSE 'kept' END AS origin
    FROM (SELECT *, 0 AS age FROM new_auctions UNION ALL BY NAME SELECT *, 1 AS age FROM auctions)
    QUALIFY age = min(age) OVER (PARTITION BY auction_id)
), merged_bids AS (
    FROM (FROM new_bids UNION ALL BY NAME FROM bids)
    QUALIFY row_number() OVER (PARTITION BY auction_id, price ORDER BY dollars NULLS LAST) = 1
)
SELECT a.*, count(price) AS entries, max(price) AS max_price, arg_max(username, price) AS leader,
       arg_max(bid_time, price) AS leader_time
FROM merged_auctions a LEFT JOIN merged_bids USING (auction_id) GROUP BY ALL
"""

LOAD_BID_FEED = """
SELECT *, NULL::BIGINT AS feed_id FROM source_bids
UNION ALL
SELECT auction_id, price, bid_time, username, feed_id
FROM bid_feed ANTI JOIN source_bids USING (auction_id, price)
WHERE price >= 0 AND bid_time IS NOT NULL AND username IS NOT NULL
  AND auction_id IN (SELECT id FROM source_auctions)
QUALIFY row_number() OVER (PARTITION BY auction_id, price ORDER BY feed_id) = 1
"""

_VALID_STATE = " AND ".join(
    f"({parsed(field)} IS NOT NULL OR ({field.nullable} AND {field.name} IS NULL))"
    for field in SOURCE_AUCTIONS
)
UPSERT_AUCTION_FEED = f"""
WITH newest AS (
    FROM auction_feed WHERE {_VALID_STATE}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seen_at DESC, feed_id DESC) = 1
)
SELECT *, NULL::BIGINT AS feed_id FROM source_auctions ANTI JOIN newest USING (id)
UNION ALL SELECT {", ".join(map(parsed, SOURCE_AUCTIONS))}, feed_id FROM newest
"""

# Each stage's query is nested under CTEs that shadow its inputs with the previous stage's output.
LOAD_AND_PREPARE = f"""
WITH loaded_auctions AS ({UPSERT_AUCTION_FEED}), loaded_bids AS (
    WITH source_auctions AS (FROM loaded_auctions) FROM ({LOAD_BID_FEED})
), auctions AS (
    WITH source_auctions AS (FROM loaded_auctions) FROM ({WITH_EXTRACT} FROM new_auctions)
), bids AS (
    SELECT auction_id, {to_cents("b.price")} AS price, bid_time, username, feed_id
    FROM loaded_bids b WHERE b.price >= 0 AND bid_time > TIMESTAMP '2023-01-01 07:00:00'
    QUALIFY b.price = min(b.price) OVER (PARTITION BY auction_id, {to_cents("b.price")})
)
SELECT auction_id, a.start_time, end_time,
       CASE WHEN l.feed_id IS NULL THEN 'kept'
            WHEN s.id IS NULL THEN 'added' ELSE 'replaced' END AS origin,
       count(price) AS entries, count(bids.feed_id) AS fed_entries, max(price) AS max_price, split,
       count(price) FILTER (split <> 'warmup') AS prepared_rows
FROM auctions a LEFT JOIN bids USING (auction_id) LEFT JOIN ({AUCTION_SPLITS}) USING (auction_id)
JOIN loaded_auctions l ON l.id = auction_id LEFT JOIN source_auctions s ON s.id = auction_id
GROUP BY ALL
"""

FEATURE_TABLE = (
    f"{WITH_FORWARD} SELECT {', '.join(FEATURE_TABLE_COLUMNS)} FROM features"
)

USER_STATS_TABLE = f"{WITH_WINDOWS} FROM stats"

ASOF_USER_STATS = f"""{WITH_WINDOWS}, fullest AS (
    FROM stats QUALIFY total_spend = max(total_spend) OVER (PARTITION BY username, idx)
)
SELECT auction_id, price, b.username, b.idx, s.idx AS stats_idx, {STATISTIC_NAMES}
FROM placed b ASOF LEFT JOIN fullest s ON b.username = s.username AND b.idx >= s.idx
"""

PREPARE_DATASET = f"{WITH_FORWARD} FROM dataset"

PREPARE_DATASET_TRAILING = f"{WITH_TRAILING} FROM dataset"

EVALUATE_SCORES = f"""{WITH_SWEEP}
SELECT model, split, threshold_pct, tp, fp, fn, tn, "precision", recall, f1,
       sqrt(recall * {SPECIFICITY}) AS gmean
FROM chosen
"""

CONFUSION_CSV_EXPORT = f"""{WITH_SWEEP}
SELECT model, threshold_pct, tn, fp, fn, tp FROM swept WHERE split = 'val' AND threshold_pct > 0
"""
