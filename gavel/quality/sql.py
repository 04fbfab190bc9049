"""DuckDB reference SQL for the data quality queries, used for expected results in tests."""

from gavel.functions.sql import to_cents, parsed
from gavel.sources.schemas import SOURCE_AUCTIONS, SOURCE_BIDS

AUCTION_COMPLETENESS = """
WITH summary AS (SELECT auction_id, count(*) AS n, max(price) AS max_price FROM bids GROUP BY ALL)
SELECT auction_id, coalesce(n, 0) AS entries, max_price,
       CASE WHEN start_time IS NULL THEN 'orphan' WHEN n IS NULL THEN 'no_bids'
            WHEN end_time IS NULL THEN 'not_ended' WHEN n <> max_price THEN 'gaps'
            ELSE 'complete' END AS status
FROM auctions FULL JOIN summary USING (auction_id)
"""

RECORDING_GAPS = """
SELECT auction_id, lag(price, 1, 0) OVER w + 1 AS from_price, price - 1 AS to_price,
       to_price - from_price + 1 AS missing,
       lag(bid_time) OVER w AS before_time, bid_time AS after_time
FROM bids WHERE price >= 1
WINDOW w AS (PARTITION BY auction_id ORDER BY price)
QUALIFY missing > 0
"""

RECORDING_COVERAGE = f"""
WITH summary AS (
    SELECT auction_id AS id, count(*) AS n, {to_cents("max(price)")} AS top FROM source_bids GROUP BY 1
), judged AS (
    SELECT *, coalesce(auction_end IS NOT NULL AND n = top, false) AS whole,
           coalesce(recorded_full, false) AS claim
    FROM source_auctions LEFT JOIN summary USING (id)
)
SELECT start_time::DATE AS start_date, count(*) AS auctions, count(auction_end) AS ended,
       count(*) FILTER (whole) AS complete, count(*) FILTER (claim) AS claimed,
       count(*) FILTER (claim AND NOT whole) AS false_claims,
       count(*) FILTER (whole AND NOT claim) AS unclaimed, coalesce(sum(n), 0)::BIGINT AS bids
FROM judged GROUP BY 1
"""

CHECK_COLUMN_RULES = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS table_name, '{field.name}' AS column_name, {not field.nullable} AS required,
           count(*) AS row_count, count(*) - count({field.name}) AS "nulls",
           count({field.name}) - count({parsed(field)}) AS malformed,
           malformed + if(required, "nulls", 0) AS violations
    FROM {feed}
    """
    for feed, schema in (("auction_feed", SOURCE_AUCTIONS), ("bid_feed", SOURCE_BIDS))
    for field in schema
)

CHECK_PRIMARY_KEYS = f"""
SELECT 'auction_feed' AS table_name, id AS auction_id, NULL::DECIMAL(20, 6) AS price,
       count(*) AS row_count, count(DISTINCT feed_id) AS messages,
       count(DISTINCT row({", ".join(SOURCE_AUCTIONS.names)})) AS versions
FROM auction_feed WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'bid_feed', auction_id, price, count(*), count(DISTINCT feed_id),
       count(DISTINCT row(price, bid_time, username))
FROM bid_feed WHERE auction_id IS NOT NULL AND price IS NOT NULL
GROUP BY auction_id, price HAVING count(*) > 1
"""

CHECK_FOREIGN_KEY = """
SELECT DISTINCT feed_id, auction_id, price, bid_time, username,
       EXISTS (FROM auction_feed a WHERE a.id = b.auction_id) AS announced
FROM bid_feed b
WHERE auction_id IS NOT NULL AND NOT EXISTS (FROM source_auctions a WHERE a.id = b.auction_id)
"""

CHECK_SNAPSHOT_RULES = """
SELECT 'auctions' AS table_name, 'not_null' AS rule, count(*) AS violations FROM auctions
WHERE auction_id IS NULL OR start_time IS NULL OR bin_price IS NULL OR no_jumper_limit IS NULL
   OR exchangeable IS NULL OR one_per_user IS NULL OR no_re_entry IS NULL
UNION ALL SELECT 'auctions', 'primary_key', count(*)
FROM (FROM auctions QUALIFY count(*) OVER (PARTITION BY auction_id) > 1)
UNION ALL SELECT 'bids', 'not_null', count(*) FROM bids
WHERE auction_id IS NULL OR price IS NULL OR bid_time IS NULL OR username IS NULL
UNION ALL SELECT 'bids', 'primary_key', count(*)
FROM (FROM bids QUALIFY count(*) OVER (PARTITION BY auction_id, price) > 1)
UNION ALL SELECT 'bids', 'foreign_key', count(*) FROM bids ANTI JOIN auctions USING (auction_id)
"""
