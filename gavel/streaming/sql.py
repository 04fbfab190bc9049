"""Batch DuckDB reference queries used to test the final output of the streaming jobs."""

from gavel.evaluation.sql import COUNTS, F1
from gavel.functions.sql import to_cents, truncate_to_half_hour, parsed, seconds_between
from gavel.sources.schemas import SOURCE_AUCTIONS


def _counted_bids_cte(condition: str = "true") -> str:
    return f"""
    WITH counted AS (
        FROM (SELECT auction_id, {to_cents("f.price")} AS price, bid_time, username, feed_id
              FROM bid_feed f WHERE COLUMNS(f.*) IS NOT NULL AND f.price >= 0 AND {condition})
        QUALIFY row_number() OVER (PARTITION BY auction_id, price ORDER BY feed_id) = 1
    )"""


STREAM_BID_INGEST = (
    _counted_bids_cte("bid_time > TIMESTAMP '2023-01-01 07:00:00'") + " FROM counted"
)

STREAM_AUCTION_STATE = f"""{_counted_bids_cte()}
SELECT auction_id, count(*) AS entries, count(DISTINCT username) AS bidders,
       max(price) AS max_price, arg_max(username, price) AS leader,
       arg_max(bid_time, price) AS leader_time, max(price) - count(*) FILTER (price > 0) AS missing
FROM counted GROUP BY auction_id
"""

STREAM_CLOSED_AUCTIONS = f"""{_counted_bids_cte()}, ends AS (
    SELECT id AS auction_id, {parsed(SOURCE_AUCTIONS["auction_end"])} AS end_time
    FROM auction_feed WHERE end_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seen_at DESC, feed_id DESC) = 1
)
SELECT auction_id, end_time, count(*) AS entries, max(price) AS max_price,
       arg_max(username, price) AS winner, entries = max_price AS complete
FROM counted JOIN ends USING (auction_id) GROUP BY auction_id, end_time
"""

STREAM_BID_FEATURES = f"""{_counted_bids_cte()}
SELECT b.auction_id, b.price, b.username,
       if(b.price = 1, {seconds_between("b.bid_time", "start_time")},
          {seconds_between("below.bid_time", "b.bid_time")}) AS delta,
       coalesce(b.price - lag(b.price) OVER own, -1) AS prior_bid_dist
FROM counted b JOIN source_auctions ON id = b.auction_id
LEFT JOIN counted below ON below.auction_id = b.auction_id AND below.price = b.price - 1
WINDOW own AS (PARTITION BY b.auction_id, b.username ORDER BY b.price)
"""

STREAM_USER_WINDOWS = f"""{_counted_bids_cte("received_at <= bid_time + INTERVAL 1 HOUR")}
SELECT username, window_start, count(*) AS total_spend, avg(price) AS avg_bid_price,
       stddev_samp(price) AS std_bid_price
FROM (SELECT *, {truncate_to_half_hour("bid_time")} - INTERVAL 30 MINUTE * unnest(range(192)) AS window_start
      FROM counted)
GROUP BY ALL
"""

STREAM_CONFUSION_MONITOR = f"""
SELECT model, date_trunc('hour', bid_time) AS hour_start, count(*) - count(usable) AS unusable,
       {COUNTS}, {F1} AS f1, avg(usable) AS mean_score
FROM (SELECT *, if(NOT isnan(score) AND score BETWEEN 0 AND 1, score, NULL) AS usable,
             usable > 0.5 AS predicted, label = 1 AS positive
      FROM bid_scores)
GROUP BY model, hour_start
"""
