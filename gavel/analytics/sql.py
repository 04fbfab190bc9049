"""Reference DuckDB SQL for the analytics queries, used by the tests to compute expected results."""

from gavel.features.sql import GROUP_STATISTICS, WITH_BIDS
from gavel.functions.sql import to_cents

WINNING_BIDS = f"""{WITH_BIDS}
SELECT auction_id, username AS winner, price, bid_time, delta, prior_bid_dist,
       count(DISTINCT username) OVER (PARTITION BY auction_id) AS bidders,
       count(*) OVER (PARTITION BY auction_id, username) AS winner_bids,
       price * (100 - percent_off) / 100 AS paid
FROM placed QUALIFY final_bid
"""

COMPETING_AUCTIONS = """
SELECT b.auction_id, price, count(*) FILTER (a.auction_id <> b.auction_id) AS competing,
       sum(if(a.auction_id <> b.auction_id, bin_price, 0))::BIGINT AS competing_value
FROM bids b LEFT JOIN auctions a ON start_time <= bid_time AND bid_time < end_time
GROUP BY 1, 2
"""

CLOSING_HAZARD = """
WITH tops AS (
    FROM auctions JOIN (SELECT auction_id, max(price) AS price FROM bids
                        GROUP BY 1 HAVING count(*) = max(price)) USING (auction_id)
), risks AS (
    SELECT no_re_entry, price,
           (SELECT count(*) FROM tops o WHERE o.no_re_entry = t.no_re_entry AND o.price >= t.price)
               AS at_risk,
           count(end_time) AS closed
    FROM tops t GROUP BY no_re_entry, price
)
SELECT *, closed / at_risk AS hazard,
       product(1 - closed / at_risk) OVER (PARTITION BY no_re_entry ORDER BY price) AS survival
FROM risks
"""

BIDDER_PROFILES = f"""{WITH_BIDS}
SELECT username, {GROUP_STATISTICS}, count(DISTINCT auction_id) AS auctions,
       sum(if(final_bid, bin_price, 0))::BIGINT AS total_won,
       sum(if(final_bid, price * (100 - percent_off), 0)) / 100 AS total_paid,
       min(bid_time) AS first_bid_time, max(bid_time) AS last_bid_time
FROM placed GROUP BY username
"""

BIDDER_SESSIONS = f"""{WITH_BIDS}, paused AS (
    SELECT b.*, final_bid,
           b.bid_time > lag(b.bid_time) OVER (PARTITION BY b.username ORDER BY b.bid_time)
               + INTERVAL 30 MINUTE AS opens
    FROM bids b LEFT JOIN placed USING (auction_id, price)
)
SELECT username, session_no, min(bid_time) AS first_bid_time, max(bid_time) AS last_bid_time,
       count(*) AS bids, count(DISTINCT auction_id) AS auctions, count(*) FILTER (final_bid) AS wins
FROM (SELECT *, 1 + count(*) FILTER (opens) OVER (PARTITION BY username ORDER BY bid_time)
                    AS session_no
      FROM paused)
GROUP BY ALL
"""

OUTBID_PAIRS = f"""{WITH_BIDS}, pairs AS (
    SELECT a.username, b.username AS rival, count(*) AS outbids,
           count(DISTINCT a.auction_id) AS auctions, count(*) FILTER (a.final_bid) AS wins
    FROM placed a JOIN placed b ON a.auction_id = b.auction_id AND a.price = b.price + 1
    WHERE a.username <> b.username GROUP BY 1, 2
)
SELECT p.*, coalesce(r.outbids, 0) AS outbid_by
FROM pairs p LEFT JOIN pairs r ON r.username = p.rival AND r.rival = p.username
"""

BIDDER_STRENGTH = f"""{WITH_BIDS}, rated AS (
    SELECT 0 AS iteration, auction_id, username, bool_or(final_bid) AS won, 1::DOUBLE AS strength
    FROM placed GROUP BY auction_id, username
    UNION ALL
    SELECT iteration + 1, auction_id, username, won,
           (1 + sum(won::INT) OVER bidder) / (1 + sum(1 / field) OVER bidder)
    FROM (SELECT *, sum(strength) OVER (PARTITION BY auction_id) AS field FROM rated)
    WHERE iteration < 20 WINDOW bidder AS (PARTITION BY username)
)
SELECT username, count(*) AS auctions, count(*) FILTER (won) AS wins, min(strength) AS strength
FROM rated WHERE iteration = 20 GROUP BY username
"""

_WITH_SALES = f"""
WITH sales AS (
    FROM source_auctions
    JOIN (SELECT auction_id AS id, count(*) AS entries, {to_cents("max(price)")} AS closing
          FROM source_bids GROUP BY 1) USING (id)
    WHERE auction_end IS NOT NULL
)"""

CATEGORY_OUTCOMES = f"""{_WITH_SALES}, whole AS (
    SELECT *, date_trunc('week', start_time)::DATE AS week_start,
           count(*) OVER (PARTITION BY category_id, week_start, category_name) AS uses
    FROM sales WHERE entries = closing
), people AS (
    SELECT category_id, week_start, count(DISTINCT username) AS bidders
    FROM whole JOIN source_bids ON auction_id = id GROUP BY ALL
)
SELECT category_id, week_start,
       first(category_name ORDER BY uses DESC, category_name) AS category_name,
       count(*) AS auctions, bidders, sum({to_cents("buy_it_now_price")})::BIGINT AS total_value,
       sum(closing)::BIGINT AS total_closing, median(closing) AS median_closing
FROM whole JOIN people USING (category_id, week_start) GROUP BY category_id, week_start, bidders
"""

PRODUCT_PRICE_HISTORY = f"""{_WITH_SALES}
SELECT a.id AS auction_id, a.product_id, count(s.id) AS prior_sales, avg(closing) AS avg_closing,
       last(closing ORDER BY s.auction_end, s.id) AS last_closing, max(s.auction_end) AS last_end
FROM source_auctions a
LEFT JOIN sales s ON s.product_id = a.product_id AND s.auction_end < a.start_time AND s.id <> a.id
GROUP BY 1, 2
"""
