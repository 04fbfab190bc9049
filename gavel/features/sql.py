"""DuckDB reference implementations of the feature queries, used as expected results in tests.

The queries are deliberately naive, using whole-partition windows and exploding each bid into
every window, so they share no optimizations with the Spark code.
"""

from gavel.features.dataset import CONTEXT_INPUTS, STEP_FEATURES, SEQUENCE_LENGTH
from gavel.functions.sql import truncate_to_half_hour, divide_or_zero, seconds_between

# CTEs: `complete` (complete auctions), `placed` (their bids) and `ranked` (auction rank and split).
WITH_BIDS = f"""
WITH RECURSIVE complete AS (
    SELECT * REPLACE (coalesce(is_bindolence, false) AS is_bindolence,
                      coalesce(percent_off, 0) AS percent_off)
    FROM auctions JOIN (SELECT auction_id, count(*) AS entries FROM bids
                        GROUP BY 1 HAVING count(*) = max(price)) USING (auction_id)
    WHERE end_time IS NOT NULL
), placed AS (
    SELECT *, price = entries AS final_bid, {truncate_to_half_hour("bid_time")} AS slot,
           lag(bid_time) OVER (PARTITION BY auction_id ORDER BY price) AS previous_time,
           if(price = 1, {seconds_between("bid_time", "start_time")},
              {seconds_between("previous_time", "bid_time")}) AS delta,
           coalesce(price - lag(price) OVER (PARTITION BY auction_id, username ORDER BY price), -1)
               AS prior_bid_dist,
           row_number() OVER (ORDER BY bid_time, auction_id, price) - 1 AS idx
    FROM bids JOIN complete USING (auction_id)
), ranked AS (
    SELECT auction_id, row_number() OVER (ORDER BY start_time, auction_id) - 1 AS auction_rank,
           count(*) OVER () AS n,
           CASE WHEN auction_rank <= 6 * n // 10 THEN 'train'
                WHEN auction_rank <= 8 * n // 10 THEN 'val' ELSE 'test' END AS split
    FROM complete WHERE start_time > (SELECT min(start_time) FROM complete) + INTERVAL 97 HOUR
)"""

_AGGREGATES = {
    "avg_delta": "avg(delta)",
    "std_delta": "stddev_samp(delta)",
    "total_spend": "count(*)",
    "avg_bid_price": "avg(price)",
    "std_bid_price": "stddev_samp(price)",
    "wins": "count(nullif(final_bid, false))",
}
STATISTIC_NAMES = ", ".join(_AGGREGATES)
GROUP_STATISTICS = ", ".join(f"{expr} AS {name}" for name, expr in _AGGREGATES.items())


def _cyclical_start_sql(hour_period: int, minute_period: int) -> str:
    return ", ".join(
        f"round({trig_func}({unit}(start_time) * 2 * pi() / {period}), 12) AS start_{unit}_{trig_func}"
        for unit, period in (("hour", hour_period), ("minute", minute_period))
        for trig_func in ("sin", "cos")
    )


def _with_dataset(window_frame: str, stats_condition: str) -> str:
    statistics = (
        f"if({stats_condition}, {expr} OVER w, NULL) AS {name}"
        for name, expr in _AGGREGATES.items()
    )
    lags = (
        f"lag({name}, {step}) OVER w AS {name}_{step}"
        for step in range(SEQUENCE_LENGTH)
        for name in STEP_FEATURES
    )
    return f"""{WITH_BIDS}, features AS (
        SELECT *, {", ".join(statistics)}, {_cyclical_start_sql(23, 23)} FROM placed
        WINDOW w AS (PARTITION BY username ORDER BY slot RANGE BETWEEN {window_frame})
    ), dataset AS (
        SELECT auction_id, price, split, {", ".join(lags)}, {", ".join(CONTEXT_INPUTS[1:])},
               final_bid
        FROM features JOIN ranked USING (auction_id)
        WINDOW w AS (PARTITION BY auction_id ORDER BY price)
    )"""


# Both extend `WITH_BIDS` with the `features` and `dataset` CTEs; `dataset` includes the split.
WITH_TRAILING = _with_dataset(
    "INTERVAL 96 HOUR PRECEDING AND INTERVAL 30 MINUTE PRECEDING", "true"
)
WITH_FORWARD = _with_dataset(
    "CURRENT ROW AND INTERVAL (191 * 30) MINUTE FOLLOWING",
    "slot > min(slot) OVER (PARTITION BY username)",
)

# Extends `WITH_BIDS` with per-bidder `windows`, and `stats` with one row per distinct set of bids.
WITH_WINDOWS = f"""{WITH_BIDS}, windows AS (
    SELECT username, window_start, min(idx) AS idx, {GROUP_STATISTICS}
    FROM (SELECT *, slot - INTERVAL 30 MINUTE * unnest(range(192)) AS window_start
          FROM (SELECT *, min(bid_time) OVER (PARTITION BY username) AS first_time FROM placed))
    WHERE window_start > first_time GROUP BY username, window_start
), stats AS (
    SELECT DISTINCT ON (username, idx, total_spend) username, idx, {STATISTIC_NAMES} FROM windows
)"""

AUCTION_CONTEXT = f"""
SELECT auction_id, bin_price, no_jumper_limit, exchangeable, one_per_user, no_re_entry,
       coalesce(is_bindolence, false) AS is_bindolence, coalesce(percent_off, 0) AS percent_off,
       hour(start_time)::INT AS start_hour, minute(start_time)::INT AS start_minute,
       {_cyclical_start_sql(24, 60)}
FROM auctions
"""

BID_TIME_INDEX = f"{WITH_BIDS} SELECT auction_id, price, bid_time, idx FROM placed"

USER_WINDOW_STATS = f"{WITH_WINDOWS} SELECT * EXCLUDE idx FROM windows"

USER_STATS_TRAILING = f"""{WITH_TRAILING}
SELECT auction_id, price, username, {STATISTIC_NAMES} FROM features
"""

USER_STATS_FORWARD = f"""{WITH_FORWARD}
SELECT auction_id, price, username, {STATISTIC_NAMES} FROM features
"""

INCREMENTAL_FEATURES = f"""{WITH_TRAILING}
SELECT auction_id, price, username, delta, prior_bid_dist, final_bid, {STATISTIC_NAMES}
FROM features
"""

AUCTION_SPLITS = f"""{WITH_BIDS}
SELECT auction_id, start_time, auction_rank, coalesce(split, 'warmup') AS split
FROM complete LEFT JOIN ranked USING (auction_id)
"""

SPLIT_SUMMARY = f"""{WITH_BIDS}
SELECT wanted AS split, count(DISTINCT auction_id) AS auctions, count(price) AS bids,
       count(*) FILTER (final_bid) AS positives,
       {divide_or_zero("positives", "count(price)")} AS positive_rate,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM (SELECT unnest(['train', 'val', 'test', 'total']) AS wanted)
LEFT JOIN (FROM placed JOIN ranked USING (auction_id)) r ON wanted IN (r.split, 'total')
GROUP BY wanted
"""

_STEP_LISTS = ", ".join(
    "[" + ", ".join(f"{name}_{step}::DOUBLE" for name in STEP_FEATURES) + "]"
    for step in range(SEQUENCE_LENGTH)
)
MODEL_INPUTS = f"""{WITH_TRAILING}
SELECT auction_id, price, split, [{_STEP_LISTS}] AS sequence,
       [{", ".join(f"{name}::DOUBLE" for name in CONTEXT_INPUTS)}] AS context,
       final_bid::INT AS label
FROM dataset
"""

LABEL_LEAK_AUDIT = f"""
WITH counted AS (
    ({WITH_FORWARD} SELECT 'forward' AS direction, username, slot, final_bid, wins FROM features)
    UNION ALL
    ({WITH_TRAILING} SELECT 'trailing', username, slot, final_bid, wins FROM features)
)
SELECT direction, final_bid, count(*) AS bids, count(*) FILTER (wins > 0) AS with_wins,
       avg(wins) AS mean_wins
FROM (FROM counted QUALIFY slot > min(slot) OVER (PARTITION BY username)) GROUP BY ALL
"""

FEATURE_DRIFT = f"""{WITH_BIDS}, observed AS (
    SELECT split, unnest(['price', 'bin_price', 'delta', 'prior_bid_dist']) AS feature,
           unnest([price, bin_price, delta, prior_bid_dist]) AS v
    FROM placed JOIN ranked USING (auction_id)
), compared AS (
    SELECT feature, later, if(split = 'train', v, NULL) AS a, if(split = later, v, NULL) AS b,
           count(a) OVER through / count(a) OVER whole
               - count(b) OVER through / count(b) OVER whole AS gap
    FROM (SELECT *, unnest(['val', 'test']) AS later FROM observed) WHERE v IS NOT NULL
    WINDOW whole AS (PARTITION BY feature, later),
           through AS (PARTITION BY feature, later ORDER BY v)
)
SELECT feature, later AS split, avg(a) AS train_mean, avg(b) AS split_mean,
       max(abs(gap)) AS distance
FROM compared GROUP BY feature, later HAVING count(b) > 0
"""
