"""Reference DuckDB SQL for the evaluation queries, used by tests to compute expected results."""

from gavel.functions.sql import divide_or_zero

_WITH_SCORES = """
WITH s AS (
    SELECT *, label = 1 AS positive, price * (100 - percent_off) AS due
    FROM bid_scores WHERE NOT isnan(score) AND score BETWEEN 0 AND 1
)"""

COUNTS = """
count(*) FILTER (predicted AND positive) AS tp, count(*) FILTER (predicted AND NOT positive) AS fp,
count(*) FILTER (positive AND NOT predicted) AS fn,
count(*) FILTER (NOT positive AND NOT predicted) AS tn"""
F1 = divide_or_zero("2 * tp", "2 * tp + fp + fn")
_PRECISION = divide_or_zero("tp", "tp + fp")
_RECALL = divide_or_zero("tp", "tp + fn")
SPECIFICITY = divide_or_zero("tn", "tn + fp")

# CTEs: `swept` has the counts at every threshold, `chosen` the rows at each model's best threshold.
WITH_SWEEP = f"""{_WITH_SCORES}, swept AS (
    SELECT model, split, threshold_pct, {COUNTS},
           {_PRECISION} AS "precision", {_RECALL} AS recall, {F1} AS f1,
           sum(if(positive AND predicted, bin_price, 0))::BIGINT AS total_won,
           sum(if(positive AND predicted, due, 0)) AS paid,
           sum(if(positive AND NOT predicted, bin_price, 0))::BIGINT AS total_missed,
           sum(if(positive AND NOT predicted, due, 0)) AS missed_paid
    FROM (SELECT *, score > threshold_pct / 100 AS predicted
          FROM (SELECT *, unnest(range(100))::INT AS threshold_pct FROM s))
    GROUP BY model, split, threshold_pct
), best AS (
    SELECT model, first(threshold_pct ORDER BY f1 DESC, threshold_pct) AS threshold_pct
    FROM swept WHERE split = 'val' GROUP BY model
), chosen AS (
    FROM swept JOIN best USING (model, threshold_pct) WHERE split IN ('val', 'test')
)"""


def _mid_rank(partition_by: str) -> str:
    return f"""rank() OVER (PARTITION BY {partition_by} ORDER BY score)
        + (count(*) OVER (PARTITION BY {partition_by}, score) - 1) / 2 AS mid_rank"""


# ROC AUC via the Mann-Whitney U statistic, computed from each row's mid-rank.
_AUC = """(sum(mid_rank) FILTER (positive) - positives * (positives + 1) / 2)
    / nullif(positives * (count(*) - positives), 0) AS auc"""

LOSS_ACCURACY = f"""{_WITH_SCORES}
SELECT model, split, count(*) AS scored, count(*) FILTER (positive) AS positives,
       avg(-ln(if(positive, p, 1 - p))) AS log_loss,
       avg(((score > 0.5) = positive)::INT) AS accuracy
FROM (SELECT *, least(greatest(score, 1e-7), 1 - 1e-7) AS p FROM s) GROUP BY ALL
"""

ROC_CURVE = f"""{_WITH_SCORES}
SELECT DISTINCT model, split, dense_rank() OVER down AS point, score AS threshold,
       count(*) FILTER (positive) OVER down AS tp, count(*) FILTER (NOT positive) OVER down AS fp,
       {divide_or_zero("tp", "count(*) FILTER (positive) OVER whole")} AS tpr,
       {divide_or_zero("fp", "count(*) FILTER (NOT positive) OVER whole")} AS fpr
FROM s
WINDOW whole AS (PARTITION BY model, split), down AS (PARTITION BY model, split ORDER BY score DESC)
UNION ALL SELECT DISTINCT model, split, 0, NULL, 0, 0, 0, 0 FROM s
"""

ROC_AUC = f"""{_WITH_SCORES}
SELECT model, split, count(*) FILTER (positive) AS positives, count(*) - positives AS negatives,
       {_AUC}, avg(precision_here) FILTER (positive) AS average_precision
FROM (SELECT *, {_mid_rank("model, split")},
             avg(positive::INT) OVER (PARTITION BY model, split ORDER BY score DESC)
                 AS precision_here
      FROM s)
GROUP BY model, split
"""

THRESHOLD_SWEEP = f"""{WITH_SWEEP}
SELECT model, split, threshold_pct, tp, fp, fn, tn, "precision", recall, f1,
       row_number() OVER (PARTITION BY model, split ORDER BY f1 DESC, threshold_pct) = 1 AS best
FROM swept
"""

VALUE_SWEEP = f"""{WITH_SWEEP}
SELECT model, split, threshold_pct, tp AS hits, fn AS misses, total_won, paid / 100 AS total_paid,
       total_missed, missed_paid / 100 AS total_missed_paid
FROM swept
"""

CONFUSION_NORMALIZED = f"""{WITH_SWEEP}, cells AS (
    SELECT model, split, unnest([true, false, true, false]) AS actual,
           unnest([true, true, false, false]) AS predicted, threshold_pct,
           unnest([tp, fp, fn, tn]) AS bids
    FROM chosen
)
SELECT *, {divide_or_zero("bids", "sum(bids) OVER alike")} AS share FROM cells
WINDOW alike AS (PARTITION BY model, split, if(split = 'val', predicted, actual))
"""

_MEASURES = ['"precision"', "recall", "specificity", "f1", "gmean", "iba"]
IMBALANCED_REPORT = f"""{WITH_SWEEP}, targets AS (
    SELECT model, '1' AS class_name, threshold_pct, tp, fp, fn, tn FROM chosen WHERE split = 'test'
    UNION ALL SELECT model, '0', threshold_pct, tn, fn, fp, tp FROM chosen WHERE split = 'test'
), classes AS (
    SELECT model, class_name, threshold_pct, tp + fn AS support, {_PRECISION} AS "precision",
           {_RECALL} AS recall, {SPECIFICITY} AS specificity, {F1} AS f1,
           sqrt(recall * specificity) AS gmean,
           (1 + 0.1 * (recall - specificity)) * recall * specificity AS iba
    FROM targets
)
FROM classes UNION ALL
SELECT model, 'avg', threshold_pct, sum(support)::BIGINT,
       {", ".join(f"sum({name} * support) / sum(support)" for name in _MEASURES)}
FROM classes GROUP BY model, threshold_pct
"""

NET_VALUE_THRESHOLD = f"""{WITH_SWEEP}, nets AS (
    SELECT *, tp + fp AS advised, 100 * (total_won - fee * advised) - paid AS net
    FROM (SELECT *, unnest([10, 60, 250]) AS fee FROM swept)
)
SELECT model, fee, threshold_pct, v.net / 100 AS val_net, coalesce(t.net, 0) / 100 AS test_net,
       coalesce(t.advised, 0) AS test_advised
FROM (FROM nets WHERE split = 'val') v
LEFT JOIN (FROM nets WHERE split = 'test') t USING (model, fee, threshold_pct)
QUALIFY row_number() OVER (PARTITION BY model, fee ORDER BY v.net DESC, threshold_pct) = 1
"""

CALIBRATION_BINS = f"""{_WITH_SCORES}, bins AS (
    SELECT model, split, len([k FOR k IN range(1, 10) IF score > k / 10])::INT AS bin,
           count(*) AS bids, count(*) FILTER (positive) AS positives, avg(score) AS mean_score,
           avg(positive::INT) AS positive_rate
    FROM s GROUP BY ALL
)
SELECT *, sum(abs(mean_score - positive_rate) * bids) OVER w / sum(bids) OVER w AS calibration_error
FROM bins WINDOW w AS (PARTITION BY model, split)
"""

SEGMENT_METRICS = f"""{_WITH_SCORES}, segmented AS (
    SELECT *, unnest(['value', 'discount', 'hour']) AS dimension,
           unnest([CASE WHEN bin_price < 5000 THEN 'low' WHEN bin_price < 20000 THEN 'mid'
                        ELSE 'high' END, percent_off::VARCHAR, hour(bid_time)::VARCHAR]) AS segment
    FROM s WHERE split = 'test'
)
SELECT model, dimension, segment, count(*) AS bids, count(*) FILTER (positive) AS positives,
       avg(score) AS mean_score, {_AUC}
FROM (SELECT *, {_mid_rank("model, dimension, segment")} FROM segmented)
GROUP BY model, dimension, segment
"""

FINAL_BID_RANK = f"""{_WITH_SCORES}, finals AS (
    SELECT model, auction_id, max(price) AS final_price, arg_max(score, price) AS final_score
    FROM s WHERE positive GROUP BY ALL
)
SELECT model, auction_id, final_price, final_score, count(*) AS bids,
       1 + count(*) FILTER (score > final_score) AS final_rank,
       count(*) FILTER (score > 0.5 AND price < final_price) AS early_alarms,
       min(price) FILTER (score > 0.5) AS first_alarm_price
FROM s JOIN finals USING (model, auction_id) GROUP BY 1, 2, 3, 4
"""

MODEL_DISAGREEMENT = f"""{WITH_SWEEP}, judged AS (
    SELECT *, (score > threshold_pct / 100) = positive AS ok
    FROM s JOIN best USING (model) WHERE split = 'test'
)
SELECT a.model AS model_a, b.model AS model_b, count(*) AS shared,
       count(*) FILTER (a.ok AND b.ok) AS both_right,
       count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
       count(*) FILTER (b.ok AND NOT a.ok) AS only_b_right,
       count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong,
       avg(abs(a.score - b.score)) AS mean_score_gap
FROM judged a JOIN judged b USING (auction_id, price) WHERE a.model < b.model GROUP BY 1, 2
"""
