"""DuckDB reference queries for ``plans.evaluation``, using row-level ranking."""

from txnrisk.plans.decisions_sql import CLEAN_SCORES

LABELLED_SCORES = f"""
SELECT *, (score > 0.5)::INT AS predicted FROM ({CLEAN_SCORES})
WHERE score IS NOT NULL AND is_fraud IN (0, 1)
"""


def _metrics_sql(group_by: str) -> str:
    """Build the metrics query. AUC uses the rank sum of fraud rows, with average ranks for ties."""
    return f"""
SELECT {group_by}, count(*) AS row_count, count(*) FILTER (is_fraud = 1) AS fraud_count,
       (sum(mean_rank * is_fraud) - fraud_count * (fraud_count + 1) / 2)
           / nullif(fraud_count * (row_count - fraud_count), 0) AS auc,
       avg(fraud_share_above) FILTER (is_fraud = 1) AS aucpr,
       coalesce(avg(is_fraud) FILTER (predicted = 1), 0) AS fraud_precision,
       coalesce(avg(predicted) FILTER (is_fraud = 1), 0) AS fraud_recall
FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
             avg(is_fraud) OVER (PARTITION BY {group_by} ORDER BY score DESC) AS fraud_share_above
      FROM ({LABELLED_SCORES}) WINDOW rising AS (PARTITION BY {group_by} ORDER BY score))
GROUP BY {group_by}
"""


THRESHOLD_COUNTS = f"""
SELECT DISTINCT model_name, score AS threshold,
       (sum(is_fraud) OVER above)::BIGINT AS tp, (sum(1 - is_fraud) OVER above)::BIGINT AS fp,
       tp / nullif(sum(is_fraud) OVER model, 0) AS tpr,
       fp / nullif(sum(1 - is_fraud) OVER model, 0) AS fpr, count(*) OVER model AS n
FROM ({LABELLED_SCORES})
WINDOW model AS (PARTITION BY model_name), above AS (PARTITION BY model_name ORDER BY score DESC)
"""

WEEKLY_MODEL_METRICS = _metrics_sql("model_name, week_start")

RANKED_METRICS = f"""
SELECT *, (row_number() OVER (PARTITION BY metric
                             ORDER BY metric_value DESC NULLS LAST, model_name))::INT AS metric_rank
FROM (SELECT unnest(['auc', 'aucpr', 'precision', 'recall']) AS metric, model_name,
             unnest([auc, aucpr, fraud_precision, fraud_recall]) AS metric_value
      FROM ({_metrics_sql("model_name")}))
"""

CONFUSION_MATRIX = f"""
SELECT model_name, truth AS is_fraud, prediction,
       count(*) FILTER (is_fraud = truth AND predicted = prediction) AS row_count
FROM (SELECT *, unnest([0, 0, 1, 1]) AS truth, unnest([0, 1, 0, 1]) AS prediction
      FROM ({LABELLED_SCORES}))
GROUP BY model_name, truth, prediction
"""

CLASS_REPORT = f"""
SELECT model_name, class AS is_fraud, count(*) FILTER (truly) AS support,
       coalesce(avg(truly::INT) FILTER (said), 0) AS class_precision,
       coalesce(avg(said::INT) FILTER (truly), 0) AS class_recall,
       if(class_recall = 0, 0, 2 / (1 / class_precision + 1 / class_recall)) AS f1
FROM (SELECT *, is_fraud = class AS truly, predicted = class AS said
      FROM (SELECT *, unnest([0, 1]) AS class FROM ({LABELLED_SCORES})))
GROUP BY model_name, class
"""

SUMMARY_METRICS = f"""
SELECT model_name, row_count, accuracy, f1,
       (accuracy - chance) / nullif(1 - chance, 0) AS kappa, mcc
FROM (SELECT model_name, count(*) AS row_count, avg((is_fraud = predicted)::INT) AS accuracy,
             2 * sum(is_fraud * predicted) / greatest(sum(is_fraud + predicted), 1) AS f1,
             avg(is_fraud) * avg(predicted) + avg(1 - is_fraud) * avg(1 - predicted) AS chance,
             coalesce(nullif(corr(is_fraud, predicted), 'NaN'::DOUBLE), 0) AS mcc
      FROM ({LABELLED_SCORES}) GROUP BY model_name)
"""

ROC_CURVE = f"""
SELECT model_name, threshold, tp AS true_positives, fp AS false_positives,
       tpr AS true_positive_rate, fpr AS false_positive_rate
FROM ({THRESHOLD_COUNTS})
"""

PR_CURVE = f"""
SELECT model_name, threshold, tp + fp AS flagged_count, tp / (tp + fp) AS fraud_precision,
       coalesce(tpr, 0) AS fraud_recall
FROM ({THRESHOLD_COUNTS})
"""

GAIN_LIFT_KS = f"""
SELECT model_name, threshold, (tp + fp) / n AS flagged_share, tpr AS gain,
       tpr / flagged_share AS lift, abs(tpr - fpr) AS ks_gap,
       max(abs(tpr - fpr)) OVER (PARTITION BY model_name) AS ks
FROM ({THRESHOLD_COUNTS})
"""

THRESHOLD_SWEEP = f"""
SELECT model_name, number::INT AS cut_no, number * 1e-2 AS cut,
       count(*) FILTER (flagged) AS flagged_count, flagged_count / count(*) AS flagged_share,
       coalesce(avg(is_fraud) FILTER (flagged), 0) AS fraud_precision,
       coalesce(avg(flagged::INT) FILTER (is_fraud = 1), 0) AS fraud_recall,
       if(fraud_recall = 0, 0, 2 / (1 / fraud_precision + 1 / fraud_recall)) AS f1
FROM (SELECT *, score > number * 1e-2 AS flagged
      FROM (SELECT *, unnest(range(100)) AS number FROM ({LABELLED_SCORES})))
GROUP BY model_name, number
"""

CALIBRATION = f"""
SELECT model_name, len([e FOR e IN range(1, 10) IF e / 10 < score])::INT AS bin_no,
       count(*) AS row_count, avg(score) AS mean_score, avg(is_fraud) AS fraud_rate
FROM ({LABELLED_SCORES}) WHERE score BETWEEN 0 AND 1 GROUP BY ALL
"""

RANKED_MONEY_METRICS = """
WITH judged AS (
    SELECT model_name, is_fraud, score, score > 0.5 AS rejected,
        if(isfinite(amount) AND amount > 0, amount, 0) * is_fraud AS stolen
    FROM model_scores WHERE isfinite(score) AND is_fraud IN (0, 1)),
measured AS (
    SELECT unnest(['cost_per_payment', 'amount_recall', 'brier']) AS metric, model_name,
        unnest([avg(if(rejected, 5 * (1 - is_fraud), stolen)),
                sum(if(rejected, stolen, 0)) / nullif(sum(stolen), 0),
                avg((score - is_fraud) ** 2)]) AS metric_value
    FROM judged GROUP BY model_name)
SELECT *, row_number() OVER (PARTITION BY metric ORDER BY
    if(metric = 'amount_recall', -1, 1) * metric_value NULLS LAST, model_name)::INT AS metric_rank
FROM measured
"""
