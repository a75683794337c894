"""DuckDB reference queries for ``plans.decisions``, evaluating every threshold on every row."""

from txnrisk.plans.features_sql import finite

CLEAN_SCORES = f"""
SELECT * REPLACE ({finite("score")} AS score, {finite("amount")} AS amount),
       make_timestamp(epoch_us(scored_at))::DATE AS score_day,
       date_trunc('week', score_day)::DATE AS week_start,
       date_trunc('month', score_day)::DATE AS month_start
FROM model_scores
"""


def _cut_metrics_sql(group_by: str, n_bins: int) -> str:
    return f"""
SELECT {group_by}, count(*) AS row_count, number::INT AS cut_no, number * (1 / {n_bins}) AS cut,
       100 * count(*) FILTER (accepted) / count(*) AS acceptance_rate,
       count(*) FILTER (accepted AND fraud) AS number_of_fraud_accepted,
       count(*) FILTER (NOT accepted AND fraud) AS number_of_fraud_rejected,
       100 * number_of_fraud_accepted / greatest(count(*) FILTER (accepted), 1)
           AS accepted_fraud_rate,
       100 * number_of_fraud_rejected / greatest(count(*) FILTER (NOT accepted), 1)
           AS rejected_fraud_rate,
       avg(is_fraud) FILTER (accepted AND is_fraud IN (0, 1)) AS chargeback_rate,
       coalesce(sum(amount) FILTER (accepted AND fraud), 0) AS amount_lossed,
       coalesce(sum(amount) FILTER (NOT accepted AND fraud), 0) AS amount_saved
FROM (SELECT *, score <= number * (1 / {n_bins}) AS accepted, is_fraud = 1 AS fraud
      FROM (SELECT *, unnest(range({n_bins})) AS number FROM ({CLEAN_SCORES})))
GROUP BY {group_by}, number
"""


def flag_policy_cuts_sql(metrics_query: str, group_by: str) -> str:
    return f"""
SELECT *,
       accepted_fraud_rate >= 0.012 AND row_number() OVER (
           PARTITION BY {group_by}
           ORDER BY accepted_fraud_rate DESC, cut_no DESC) = 1 AS is_max_fraud_rate,
       coalesce(chargeback_rate <= 0.012, false) AND row_number() OVER (
           PARTITION BY {group_by}, chargeback_rate <= 0.012
           ORDER BY acceptance_rate DESC, cut_no DESC) = 1 AS is_within_limit
FROM ({metrics_query})
"""


def _highest_cut_within_limit_sql(group_by: str) -> str:
    return f"""
SELECT * FROM ({_cut_metrics_sql(group_by, 100)}) WHERE chargeback_rate <= 0.012
QUALIFY cut_no = max(cut_no) OVER (PARTITION BY {group_by})
"""


ACCEPT_REJECT = f"""
SELECT payment_id, model_name, score,
       CASE WHEN score <= 0.5 THEN 'accept' WHEN score > 0.5 THEN 'reject' END AS decision
FROM ({CLEAN_SCORES})
"""

CUT_TABLE = f"SELECT * EXCLUDE (row_count) FROM ({_cut_metrics_sql('model_name', 100)})"

TOP_CUTS = f"SELECT * FROM ({CUT_TABLE}) WHERE cut_no >= 95"

BEST_THRESHOLD = f"""
SELECT model_name, policy, cut_no, cut, acceptance_rate, accepted_fraud_rate, chargeback_rate,
       amount_lossed, amount_saved
FROM (SELECT *, unnest(['max_fraud_rate', 'within_limit']) AS policy,
             unnest([is_max_fraud_rate, is_within_limit]) AS picked
      FROM ({flag_policy_cuts_sql(CUT_TABLE, "model_name")}))
WHERE picked
"""

TRADEOFF_CURVE = f"""
SELECT model_name, cut_no, cut, acceptance_rate, chargeback_rate, amount_saved,
       is_max_fraud_rate, is_within_limit
FROM ({flag_policy_cuts_sql(_cut_metrics_sql("model_name", 20), "model_name")})
"""

BEST_THRESHOLD_BY_MERCHANT = f"""
SELECT groups.*, cut_no, cut, acceptance_rate, chargeback_rate, amount_lossed, amount_saved
FROM (SELECT model_name, merchant, count(*) AS row_count
      FROM model_scores WHERE merchant IS NOT NULL GROUP BY ALL) AS groups
LEFT JOIN ({_highest_cut_within_limit_sql("model_name, merchant")}) USING (model_name, merchant)
"""

THRESHOLD_BACKTEST = f"""
WITH months AS (
    SELECT model_name, month_start, count(*) AS row_count FROM ({CLEAN_SCORES}) GROUP BY ALL
), planned AS (
    SELECT model_name, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, cut_no
    FROM ({_highest_cut_within_limit_sql("model_name, month_start")})
)
SELECT months.*, cut_no, acceptance_rate, chargeback_rate, amount_lossed, amount_saved,
       chargeback_rate <= 0.012 AS limit_held
FROM months LEFT JOIN planned USING (model_name, month_start)
LEFT JOIN ({_cut_metrics_sql("model_name, month_start", 100)}) USING (model_name, month_start, cut_no)
"""

MODEL_SWAP_SET = f"""
WITH used AS (
    SELECT * FROM ({CLEAN_SCORES}) WHERE score IS NOT NULL
), verdicts AS (
    SELECT payment_id, model_name, if(max(score) > 0.5, 'reject', 'accept') AS decision
    FROM used GROUP BY payment_id, model_name
), payments AS (
    SELECT payment_id, bool_or(is_fraud = 1) AS fraud, max(amount) AS amount FROM used GROUP BY ALL
)
SELECT a.model_name AS model_a, b.model_name AS model_b,
       a.decision AS decision_a, b.decision AS decision_b,
       count(*) AS payment_count, count(*) FILTER (fraud) AS fraud_count,
       coalesce(sum(amount) FILTER (fraud), 0) AS fraud_amount
FROM payments JOIN verdicts AS a USING (payment_id) JOIN verdicts AS b USING (payment_id)
WHERE a.model_name < b.model_name GROUP BY ALL
"""
