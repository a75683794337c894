"""DuckDB reference queries for the expected final output of ``plans.streams``."""

from txnrisk.columns import PASS_THROUGH_FEATURES
from txnrisk.plans.decisions_sql import CLEAN_SCORES
from txnrisk.plans.features_sql import (
    HISTORIES,
    POINT_IN_TIME_COLUMNS,
    WOE_FIT,
    finite,
    woe_sql,
)
from txnrisk.plans.saved_models_sql import LINEAR_TERMS

SCORING_RESPONSES = f"""
WITH requests AS (
    SELECT DISTINCT request_id, if(json_valid(payload), payload, NULL) AS body FROM score_requests
), terms AS (
    SELECT *, json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.' || feature_name), 'NULL')
                  IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AS valid,
           TRY_CAST(json_extract_string(body, '$.' || feature_name) AS DOUBLE) AS x
    FROM requests, model_features
)
SELECT request_id, if(score IS NULL, 'invalid', 'scored') AS status, score,
       CASE WHEN score <= 0.5 THEN 'accept' WHEN score > 0.5 THEN 'reject' END AS decision
FROM (SELECT request_id, if(bool_and(valid), 1 / (1 + exp(-max(intercept) - sum(
                 weight * (coalesce({finite("x")}, fill_value) - centre) / spread))), NULL) AS score
      FROM terms GROUP BY request_id)
"""

FEATURES_ON_ARRIVAL = f"SELECT txn_id, {POINT_IN_TIME_COLUMNS} FROM ({HISTORIES})"

DECISIONS_ON_ARRIVAL = f"""
WITH model_inputs AS (
    SELECT txn_id AS row_id, {", ".join(PASS_THROUGH_FEATURES)}, {POINT_IN_TIME_COLUMNS},
           woe AS transformed_merchant
    FROM ({HISTORIES}) LEFT JOIN ({WOE_FIT}) USING (merchant)
)
SELECT row_id AS txn_id, max(score) AS score, if(max(score) <= 0.5, 'accept', 'reject') AS decision
FROM ({LINEAR_TERMS}) GROUP BY row_id
"""

CURRENT_WOE = woe_sql("FROM card_transactions")

DAILY_DECISIONS = f"""
SELECT model_name, score_day, count(*) AS row_count,
       count(*) FILTER (score <= 0.5) AS accepted_count,
       count(*) FILTER (score > 0.5) AS rejected_count,
       avg(is_fraud) FILTER (score <= 0.5 AND is_fraud IN (0, 1)) AS chargeback_rate,
       coalesce(sum(amount) FILTER (score <= 0.5 AND is_fraud = 1), 0) AS amount_lossed,
       coalesce(sum(amount) FILTER (score > 0.5 AND is_fraud = 1), 0) AS amount_saved,
       coalesce(chargeback_rate > 0.012, false) AS over_limit
FROM ({CLEAN_SCORES}) GROUP BY model_name, score_day
"""
