"""DuckDB reference queries for ``plans.saved_models``, using joins against the model tables."""

from txnrisk.columns import MODEL_FEATURES
from txnrisk.plans.decisions_sql import CUT_TABLE, flag_policy_cuts_sql
from txnrisk.plans.distributions_sql import unpivot_features_sql

Z_SCORES = f"""
SELECT row_id, feature_no, feature_name, (coalesce(x, fill_value) - centre) / spread AS z_value,
       x IS NULL AS was_filled
FROM ({unpivot_features_sql("FROM model_inputs", MODEL_FEATURES)}) JOIN model_features USING (feature_name)
"""

LINEAR_TERMS = f"""
SELECT row_id, feature_no, feature_name, weight * (z_value - mean_z) AS attribution,
       intercept + sum(weight * mean_z) OVER (PARTITION BY row_id) AS base_value,
       1 / (1 + exp(-intercept - sum(weight * z_value) OVER (PARTITION BY row_id))) AS score
FROM (SELECT *, avg(z_value) OVER (PARTITION BY feature_name) AS mean_z FROM ({Z_SCORES}))
JOIN model_features USING (feature_no, feature_name)
"""

# Assign a bit to each feature on a leaf's decision path. `met` is the bitmask of the features
# whose split conditions the row satisfies.
_LEAF_PATTERNS = f"""
WITH conditions AS (
    SELECT *, 1 << (dense_rank() OVER (PARTITION BY leaf_id ORDER BY feature_name) - 1) AS bit
    FROM (SELECT leaf_id, leaf_value, unnest(tests, recursive := true) FROM model_leaves)
), leaves AS (
    SELECT leaf_id, leaf_value, bit_or(bit) AS every_bit FROM conditions GROUP BY ALL
), patterns AS MATERIALIZED (
    SELECT row_id, leaf_id, bit_or(bit) - bit_or(if(above = (z_value > threshold), 0, bit)) AS met
    FROM ({Z_SCORES}) JOIN conditions USING (feature_name) GROUP BY ALL
), margins AS (
    SELECT row_id, sum(if(met = every_bit, leaf_value, 0)) AS margin
    FROM patterns JOIN leaves USING (leaf_id) GROUP BY ALL
)"""

POPULATION_SCORES = f"""
{_LEAF_PATTERNS}
SELECT row_id, linear_score, (linear_score > 0.5)::INT AS linear_prediction,
       1 / (1 + exp(-margin)) AS tree_score, (tree_score > 0.5)::INT AS tree_prediction
FROM (SELECT row_id, max(score) AS linear_score FROM ({LINEAR_TERMS}) GROUP BY row_id)
JOIN margins USING (row_id)
"""

POPULATION_CUTS = f"""
WITH model_scores AS (
    SELECT 'tree' AS model_name, now() AS scored_at, amount, is_fraud, tree_score AS score
    FROM model_inputs JOIN ({POPULATION_SCORES}) USING (row_id)
)
SELECT * EXCLUDE (model_name) FROM ({flag_policy_cuts_sql(CUT_TABLE, "model_name")})
"""

LINEAR_ATTRIBUTIONS = (
    f"SELECT row_id, feature_name, attribution, base_value FROM ({LINEAR_TERMS})"
)

# Compute Shapley values by summing over feature coalitions. At each leaf, a coalition's value is
# the leaf value times the fraction of rows that satisfy the other features' split conditions,
# provided the explained row satisfies the conditions on the coalition's features.
TREE_ATTRIBUTIONS = f"""
{_LEAF_PATTERNS}, seen AS (
    SELECT leaf_id, met, count(*) / (SELECT count(*) FROM model_inputs) AS share
    FROM patterns GROUP BY leaf_id, met
), coalitions AS (
    SELECT leaf_id, coalition, bit_count(every_bit) AS n, bit_count(coalition) AS k,
           sum(if((met | coalition) = every_bit, share * leaf_value, 0)) AS worth
    FROM (SELECT *, unnest(range(every_bit + 1)) AS coalition FROM leaves) JOIN seen USING (leaf_id)
    GROUP BY ALL
), shares AS (
    SELECT leaf_id, met, feature_name,
           sum(worth / gamma(n + 1) * if((coalition & bit) > 0, gamma(k) * gamma(n - k + 1),
                                         -gamma(k + 1) * gamma(n - k))) AS share
    FROM seen JOIN coalitions USING (leaf_id)
    JOIN (SELECT DISTINCT leaf_id, feature_name, bit FROM conditions) USING (leaf_id)
    WHERE (met & coalition) = coalition GROUP BY ALL
)
SELECT row_id, feature_name, coalesce(total, 0) AS attribution,
       (SELECT avg(margin) FROM margins) AS base_value
FROM ({Z_SCORES})
LEFT JOIN (SELECT row_id, feature_name, sum(share) AS total
           FROM patterns JOIN shares USING (leaf_id, met) GROUP BY ALL) USING (row_id, feature_name)
"""

# The sums above leave floating-point error in attributions that should be exactly 0. Round before
# ranking so that this error does not break ties.
ATTRIBUTION_SUMMARY = f"""
SELECT model_kind, feature_name,
       (row_number() OVER (PARTITION BY model_kind
                           ORDER BY round(avg(abs(attribution)), 12) DESC, feature_name))::INT
           AS feature_rank,
       avg(abs(attribution)) AS mean_abs_attribution, min(attribution) AS min_attribution,
       quantile_cont(attribution, 0.05) AS p05, quantile_cont(attribution, 0.5) AS p50,
       quantile_cont(attribution, 0.95) AS p95, max(attribution) AS max_attribution
FROM (SELECT 'linear' AS model_kind, * FROM ({LINEAR_ATTRIBUTIONS})
      UNION ALL SELECT 'tree', * FROM ({TREE_ATTRIBUTIONS}))
GROUP BY model_kind, feature_name QUALIFY feature_rank <= 30
"""

REJECTION_REASONS = f"""
SELECT row_id,
       (row_number() OVER (PARTITION BY row_id ORDER BY attribution DESC, feature_no))::INT
           AS reason_rank,
       feature_name, attribution, score
FROM ({LINEAR_TERMS}) WHERE score > 0.5 AND attribution > 0 QUALIFY reason_rank <= 3
"""
