"""DuckDB reference queries for the ``plans.preparation`` results with exact expected values."""

from txnrisk.columns import MODEL_FEATURES
from txnrisk.plans.features_sql import finite


def _feature_select_list(template: str) -> str:
    return ", ".join(f"{template.format(name)} AS {name}" for name in MODEL_FEATURES)


CLEAN_POPULATION = f"""
SELECT row_id, is_fraud, {_feature_select_list(finite("{0}"))},
       row_number() OVER (ORDER BY row_id DESC) > ceil(count(*) OVER () / 5) AS trains
FROM model_inputs
"""

MEAN_IMPUTED = f"""
SELECT trains, row_id, {_feature_select_list("coalesce({0}, avg({0}) FILTER (trains) OVER (), 0)")}
FROM ({CLEAN_POPULATION})
"""

IMPUTED_FEATURES = f"""
SELECT 'mean' AS strategy, * EXCLUDE (trains) FROM ({MEAN_IMPUTED})
UNION ALL
SELECT 'zero', row_id, {_feature_select_list("coalesce({0}, 0)")} FROM ({CLEAN_POPULATION})
"""

_Z_SCORE_TEMPLATE = """
if(stddev_pop({0}) FILTER (trains) OVER () > 1e-12,
   ({0} - avg({0}) FILTER (trains) OVER ()) / stddev_pop({0}) FILTER (trains) OVER (), 0)
"""

STANDARDIZED_FEATURES = (
    f"SELECT row_id, {_feature_select_list(_Z_SCORE_TEMPLATE)} FROM ({MEAN_IMPUTED})"
)

MINORITY_NEIGHBOURS = f"""
WITH frauds AS (
    SELECT row_id, {_feature_select_list("coalesce({0}, avg({0}) OVER (), 0)")}
    FROM ({CLEAN_POPULATION}) WHERE is_fraud IN (0, 1) QUALIFY is_fraud = 1
), pairs AS (
    SELECT a.row_id, b.row_id AS neighbour_id,
           sqrt({" + ".join(f"(a.{name} - b.{name}) ** 2" for name in MODEL_FEATURES)}) AS distance
    FROM frauds AS a JOIN frauds AS b ON a.row_id <> b.row_id
)
SELECT row_id,
       (row_number() OVER (PARTITION BY row_id ORDER BY distance, neighbour_id))::INT
           AS neighbour_rank,
       neighbour_id, distance
FROM pairs QUALIFY neighbour_rank <= 5
"""
