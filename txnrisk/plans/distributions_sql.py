"""DuckDB reference queries for ``plans.distributions``."""

from collections.abc import Sequence

from txnrisk.columns import MODEL_FEATURES
from txnrisk.plans.distributions import BINNED_FEATURES, FLAG_FEATURES, VIOLIN_FEATURES
from txnrisk.plans.features_sql import FEATURE_SETS, TRAINING_SET, finite


def unpivot_features_sql(query: str, features: Sequence[str]) -> str:
    """Build SQL that unpivots ``features`` into ``feature_name`` and its finite value ``x``."""
    value_exprs = ", ".join(map(finite, features))
    unpivot_exprs = (
        f"unnest({list(features)}) AS feature_name, unnest([{value_exprs}]) AS x"
    )
    return f"SELECT *, {unpivot_exprs} FROM ({query})"


def _binned(query: str, features: Sequence[str], fit_filter: str = "true") -> str:
    """Build the start of a WITH clause defining the ``edges`` and ``binned`` CTEs.

    Bin edges are computed from the rows that match ``fit_filter``.
    """
    return f"""
WITH stacked AS MATERIALIZED ({unpivot_features_sql(query, features)}), sorted AS (
    SELECT feature_name, x, coalesce(lead(x) OVER rising, x) AS next_x,
           row_number() OVER rising - 1 AS place,
           count(*) OVER (PARTITION BY feature_name) - 1 AS last
    FROM stacked WHERE x IS NOT NULL AND {fit_filter}
    WINDOW rising AS (PARTITION BY feature_name ORDER BY x)
), edges AS (
    SELECT feature_name,
           list_sort(list(DISTINCT x + (next_x - x) * (fifth * last % 5 / 5))) AS edges
    FROM (SELECT *, unnest(range(6)) AS fifth FROM sorted)
    WHERE place = fifth * last // 5 GROUP BY feature_name
), binned AS (
    SELECT *, if(x IS NULL, -1, coalesce(len([e FOR e IN edges[2:-2] IF e < x]), 0))::INT AS bin_no
    FROM stacked LEFT JOIN edges USING (feature_name)
)"""


QUANTILE_BINS = f"""
{_binned("FROM card_transactions", ["amount"])}
SELECT txn_id, bin AS bin_no, edges[bin + 1] AS lower_edge, edges[bin + 2] AS upper_edge
FROM (SELECT txn_id, nullif(bin_no, -1) AS bin, edges || edges AS edges FROM binned)
"""

BIVARIATE_SHARES = f"""
{_binned(TRAINING_SET, BINNED_FEATURES)}
SELECT feature_name, bin::INT AS bin_no,
       edges[bin + 1] AS lower_edge, coalesce(edges[bin + 2], edges[1]) AS upper_edge,
       count(*) FILTER (own_bin = bin AND is_fraud = 1) AS fraud_users,
       count(*) FILTER (own_bin = bin AND is_fraud = 0) AS no_fraud_users,
       100 * fraud_users / nullif(count(*) FILTER (is_fraud = 1), 0) AS fraud_percent,
       100 * no_fraud_users / nullif(count(*) FILTER (is_fraud = 0), 0) AS no_fraud_percent
FROM (SELECT *, bin_no AS own_bin, unnest(range(greatest(len(edges) - 1, 1))) AS bin
      FROM binned WHERE edges IS NOT NULL)
GROUP BY feature_name, bin, edges
"""

_NUMERIC_FEATURES = [name for name in MODEL_FEATURES if name not in FLAG_FEATURES]

BINNED_FEATURE_WOE = f"""
{_binned("FROM model_inputs WHERE is_fraud IN (0, 1)", _NUMERIC_FEATURES)}, shares AS (
    SELECT *, (legit_count + 0.5) / sum(legit_count + 0.5) OVER feature AS a,
           (fraud_count + 0.5) / sum(fraud_count + 0.5) OVER feature AS b
    FROM (SELECT feature_name, bin_no, count(*) FILTER (is_fraud = 1) AS fraud_count,
                 count(*) FILTER (is_fraud = 0) AS legit_count
          FROM binned GROUP BY ALL)
    WINDOW feature AS (PARTITION BY feature_name)
)
SELECT * EXCLUDE (a, b), ln(a / b) AS woe,
       sum((a - b) * ln(a / b)) OVER (PARTITION BY feature_name) AS information_value
FROM shares
"""

TRAIN_TEST_SHIFT = f"""
{_binned(FEATURE_SETS, BINNED_FEATURES, "split_name = 'train'")}
SELECT feature_name, bin_no, count(*) FILTER (split_name = 'train') AS train_count,
       count(*) FILTER (split_name = 'test') AS test_count,
       train_count / nullif(sum(train_count) OVER (PARTITION BY feature_name), 0) AS train_share,
       test_count / nullif(sum(test_count) OVER (PARTITION BY feature_name), 0) AS test_share
FROM binned GROUP BY feature_name, bin_no
"""

VIOLIN_VALUES = f"""
SELECT feature_name, merchant, is_fraud, x FROM ({unpivot_features_sql(TRAINING_SET, VIOLIN_FEATURES)})
WHERE merchant IS NOT NULL AND is_fraud IN (0, 1) AND x IS NOT NULL
"""

CLASS_DISTRIBUTION = f"""
WITH violin AS MATERIALIZED ({VIOLIN_VALUES}), boxes AS (
    SELECT feature_name, merchant, is_fraud, count(*) AS value_count, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3
    FROM violin GROUP BY ALL
)
SELECT boxes.*, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (x <= q3 + 1.5 * (q3 - q1)) AS whisker_high
FROM boxes JOIN violin USING (feature_name, merchant, is_fraud) GROUP BY ALL
"""

CLASS_DENSITY = f"""
WITH violin AS MATERIALIZED ({VIOLIN_VALUES}), groups AS (
    SELECT feature_name, merchant, is_fraud, stddev_samp(x) * count(*) ** -0.2 AS h,
           min(x) - 2 * h AS lo, max(x) + 2 * h AS hi
    FROM violin GROUP BY feature_name, merchant, is_fraud HAVING stddev_samp(x) >= 1e-6
), curves AS (
    SELECT feature_name, merchant, is_fraud, point::INT AS point_no, h AS bandwidth, grid_value,
           avg(exp(-0.5 * ((grid_value - x) / h) ** 2)) / (h * sqrt(2 * pi())) AS density
    FROM (SELECT *, lo + point * (hi - lo) / 99 AS grid_value
          FROM (SELECT *, unnest(range(100)) AS point FROM groups))
    JOIN violin USING (feature_name, merchant, is_fraud)
    GROUP BY feature_name, merchant, is_fraud, point, h, grid_value
)
SELECT * REPLACE (if(density < 1e-30, 0, density) AS density) FROM curves
"""
