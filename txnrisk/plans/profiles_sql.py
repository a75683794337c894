"""DuckDB reference queries for ``plans.profiles``, with one subquery per column or column pair."""

from collections.abc import Iterable
from itertools import combinations, permutations, product

from txnrisk.columns import MODEL_FEATURES
from txnrisk.plans.features_sql import (
    CLEAN_TRANSACTIONS,
    SPLIT_TRANSACTIONS,
    TRAINING_SET,
)

_NUMERIC_COLUMNS = (
    "txn_time",
    "amount",
    "latitude",
    "longitude",
    "signal_a",
    "signal_b",
)
_FLAG_COLUMNS = ("is_online", "is_fraud")
_IDENTIFIER_COLUMNS = ("credit_card_number", "merchant")


def _union_sql(
    template: str, format_args: Iterable, source_sql: str = CLEAN_TRANSACTIONS
) -> str:
    """Build a UNION ALL over ``source_sql``, formatting ``template`` with each column or tuple."""
    queries = (
        template.format(*([arg] if isinstance(arg, str) else arg))
        for arg in format_args
    )
    union_query = " UNION ALL ".join(f"({query})" for query in queries)
    return f"WITH payments AS MATERIALIZED ({source_sql}) {union_query}"


CLASS_TOTALS = f"""
SELECT split_name,
       CASE is_fraud WHEN 1 THEN 'fraud' WHEN 0 THEN 'legit' ELSE 'unlabelled' END AS class_name,
       count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY split_name) AS row_share,
       coalesce(sum(amount), 0) AS amount_sum
FROM ({SPLIT_TRANSACTIONS}) GROUP BY split_name, class_name
"""

PROFILE_TABLE = f"""
SELECT (SELECT count(*) FROM card_transactions) AS row_count, 10 AS column_count,
       count(*) AS distinct_rows,
       (SELECT count(*) FROM card_transactions) - count(*) AS duplicate_rows
FROM (SELECT DISTINCT * EXCLUDE (txn_id) FROM ({CLEAN_TRANSACTIONS}))
"""

PROFILE_COLUMNS = _union_sql(
    """
SELECT '{0}' AS column_name, count({0}) AS present_count, count(*) - count({0}) AS missing_count,
       count(DISTINCT {0}) AS distinct_count,
       CASE WHEN '{0}' = 'merchant'
            THEN if(distinct_count <= 100 OR distinct_count * 3 <= present_count,
                    'categorical', 'text')
            WHEN distinct_count = 2 AND bool_and(TRY_CAST({0} AS DOUBLE) IN (0, 1)) THEN 'boolean'
            ELSE if(distinct_count <= 10, 'categorical', 'numeric') END AS column_kind
FROM payments
""",
    _IDENTIFIER_COLUMNS + _FLAG_COLUMNS + _NUMERIC_COLUMNS,
)

PROFILE_NUMERIC = _union_sql(
    """
SELECT '{0}' AS column_name, count(x) AS value_count, count(*) FILTER (x = 0) AS zero_count,
       min(x) AS min_value, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95,
       max(x) AS max_value, max(x) - min(x) AS value_range, p75 - p25 AS iqr, sum(x) AS sum_value,
       avg(x) AS mean_value, var_samp(x) AS variance_value, stddev_samp(x) AS std_value,
       if(min(x) < max(x), skewness(centred), NULL) AS skewness_value,
       if(min(x) < max(x), kurtosis(centred), NULL) AS kurtosis_value
FROM (SELECT {0}::DOUBLE AS x, {0} - avg({0}) OVER () AS centred FROM payments)
""",
    _NUMERIC_COLUMNS,
)

PROFILE_HISTOGRAM = _union_sql(
    """
WITH placed AS (
    SELECT min(x) OVER () AS lo, max(x) OVER () AS hi,
           if(lo = hi, 0, least(floor(10 * (x - lo) / (hi - lo)), 9)) AS bin_no
    FROM (SELECT {0}::DOUBLE AS x FROM payments WHERE {0} IS NOT NULL)
), bins AS (
    SELECT lo, hi, unnest(range(if(lo = hi, 1, 10))) AS bin_no
    FROM (SELECT DISTINCT lo, hi FROM placed)
)
SELECT '{0}' AS column_name, bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / 10 AS lower_edge,
       if(bin_no = 9, hi, lo + (bin_no + 1) * (hi - lo) / 10) AS upper_edge,
       count(placed.lo) AS value_count, value_count / sum(value_count) OVER () AS value_share
FROM bins LEFT JOIN placed USING (lo, hi, bin_no) GROUP BY lo, hi, bins.bin_no
""",
    _NUMERIC_COLUMNS,
)

PROFILE_TOP_VALUES = _union_sql(
    """
SELECT '{0}' AS column_name, '{1}' AS list_name,
       (row_number() OVER (ORDER BY {2}))::INT AS list_rank,
       if('{0}' IN ('merchant', 'credit_card_number'), x::VARCHAR, NULL) AS text_value,
       if(text_value IS NULL, TRY_CAST(x AS DOUBLE), NULL) AS number_value,
       n AS value_count, n / sum(n) OVER () AS value_share
FROM (SELECT {0} AS x, count(*) AS n FROM payments WHERE {0} IS NOT NULL GROUP BY x)
QUALIFY list_rank <= 10
""",
    [
        (name, "frequent", "n DESC, x")
        for name in _IDENTIFIER_COLUMNS + _FLAG_COLUMNS + _NUMERIC_COLUMNS
    ]
    + [(name, "smallest", "x") for name in _NUMERIC_COLUMNS]
    + [(name, "largest", "x DESC") for name in _NUMERIC_COLUMNS],
)

PEARSON_CORRELATIONS = _union_sql(
    """
SELECT '{0}' AS column_a, '{1}' AS column_b, count(*) AS pair_count,
       if(min({0}) < max({0}) AND min({1}) < max({1}), corr({0}, {1}), NULL) AS correlation
FROM payments WHERE {0} IS NOT NULL AND {1} IS NOT NULL
""",
    combinations(sorted(_NUMERIC_COLUMNS + _FLAG_COLUMNS), 2),
)

UNCERTAINTY_COEFFICIENTS = _union_sql(
    """
SELECT '{0}' AS target_column, '{1}' AS given_column, count(*) AS pair_count,
       if(min(targets) = count(*), 1,
          avg(ln(joint * n / (targets * givens))) / avg(ln(n / targets))) AS uncertainty
FROM (SELECT count(*) OVER () AS n, count(*) OVER (PARTITION BY {0}, {1}) AS joint,
             count(*) OVER (PARTITION BY {0}) AS targets, count(*) OVER (PARTITION BY {1}) AS givens
      FROM payments WHERE {0} IS NOT NULL AND {1} IS NOT NULL)
""",
    permutations(_IDENTIFIER_COLUMNS + _FLAG_COLUMNS, 2),
)

CORRELATION_RATIOS = _union_sql(
    """
SELECT '{0}' AS category_column, '{1}' AS numeric_column, count(*) AS pair_count,
       if(min(x) < max(x), sqrt(sum((own - overall) ** 2) / sum((x - overall) ** 2)), NULL)
           AS correlation_ratio
FROM (SELECT {1} AS x, avg({1}) OVER (PARTITION BY {0}) AS own, avg({1}) OVER () AS overall
      FROM payments WHERE {0} IS NOT NULL AND {1} IS NOT NULL)
""",
    product(("merchant", *_FLAG_COLUMNS), _NUMERIC_COLUMNS),
)

_OVERVIEW_ROW = """
SELECT '{0}' AS feature_name, count(x) AS present_count, count(*) - count(x) AS missing_count,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, median(x) AS median_value,
       stddev_samp(x) AS std_value,
       avg(x) FILTER (y = 1) AS fraud_mean, avg(x) FILTER (y = 0) AS legit_mean,
       nullif(corr(x, y), 'NaN'::DOUBLE) AS label_correlation
FROM (SELECT {0}::DOUBLE AS x, is_fraud AS y FROM payments)
"""

RAW_DATA_OVERVIEW = f"""
SELECT counts.* EXCLUDE (column_kind),
       min_value, max_value, mean_value, median_value, std_value, label_correlation
FROM ({PROFILE_COLUMNS}) AS counts
LEFT JOIN ({_union_sql(_OVERVIEW_ROW, _NUMERIC_COLUMNS + _FLAG_COLUMNS)}) ON feature_name = column_name
"""

TRAIN_SET_OVERVIEW = _union_sql(_OVERVIEW_ROW, MODEL_FEATURES, TRAINING_SET)
