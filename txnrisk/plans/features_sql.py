"""DuckDB reference queries for ``plans.features``, windowing over each card's full history."""

from txnrisk.columns import HISTORY_FEATURES


def finite(name: str) -> str:
    return f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END"


CLEAN_TRANSACTIONS = f"""
SELECT * REPLACE (
    {finite("amount")} AS amount,
    {finite("latitude")} AS latitude, {finite("longitude")} AS longitude,
    {finite("signal_a")} AS signal_a, {finite("signal_b")} AS signal_b)
FROM card_transactions
"""

SPLIT_TRANSACTIONS = f"""
SELECT *, if(row_number() OVER (ORDER BY txn_id DESC) <= ceil(count(*) OVER () / 5),
             'test', 'train') AS split_name
FROM ({CLEAN_TRANSACTIONS})
"""

# Apply Vincenty's formula to each pair of valid points in `legs`. It does not converge for nearly
# antipodal points; the tests check those by integrating the geodesic instead.
LEG_DISTANCES = """
WITH RECURSIVE iterated AS (
    SELECT txn_id, scope, 1 / 298.257223563::DOUBLE AS f,
           atan((1 - f) * tan(radians(from_lat))) AS u1, atan((1 - f) * tan(radians(to_lat))) AS u2,
           radians((to_lon - from_lon) % 360) AS lon, 0 AS step,
           0::DOUBLE AS sigma, 0::DOUBLE AS cos2_alpha, 0::DOUBLE AS cos_mid, lon AS omega
    FROM legs
    UNION ALL
    SELECT txn_id, scope, f, u1, u2, lon, step + 1, s, c2a, mid,
           lon + (1 - c) * f * sin_a * (s + c * sin(s) * (mid + c * cos(s) * (2 * mid * mid - 1)))
    FROM (
        SELECT *,
               sqrt((cos(u2) * sin(omega)) ** 2
                    + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(omega)) ** 2) AS sin_s,
               atan2(sin_s, sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(omega)) AS s,
               if(sin_s = 0, 0, cos(u1) * cos(u2) * sin(omega) / sin_s) AS sin_a,
               1 - sin_a ** 2 AS c2a,
               if(c2a <= 0, 0, cos(s) - 2 * sin(u1) * sin(u2) / c2a) AS mid,
               f / 16 * c2a * (4 + f * (4 - 3 * c2a)) AS c
        FROM iterated WHERE step < 15)
)
SELECT txn_id, scope,
       6378.137 * (1 - f) * a * (sigma - b * sin(sigma) * (cos_mid + b / 4 * (
           cos(sigma) * (2 * cos_mid ** 2 - 1)
           - b / 6 * cos_mid * (4 * sin(sigma) ** 2 - 3) * (4 * cos_mid ** 2 - 3)))) AS km
FROM (
    SELECT *, cos2_alpha * (1 / (1 - f) ** 2 - 1) AS uu,
           1 + uu / 16384 * (4096 + uu * (-768 + uu * (320 - 175 * uu))) AS a,
           uu / 1024 * (256 + uu * (-128 + uu * (74 - 47 * uu))) AS b
    FROM iterated WHERE step = 15)
"""


def _histories_sql(order_by: str, condition: str = "true") -> str:
    return f"""
WITH windowed AS (
    SELECT *, credit_card_number IS NOT NULL AS has_card,
           has_card AND merchant IS NOT NULL AS has_both,
           lag(txn_id) OVER card AS previous_txn_id,
           txn_time - lag(txn_time) OVER card AS card_gap,
           txn_time - lag(txn_time) OVER shop AS shop_gap,
           lag(latitude) OVER card AS card_lat, lag(longitude) OVER card AS card_lon,
           lag(latitude) OVER shop AS shop_lat, lag(longitude) OVER shop AS shop_lon,
           avg(amount) OVER shop AS mean_so_far, stddev_samp(amount) OVER shop AS std_so_far,
           avg(amount) OVER earlier AS mean_before, stddev_samp(amount) OVER earlier AS std_before,
           row_number() OVER shop AS visit, row_number() OVER card AS so_far,
           count(*) OVER (PARTITION BY credit_card_number) AS total
    FROM ({SPLIT_TRANSACTIONS}) WHERE {condition}
    WINDOW card AS (PARTITION BY credit_card_number ORDER BY {order_by}),
           shop AS (PARTITION BY credit_card_number, merchant ORDER BY {order_by}),
           earlier AS (PARTITION BY credit_card_number, merchant ORDER BY {order_by}
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), legs AS (
    SELECT * FROM (
        SELECT txn_id, 'card', card_lat, card_lon, latitude, longitude FROM windowed UNION ALL
        SELECT txn_id, 'shop', shop_lat, shop_lon, latitude, longitude FROM windowed
    ) AS both_scopes (txn_id, scope, from_lat, from_lon, to_lat, to_lon)
    WHERE abs(from_lat) <= 90 AND abs(to_lat) <= 90 AND abs(from_lon) <= 180 AND abs(to_lon) <= 180
), distances AS (
    SELECT txn_id, max(km) FILTER (scope = 'card') AS card_km,
           max(km) FILTER (scope = 'shop') AS shop_km
    FROM ({LEG_DISTANCES}) GROUP BY txn_id
)
SELECT *, if(has_card, card_gap, NULL)::DOUBLE AS time_between_transactions,
       if(has_both, shop_gap, NULL)::DOUBLE AS time_between_transactions_by_merchant,
       if(has_both, mean_so_far, NULL) AS running_mean_amount_by_merchant,
       if(has_both, std_so_far, NULL) AS running_std_amount_by_merchant,
       if(has_both, mean_before + 2 * std_before, NULL) AS amount_limit,
       if(amount - amount_limit > 1e-6, 1, 0) AS is_anormal_amount,
       if(has_both, visit, NULL) AS times_using_same_merchant,
       if(has_card, total, NULL) AS num_transactions_by_cc,
       if(has_card, so_far, NULL) AS transactions_so_far,
       if(has_card AND card_lat + card_lon IS NOT NULL, card_km, 0)
           AS distance_between_transactions,
       if(has_both AND shop_lat + shop_lon IS NOT NULL, shop_km, 0)
           AS distance_between_transactions_by_merchant
FROM windowed LEFT JOIN distances USING (txn_id)
"""


def woe_sql(transactions_sql: str) -> str:
    return f"""
SELECT *, ln(((legit_count + 0.5) / (sum(legit_count) OVER () + 0.5 * count(*) OVER ()))
             / ((fraud_count + 0.5) / (sum(fraud_count) OVER () + 0.5 * count(*) OVER ()))) AS woe
FROM (SELECT merchant, count(*) FILTER (is_fraud = 1) AS fraud_count,
             count(*) FILTER (is_fraud = 0) AS legit_count
      FROM ({transactions_sql}) WHERE merchant IS NOT NULL GROUP BY merchant)
"""


HISTORIES = _histories_sql("txn_id")
HISTORIES_BY_TIME = _histories_sql("txn_time, txn_id", "txn_time IS NOT NULL")
HISTORY_COLUMNS = ", ".join(HISTORY_FEATURES)
POINT_IN_TIME_COLUMNS = HISTORY_COLUMNS.replace(
    "num_transactions_by_cc", "transactions_so_far AS num_transactions_by_cc"
)

TIME_DELTA = f"""
SELECT txn_id, time_between_transactions, time_between_transactions_by_merchant FROM ({HISTORIES})
"""

RUNNING_AMOUNT_STATS = f"""
SELECT txn_id, running_mean_amount_by_merchant, running_std_amount_by_merchant FROM ({HISTORIES})
"""

ABNORMAL_AMOUNT = f"SELECT txn_id, amount_limit, is_anormal_amount FROM ({HISTORIES})"

MERCHANT_VISIT_NUMBER = f"SELECT txn_id, times_using_same_merchant FROM ({HISTORIES})"

CARD_TRANSACTION_COUNT = f"""
SELECT txn_id, num_transactions_by_cc, transactions_so_far FROM ({HISTORIES})
"""

TRAVEL_DISTANCE = f"""
SELECT txn_id, distance_between_transactions, distance_between_transactions_by_merchant
FROM ({HISTORIES})
"""

HISTORY_FEATURE_TABLE = f"SELECT txn_id, {HISTORY_COLUMNS} FROM ({HISTORIES})"

POINT_IN_TIME_FEATURES = (
    f"SELECT txn_id, {POINT_IN_TIME_COLUMNS} FROM ({HISTORIES_BY_TIME})"
)

IMPOSSIBLE_TRAVEL = f"""
SELECT txn_id, previous_txn_id, credit_card_number, card_gap::DOUBLE AS gap_seconds,
       card_km AS distance_km, card_km * 3600 / nullif(abs(card_gap), 0) AS speed_kmh, is_fraud
FROM ({HISTORIES})
WHERE has_card AND card_km > 100 AND card_km * 3600 > 900 * abs(card_gap)
"""

ABNORMAL_RULE_REVIEW = f"""
SELECT confidence, count(*) FILTER (flagged) AS flagged_count,
       count(*) FILTER (flagged AND is_fraud = 1) AS flagged_frauds,
       flagged_frauds / greatest(flagged_count, 1) AS fraud_precision,
       flagged_frauds / greatest(count(*) FILTER (is_fraud = 1), 1) AS fraud_recall,
       coalesce(sum(amount) FILTER (flagged AND is_fraud = 1), 0) AS fraud_amount,
       coalesce(sum(amount) FILTER (flagged AND is_fraud = 0), 0) AS legit_amount
FROM (SELECT *, is_fraud IN (0, 1) AND has_both
                AND amount - (mean_before + confidence * std_before) > 1e-6 AS flagged
      FROM (SELECT unnest([1, 2, 3]) AS confidence) LEFT JOIN ({HISTORIES}) ON true)
GROUP BY confidence
"""

ORDERED_SPLIT = f"SELECT txn_id, split_name FROM ({SPLIT_TRANSACTIONS})"

WOE_FIT = woe_sql(f"SELECT * FROM ({SPLIT_TRANSACTIONS}) WHERE split_name = 'train'")

WOE_ENCODE = f"""
SELECT txn_id, split_name, woe AS transformed_merchant
FROM ({SPLIT_TRANSACTIONS}) LEFT JOIN ({WOE_FIT}) USING (merchant)
"""

FEATURE_SETS = f"""
SELECT txn_id, credit_card_number, txn_time, merchant, amount, latitude, longitude, is_online,
       signal_a, signal_b, is_fraud, {HISTORY_COLUMNS}, woe AS transformed_merchant, split_name
FROM ({HISTORIES}) LEFT JOIN ({WOE_FIT}) USING (merchant)
"""

TRAINING_SET = f"SELECT * FROM ({FEATURE_SETS}) WHERE split_name = 'train'"
