import math
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import assert_same_rows, column, get_physical_plan, run_sql
from txnrisk import columns as names
from txnrisk.operators.card_history import CardHistory
from txnrisk.operators.features import history_features, running_statistics
from txnrisk.operators.skew import SLICE
from txnrisk.plans import features, features_sql
from txnrisk.sources.formats import create_small_table

SCHEMA = """txn_id long, credit_card_number long, txn_time long, merchant string, amount double,
            latitude double, longitude double"""
DEGREE_EAST, DEGREE_NORTH = 111.319491, 110.574389

# Synthetic payments. Row 5 crosses the date line, row 6 has a duplicate timestamp, row 7 arrives
# late and exceeds a zero-variance amount history, and row 8 is exactly at its anomaly threshold.
PAYMENTS = [
    (0, 1, 10, "a", 100, 0, 0),
    (1, 1, 20, "a", 200, 0, 1),
    (2, 2, 25, "b", 50, 0, 179.5),
    (3, 1, 40, "b", 80, 0, 0),
    (4, 1, 70, "a", 300, 0, 0),
    (5, 2, 70, "b", 50, 0, -179.5),
    (6, 2, 70, "b", 50, 0, -179.5),
    (7, 2, 65, "b", 51, 0, -179.5),
    (8, 1, 100, "a", 400, 1, 0),
    (9, None, 110, "c", 10, 0, 0),
    (10, 1, 120, None, 10, 0, 0),
]
EXPECTED_FEATURES = [
    (None, None, 100, None, 0, 1, 6, 0, 0),
    (10, 10, 150, 70.710678, 0, 2, 6, DEGREE_EAST, DEGREE_EAST),
    (None, None, 50, None, 0, 1, 4, 0, 0),
    (20, None, 80, None, 0, 1, 6, DEGREE_EAST, 0),
    (30, 50, 200, 100, 1, 3, 6, 0, DEGREE_EAST),
    (45, 45, 50, 0, 0, 2, 4, DEGREE_EAST, DEGREE_EAST),
    (0, 0, 50, 0, 0, 3, 4, 0, 0),
    (-5, -5, 50.25, 0.5, 1, 4, 4, 0, 0),
    (30, 30, 250, 129.099445, 0, 4, 6, DEGREE_NORTH, DEGREE_NORTH),
    (None, None, None, None, 0, None, None, 0, 0),
    (20, None, None, None, 0, None, 6, DEGREE_NORTH, 0),
]


def make_single_card_df(spark, amounts):
    """Build a DataFrame of payments with the same card, merchant and timestamp."""
    return create_small_table(
        spark, [(i, 1, 0, "a", x, 0, 0) for i, x in enumerate(amounts)], SCHEMA
    )


def test_features_match_worked_example(spark):
    rows = history_features(
        CardHistory.of(create_small_table(spark, PAYMENTS[::-1], SCHEMA))
    ).collect()
    for row, payment, expected in zip(
        sorted(rows), PAYMENTS, EXPECTED_FEATURES, strict=True
    ):
        assert tuple(row) == pytest.approx(payment + expected)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (features.build_feature_sets, features_sql.FEATURE_SETS),
        (features.point_in_time_features, features_sql.POINT_IN_TIME_FEATURES),
        (features.impossible_travel, features_sql.IMPOSSIBLE_TRAVEL),
    ],
    ids=["by key", "by time", "previous key"],
)
def test_sliced_card_features_match_reference_sql(spark, odd_dir, as_if_huge, job, sql):
    assert_same_rows(job(spark, odd_dir), run_sql(sql, odd_dir))


@pytest.mark.parametrize("by_time", [False, True])
def test_skewed_card_is_split_into_small_slices(spark, as_if_huge, by_time):
    history = CardHistory.of(make_single_card_df(spark, range(200)), by_time=by_time)
    slice_sizes = history.context(["txn_id"]).groupBy(SLICE).count()
    assert slice_sizes.agg(F.max("count")).first()[0] <= 16


def test_running_std_is_zero_for_equal_amounts_and_stable_for_large_ones(
    spark, at_any_size
):
    amounts = [1e12 + 0.1] * 60 + [1e12 + i % 7 for i in range(40)]
    feature_cols = [names.RUNNING_STD, names.IS_ABNORMAL]
    rows = sorted(
        history_features(
            CardHistory.of(make_single_card_df(spark, amounts)), feature_cols
        ).collect()
    )
    assert {row[-2:] for row in rows[1:60]} == {(0.0, 0)}
    assert rows[-1][-2] == pytest.approx(statistics.stdev(amounts), rel=1e-4)


def test_confidence_controls_anomaly_threshold(spark):
    history = CardHistory.of(
        make_single_card_df(spark, [100, 200, 300, 100, math.nan, 200, 100, 1500, 300])
    )
    for confidence, expected_ids in ((2, [2, 7]), (3, [7])):
        df = history_features(history, [names.IS_ABNORMAL], confidence=confidence)
        assert (
            column(df.filter(col(names.IS_ABNORMAL) == 1), "txn_id", "txn_id")
            == expected_ids
        )


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_supports_custom_column_names_and_types(spark, kind):
    renamed_df = create_small_table(spark, PAYMENTS, SCHEMA).selectExpr(
        "* EXCEPT (txn_time, credit_card_number)",
        f"CAST(timestamp_seconds(txn_time) AS {kind}) AS `paid at`",
        "'card ' || credit_card_number AS card",
    )
    history = CardHistory.of(
        renamed_df, names.TransactionColumns(card="card", time="paid at")
    )
    gaps = column(history_features(history, [names.TIME_GAP]), names.TIME_GAP, "txn_id")
    assert gaps == [expected[0] for expected in EXPECTED_FEATURES]


def test_running_statistics_on_arbitrary_column(spark):
    df = running_statistics(create_small_table(spark, PAYMENTS[:5], SCHEMA), "txn_time")
    means = column(df, "running_mean_txn_time_by_merchant", "txn_id")
    assert means == pytest.approx([10, 15, 25, 40, 100 / 3])


def test_all_features_use_single_shuffle_and_no_python_udfs(odd_transactions):
    plan = get_physical_plan(history_features(CardHistory.of(odd_transactions)))
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_feature_scan_prunes_unused_columns(spark, odd_dir):
    plan = get_physical_plan(features.card_transaction_count(spark, odd_dir))
    assert "ReadSchema: struct<txn_id:bigint,credit_card_number:bigint>" in plan
