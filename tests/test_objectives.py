"""Tests for ranking and tuning classifiers by a caller-specified objective."""

import duckdb
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from tests.test_cli import run
from txnrisk.models.selection import required_objective_columns, leaderboard
from txnrisk.sources.formats import create_small_table
from txnrisk.sources.outputs import read_output
from txnrisk.sources.tables import TRANSACTIONS

COST_SQL = """avg(CASE
    WHEN is_fraud = 1 AND score <= 0.5 AND isfinite(amount) THEN greatest(amount, 0)
    WHEN is_fraud = 0 AND score > 0.5 THEN 5 ELSE 0 END)"""


def compute_mean_costs(output_dir, table, key, fold_col="fold_no"):
    scores_path = f"'{output_dir}/{table}.parquet/*.parquet'"
    fold_sql = f"SELECT {key}, {COST_SQL} AS cost FROM {scores_path} GROUP BY {key}, {fold_col}"
    return dict(
        duckdb.sql(f"SELECT {key}, avg(cost) FROM ({fold_sql}) GROUP BY ALL").fetchall()
    )


@pytest.mark.parametrize(
    ("objective", "order"),
    [
        (lambda: "recall", ["eager", "sharp", "timid"]),
        (lambda: "mcc", ["sharp", "eager", "timid"]),
        (
            lambda: MulticlassClassificationEvaluator(metricName="logLoss"),
            ["sharp", "timid", "eager"],
        ),
    ],
)
def test_leaderboard_ranks_by_objective_with_undefined_values_last(
    spark, objective, order
):
    scores = {"eager": (0.9, 0.8), "timid": (0.1, 0.2), "sharp": (0.1, 0.9)}
    records = [
        (name, 0, label, scores[name][label]) for name in scores for label in (0, 1)
    ]
    schema = "model_name string, fold_no int, is_fraud int, score double"
    ranked_df = leaderboard(
        create_small_table(spark, records, schema), list(scores), objective=objective()
    )
    assert [
        row.model_name for row in ranked_df.orderBy("model_rank").collect()
    ] == order


def test_study_tunes_for_cost_when_amount_is_not_a_feature(spark, odd_dir, tmp_path):
    options = """--rank-by kappa --tune-for cost_per_payment --encode-in-folds --balancing none
                 --dropped credit_card_number txn_time merchant latitude longitude amount
                 --classifiers logistic --folds 2 --trials 1"""
    run(spark, "study", TRANSACTIONS.path(odd_dir), tmp_path, *options.split())
    assert "mean_kappa" in read_output(spark, tmp_path, "leaderboard").columns
    trials_df = read_output(spark, tmp_path, "tuning_trials").select(
        "trial_no", "mean_objective"
    )
    expected = compute_mean_costs(tmp_path, "tuning_scores", "trial_no")
    assert dict(trials_df.collect()) == pytest.approx(expected)
