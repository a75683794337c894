"""Check thresholds and metrics against hand-computed values for eight synthetic scored payments."""

import pytest

from tests.support import get_physical_plan
from txnrisk.operators import cuts
from txnrisk.operators.metrics import Evaluation, rank_models
from txnrisk.plans import decisions
from txnrisk.sources.formats import create_small_table

SCORES = [0.1, 0.25, 0.25, 0.4, 0.5, 0.7, 0.7, 0.9]
LABELS = [0, 0, 0, 1, 0, 0, 1, 1]


@pytest.fixture
def scored(spark):
    records = zip(SCORES, LABELS, range(10, 90, 10))
    return create_small_table(spark, records, "risk double, bad int, paid double")


@pytest.fixture
def four_cuts(scored):
    return cuts.cut_table(scored, bins=4, score="risk", label="bad", amount="paid")


def test_cut_table(four_cuts):
    expected = [
        (0, 0.00, 0, 0, 3, 0, 37.5, None, 0, 190),
        (1, 0.25, 37.5, 0, 3, 0, 60, 0, 0, 190),
        (2, 0.50, 62.5, 1, 2, 20, 200 / 3, 0.2, 40, 150),
        (3, 0.75, 87.5, 2, 1, 200 / 7, 100, 2 / 7, 110, 80),
    ]
    assert list(map(tuple, sorted(four_cuts.collect()))) == list(
        map(pytest.approx, expected)
    )


@pytest.mark.parametrize(
    ("limit", "expected"),
    [
        (0.012, {"max_fraud_rate": 0.75, "within_limit": 0.25}),
        (0.2, {"max_fraud_rate": 0.75, "within_limit": 0.5}),
        (30, {"within_limit": 0.75}),
    ],
)
def test_each_policy_selects_at_most_one_threshold(four_cuts, limit, expected):
    selected = cuts.chosen_cuts(cuts.mark_chosen_cuts(four_cuts, fraud_limit=limit))
    assert dict(selected.select("policy", "cut").collect()) == expected


def test_metrics_give_ties_half_credit_and_do_not_interpolate_precision(scored):
    evaluator = Evaluation(scored, score="risk", label="bad")
    expected = {
        "row_count": 8,
        "fraud_count": 3,
        "accuracy": 0.75,
        "kappa": 7 / 15,
        "mcc": 7 / 15,
    }
    expected |= {"precision": 2 / 3, "recall": 2 / 3, "f1": 2 / 3}
    expected |= {"auc": 12.5 / 15, "aucpr": (1 + 2 / 3 + 3 / 5) / 3, "ks": 0.6}
    assert evaluator.ranking_metrics().first().asDict() == pytest.approx(expected)
    assert [row.ks for row in evaluator.gain_curve().collect()] == pytest.approx(
        [0.6] * 6
    )


def test_rank_models_follows_tie_order_and_ranks_nulls_last(spark):
    metrics = create_small_table(
        spark, [("a", 0.5), ("b", None), ("c", 0.5)], "model string, auc double"
    )
    ranked = rank_models(metrics, "model", ["auc"], tie_order=["b", "c", "a"])
    assert dict(ranked.select("model", "metric_rank").collect()) == {
        "c": 1,
        "a": 2,
        "b": 3,
    }


def test_cut_table_uses_single_scan_and_no_join(spark, odd_dir):
    plan = get_physical_plan(decisions.cut_table(spark, odd_dir))
    assert plan.count("FileScan") == 1 and "Join" not in plan
