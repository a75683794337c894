import re

import pytest
from pyspark.ml.classification import LogisticRegression

from txnrisk.models import classifiers, penalty_path
from txnrisk.models.classifiers import Logistic
from txnrisk.models.training import Recipe, TrainingSet
from txnrisk.operators.neighbours import nearest_neighbours
from txnrisk.operators.oversampling import generate_synthetic_rows


@pytest.fixture
def rows(spark):
    return spark.range(2_000).selectExpr(
        "id",
        "sin(id) AS x",
        "exp(5 * cos(3 * id)) AS y",
        "7 AS fixed",
        "int(sin(id) + sin(id * id) > 1.5) AS is_fraud",
    )


def count_downstream_shuffles(df, node_name):
    """Return the maximum number of shuffles downstream of any ``node_name`` physical plan node."""
    node_path, shuffle_counts = [], []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        if node := re.search(r"[A-Z]\w+", line):
            node_path = [
                entry for entry in node_path if entry.start() < node.start()
            ] + [node]
            if node[0] == node_name:
                shuffle_counts.append(
                    sum(entry[0] == "Exchange" for entry in node_path)
                )
    return max(shuffle_counts)


def test_oversampling_draws_are_shuffled_once(rows, at_any_size):
    assert (
        count_downstream_shuffles(
            generate_synthetic_rows(rows, ["x", "y"], "id"), "Range"
        )
        == 1
    )


def test_partition_local_neighbours_are_not_reshuffled(rows):
    pairs_df = nearest_neighbours(rows.selectExpr("id", "array(x, y) AS vector"))
    assert count_downstream_shuffles(pairs_df, "FlatMapCoGroupsInArrow") == 0


@pytest.mark.parametrize("sampled", [0, 10, 500])
def test_logistic_fit_converges_without_copying_large_training_set(
    rows, monkeypatch, sampled
):
    with TrainingSet(
        rows, Recipe("id", ("x", "y", "fixed"), balancing="none")
    ) as train:
        expected = Logistic().fit(train)
        monkeypatch.setattr(classifiers, "MAX_COPIED_ROWS", 1_000)
        monkeypatch.setattr(penalty_path, "SAMPLED_ROWS", sampled)
        monkeypatch.setattr(LogisticRegression, "fit", None)
        actual = Logistic().fit(train)
    assert actual.weights == pytest.approx(expected.weights, abs=1e-4)
    assert actual.intercept == pytest.approx(expected.intercept, abs=1e-4)
