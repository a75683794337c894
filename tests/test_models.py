import itertools
import math
import time

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import lit

from tests.support import fit_reference_logistic, pairwise_auc, standardize_features
from txnrisk.columns import MODEL_FEATURES
from txnrisk.models.classifiers import (
    BoostedTrees,
    get_classifier,
    fit_model,
    extract_leaves,
)
from txnrisk.models.fitted import LinearModel, TreeModel
from txnrisk.models.leaves import Leaf, Split, TreePaths
from txnrisk.models.preparation import Preparation
from txnrisk.models.store import load_model, save_model
from txnrisk.models.training import Recipe, TrainingSet
from txnrisk.plans import training
from txnrisk.sources.formats import create_small_table

FEATURES = list(MODEL_FEATURES)
UNSCALED = Preparation.zero_filling("abcd")
TREES = TreeModel(
    UNSCALED,
    (
        Leaf(1, 0.7, (Split("a", 0, True), Split("b", 1, False), Split("c", -1, True))),
        Leaf(
            1, -0.4, (Split("a", -1, True), Split("a", 1, False), Split("c", 0, False))
        ),
        Leaf(2, 9.0, (Split("b", 1, True), Split("b", 0, False))),
        Leaf(2, 0.2, (Split("b", 0, True),)),
        Leaf(3, -1.0, ()),
    ),
    importances=(0.5, 0.25, 0.25, 0.0),
)
LINEAR = LinearModel(UNSCALED, (3.0, -2.0, 0.5, 0.0), -1.0)


def log_odds(model, row):
    if isinstance(model, LinearModel):
        return model.intercept + np.dot(model.weights, row)
    values = dict(zip(model.features, row))
    return sum(
        leaf.value
        for leaf in model.leaves
        if all(
            (values[name] > threshold) == above for name, threshold, above in leaf.tests
        )
    )


def brute_force_shapley_values(model, row, background):
    """Return each feature's mean marginal contribution over all feature permutations."""
    contributions = np.zeros(len(row))
    for permutation in itertools.permutations(range(len(row))):
        samples = background.copy()
        for feature in permutation:
            contributions[feature] -= np.mean(
                [log_odds(model, sample) for sample in samples]
            )
            samples[:, feature] = row[feature]
            contributions[feature] += np.mean(
                [log_odds(model, sample) for sample in samples]
            )
    return contributions / math.factorial(len(row))


def abcd(spark, rows):
    records = [(row_id, *row) for row_id, row in enumerate(rows)]
    return create_small_table(
        spark, records, "id long, a double, b double, c double, d double"
    )


@pytest.mark.parametrize("fill", ["mean", "zero"])
def test_standardization_uses_statistics_of_imputed_values(odd_population, fill):
    scaled_df = Preparation.fit(odd_population, FEATURES, fill).standardize(
        odd_population
    )
    expected = standardize_features(odd_population.toPandas(), fill)
    assert scaled_df.toPandas()[FEATURES].to_numpy() == pytest.approx(expected)


def test_training_set_is_balanced_before_scaling(odd_population):
    train = TrainingSet(odd_population, Recipe("row_id"))
    examples = train.examples.collect()
    non_constant_features = np.array([row.features for row in examples])[:, :-2]
    assert len(examples) == train.size == 2 * sum(row.label for row in examples)
    assert non_constant_features.mean(axis=0) == pytest.approx(0, abs=1e-9)
    assert non_constant_features.std(axis=0) == pytest.approx(1)


def test_logistic_regression_matches_newtons_method(spark, odd_dir, odd_population):
    labelled_pdf = odd_population.where("is_fraud IN (0, 1)").toPandas()
    weights = fit_reference_logistic(
        standardize_features(labelled_pdf), labelled_pdf.is_fraud
    )
    expected = dict(zip([*FEATURES, "intercept"], weights))
    actual = dict(training.train_logistic(spark, odd_dir).collect())
    assert actual == pytest.approx(expected, abs=1e-5)


def test_extracted_leaves_match_spark_ml_ensemble_scores(odd_population):
    examples_df = TrainingSet(
        odd_population, Recipe("row_id", balancing="none")
    ).examples
    ensemble = GBTClassifier(maxIter=3, maxDepth=4).fit(examples_df)
    scored = ensemble.transform(examples_df).collect()
    trees = TreePaths(extract_leaves(ensemble, FEATURES), FEATURES)
    margins = trees.log_odds(np.array([row.features for row in scored]))
    assert 1 / (1 + np.exp(-margins)) == pytest.approx(
        [row.probability[1] for row in scored]
    )


def test_trees_are_independent_of_row_order_and_parallelism(
    odd_population, monkeypatch
):
    monkeypatch.setattr("txnrisk.models.training.MIN_PARTITION_ROWS", 150)
    monkeypatch.setattr("txnrisk.session.MIN_PARTITION_ROWS", 50)
    classifier = BoostedTrees(rounds=2, max_depth=2, learning_rate=0.3, row_share=0.5)

    def fit_and_score(parallelism):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        df = odd_population.repartition(parallelism)
        model = fit_model(classifier, df, Recipe("row_id", fill="zero"))
        return dict(model.score(odd_population).select("row_id", "score").collect())

    assert fit_and_score(1) == pytest.approx(fit_and_score(5), abs=1e-12)


@pytest.mark.parametrize(
    "kind, expected",
    {
        "gbt_fast": (100, 6, 0.3, 10, 1.0),
        "gbt_compact": (100, 5, 0.1, 20, 1.0),
        "gbt_subsampled": (1_000, 6, 0.05, 10, 0.8),
    }.items(),
)
def test_each_job_passes_its_preset_to_spark_ml(
    spark, odd_dir, monkeypatch, kind, expected
):
    def raise_with_params(estimator, _):
        names = (
            "maxIter",
            "maxDepth",
            "stepSize",
            "minInstancesPerNode",
            "subsamplingRate",
        )
        raise LookupError(*map(estimator.getOrDefault, names))

    monkeypatch.setattr(GBTClassifier, "fit", raise_with_params)
    with pytest.raises(LookupError) as exc_info:
        getattr(training, f"train_{kind}")(spark, odd_dir)
    assert exc_info.value.args == expected


def test_large_ensemble_scores_correctly_within_time_limit():
    rng = np.random.default_rng(0)
    z, names = rng.normal(size=(10_000, 4)), "abcdab"
    paths = list(itertools.product([False, True], repeat=6))
    tree = [
        tuple(map(Split, names, np.arange(6) / 9, directions)) for directions in paths
    ]
    leaves = (
        Leaf(n, value, splits)
        for n in range(1_000)
        for value, splits in enumerate(tree)
    )
    trees = TreePaths(leaves, "abcd")
    start_time = time.process_time()
    actual = trees.log_odds(z)
    assert time.process_time() - start_time < 3
    leaf_indices = (z[:, [0, 1, 2, 3, 0, 1]] > np.arange(6) / 9) @ 2 ** np.arange(
        5, -1, -1
    )
    assert np.array_equal(actual, 1_000 * leaf_indices)


def test_attribution_handles_leaf_with_many_split_features(spark):
    names = [f"x{index}" for index in range(20)]
    deep_leaf = Leaf(1, 3.0, tuple(Split(name, 0, True) for name in names))
    df = spark.range(2).selectExpr("id", *[f"id AS {name}" for name in names])
    attributions_df = TreeModel(
        Preparation.zero_filling(names), (deep_leaf,)
    ).attribute(df, ["id"])
    # By symmetry, each feature contributes equally to the deviation from the mean of 1.5.
    expected = [[0, *[-1.5 / 20] * 20, 1.5], [1, *[1.5 / 20] * 20, 1.5]]
    assert np.array(sorted(attributions_df.collect())) == pytest.approx(
        np.array(expected)
    )


@pytest.mark.parametrize(
    "job",
    [
        training.train_gbt_fast,
        training.train_gbt_compact,
        training.train_gbt_subsampled,
    ],
)
def test_boosted_trees_achieve_high_auc_on_unseen_rows(spark, sample_dir, job):
    scored = job(spark, sample_dir, rounds=10).toPandas()
    assert pairwise_auc(scored) > 0.8
    assert (
        scored.score.between(0, 1).all()
        and (scored.prediction == (scored.score > 0.5)).all()
    )
    assert set(scored.tree_count) == {10}


def test_importances_are_ranked_and_ignore_constant_features(spark, odd_dir):
    importances = training.feature_importance(spark, odd_dir, rounds=2).toPandas()
    for _, ranked in importances.sort_values("importance_rank").groupby("model_name"):
        assert (
            ranked.importance.is_monotonic_decreasing and ranked.in_top_ten.sum() == 10
        )
        assert list(ranked.importance[ranked.feature_name.isin(FEATURES[-2:])]) == [
            0,
            0,
        ]
    assert importances.importance[
        importances.model_name == "gbt_fast"
    ].sum() == pytest.approx(1)


@pytest.mark.parametrize("model", [LINEAR, TREES], ids=["linear", "trees"])
def test_attributions_match_brute_force_shapley_values(spark, model):
    rows = (
        np.random.default_rng(2)
        .integers(-2, 3, (12, 4))
        .astype(float)[[*range(12), 0, 0]]
    )
    actual = np.array(sorted(model.attribute(abcd(spark, rows), ["id"]).collect()))
    expected = np.array([brute_force_shapley_values(model, row, rows) for row in rows])
    assert actual[:, 1:-1] == pytest.approx(expected, abs=1e-12)
    assert actual[:, 1:].sum(axis=1) == pytest.approx(
        [log_odds(model, row) for row in rows]
    )


def test_scoring_handles_missing_and_extreme_values(spark):
    rows = [
        (1e308, 1e308, 0, 0),
        (1e308, 1.7e308, 0, 0),
        (None, math.nan, math.inf, -math.inf),
    ]
    scores = [row.score for row in sorted(LINEAR.score(abcd(spark, rows)).collect())]
    assert scores == [1, 0, pytest.approx(1 / (1 + math.e))]


def test_scoring_resolves_features_by_name_and_rejects_missing_columns(spark):
    df = abcd(spark, [(1, 1, 0, 0)])
    reordered_df = df.select("d", lit("extra"), "c", "b", "a")
    assert TREES.score(reordered_df).first().score == TREES.score(df).first().score
    with pytest.raises(ValueError, match="Missing required columns: b"):
        TREES.score(df.drop("b"))


def test_save_model_overwrites_and_round_trips(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, tmp_path)
    for model in (TREES, LINEAR):
        save_model(spark, model, tmp_path)
        assert load_model(spark, tmp_path) == model


def test_reloaded_model_produces_identical_scores(spark, odd_dir, odd_population):
    pdf = training.model_roundtrip(spark, odd_dir).toPandas()
    assert (
        len(pdf) == odd_population.count()
        and (pdf.score_before == pdf.score_after).all()
    )
    assert set(pdf.feature_names) == {",".join(FEATURES)}
    assert pairwise_auc(pdf.rename(columns={"score_after": "score"})) > 0.8


def test_invalid_training_inputs_raise_value_error(odd_population):
    with pytest.raises(ValueError, match="both frauds and legitimate"):
        TrainingSet(
            odd_population.where("is_fraud != 1"), Recipe("row_id", balancing="none")
        )
    with pytest.raises(ValueError, match="Unknown classifier"):
        get_classifier("forest")
    with pytest.raises(ValueError, match="Unknown balancing method"):
        Recipe("row_id", balancing="magic")
