"""Train, validate and tune classifiers on a dataset with precomputed features.

``rounds`` overrides a preset's number of boosting rounds.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txnrisk.columns import LABEL, PREDICTION, SCORE
from txnrisk.jobs import modelling
from txnrisk.jobs.modelling import (
    FINAL_MODEL,
    write_cross_validation,
    write_leaderboard,
    write_model,
)
from txnrisk.models import diagnostics, explain
from txnrisk.models.classifiers import (
    Classifier,
    get_all_classifiers,
    get_classifier,
    fit_model,
)
from txnrisk.models.fitted import LinearModel, TreeModel
from txnrisk.models.selection import FOLDS, MODEL_COLUMN, CrossValidation
from txnrisk.models.training import Recipe
from txnrisk.operators.balancing import BALANCING_METHODS
from txnrisk.operators.splits import ordered_split, get_test_rows, get_train_rows
from txnrisk.session import run_concurrently
from txnrisk.sources.files import Location
from txnrisk.sources.outputs import JobOutput
from txnrisk.sources.tables import MODEL_INPUTS

UNBALANCED = Recipe("row_id", balancing="none")
BALANCED = Recipe("row_id")
BALANCED_ZERO_FILLED = Recipe("row_id", fill="zero")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a regularised logistic regression on standardised features."""
    return explain.coefficients(spark, _fit_logistic(spark, data_dir))


def train_gbt_fast(
    spark: SparkSession, data_dir: str, rounds: int | None = None
) -> DataFrame:
    """Train a GBT with deep trees and a high learning rate, and score the last 20% of rows."""
    return _score_test_rows(spark, data_dir, "gbt_fast", rounds)


def train_gbt_compact(
    spark: SparkSession, data_dir: str, rounds: int | None = None
) -> DataFrame:
    """Train a GBT with small trees and a minimum leaf size, and score the last 20% of rows."""
    return _score_test_rows(spark, data_dir, "gbt_compact", rounds)


def train_gbt_subsampled(
    spark: SparkSession, data_dir: str, rounds: int | None = None
) -> DataFrame:
    """Train a GBT with row subsampling and a low learning rate, and score the last 20% of rows."""
    return _score_test_rows(spark, data_dir, "gbt_subsampled", rounds)


def feature_importance(
    spark: SparkSession, data_dir: str, rounds: int | None = None
) -> DataFrame:
    """Rank features by their importance in a linear model and a tree model."""
    logistic_model, (tree_model, _) = run_concurrently(
        spark,
        lambda: _fit_logistic(spark, data_dir),
        lambda: _fit_trees(spark, data_dir, "gbt_fast", rounds),
    )
    return explain.feature_importances(
        spark, {"logistic": logistic_model, "gbt_fast": tree_model}
    )


def cross_validate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kind: str = "logistic",
    folds: int = FOLDS,
    rounds: int | None = None,
) -> DataFrame:
    """Return each labelled row's fold and out-of-fold score.

    Also saves the metrics and a model fitted on the full dataset.
    """
    inputs_df = MODEL_INPUTS.read(spark, data_dir)
    classifier = get_classifier(kind, rounds)
    with JobOutput(spark, "cross_validation", output_dir) as output:
        scores_df, _ = run_concurrently(
            spark,
            lambda: write_cross_validation(
                inputs_df, BALANCED, {kind: classifier}, output, folds
            ),
            lambda: write_model(
                fit_model(classifier, inputs_df, BALANCED), kind, output
            ),
        )
    return scores_df.drop(MODEL_COLUMN)


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = FOLDS,
    rounds: int | None = None,
    own_classifiers: Mapping[str, Classifier] | None = None,
) -> DataFrame:
    """Rank the four built-in classifiers and any custom ones by accuracy on the same folds."""
    inputs_df = MODEL_INPUTS.read(spark, data_dir)
    candidates = {**get_all_classifiers(rounds), **(own_classifiers or {})}
    with (
        JobOutput(spark, "leaderboard", output_dir) as output,
        CrossValidation(inputs_df, BALANCED_ZERO_FILLED, folds) as cross_validation,
    ):
        return write_leaderboard(cross_validation, candidates, output)


def tune_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kind: str = "logistic",
    folds: int = FOLDS,
    rounds: int | None = None,
) -> DataFrame:
    """Compare the baseline with ten random search trials, then refit and save the most precise."""
    inputs_df = MODEL_INPUTS.read(spark, data_dir)
    baseline = get_classifier(kind, rounds)
    recipe = BALANCED_ZERO_FILLED
    with JobOutput(spark, "tuning", output_dir) as output:
        return modelling.tune_and_refit(
            inputs_df, recipe, baseline, output, folds
        ).trials


def model_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a model on all labelled rows, and score every row before and after reloading."""
    inputs_df = MODEL_INPUTS.read(spark, data_dir)
    fitted_model = fit_model(get_classifier("logistic"), inputs_df, BALANCED)
    with JobOutput(spark, "final_model", output_dir) as output:
        reloaded_model = write_model(fitted_model, FINAL_MODEL, output)
    return inputs_df.select(
        "row_id",
        LABEL,
        fitted_model.probability().alias("score_before"),
        reloaded_model.probability().alias("score_after"),
        lit(",".join(reloaded_model.features)).alias("feature_names"),
    )


def compare_balancing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    methods: Sequence[str] = BALANCING_METHODS,
    kind: str = "logistic",
) -> DataFrame:
    """Compare class balancing methods on a validation set that is not itself rebalanced."""
    (train_df, val_df), classifier = split_train_test(spark, data_dir), get_classifier(
        kind
    )
    with JobOutput(spark, "balancing_comparison", output_dir) as output:
        return modelling.compare_balancing(
            train_df, val_df, BALANCED, classifier, output, methods
        )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and validation metrics for logistic models fitted on 10% to 100% of rows."""
    train_df, val_df = split_train_test(spark, data_dir)
    return diagnostics.learning_curve(
        train_df, val_df, UNBALANCED, get_classifier("logistic")
    )


def select_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank features by recursive elimination and save the subset with the best validation score."""
    ranking_df = diagnostics.eliminate_features(
        *split_train_test(spark, data_dir), UNBALANCED
    )
    selected = [row.feature_name for row in ranking_df.filter("is_selected").collect()]
    with JobOutput(spark, "feature_selection", output_dir) as output:
        Location(spark, output.path("selected_features.json")).write_text(
            json.dumps(selected)
        )
    return ranking_df


def split_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split the model inputs by ``row_id`` into train (first 80%) and test (last 20%) sets."""
    split_df = ordered_split(MODEL_INPUTS.read(spark, data_dir), "row_id")
    return get_train_rows(split_df), get_test_rows(split_df)


def _fit_logistic(spark: SparkSession, data_dir: str) -> LinearModel:
    return fit_model(
        get_classifier("logistic"), MODEL_INPUTS.read(spark, data_dir), UNBALANCED
    )


def _fit_trees(
    spark: SparkSession, data_dir: str, kind: str, rounds: int | None
) -> tuple[TreeModel, DataFrame]:
    """Fit a tree model on the first 80% of rows and return it with the held-out test set."""
    train_df, test_df = split_train_test(spark, data_dir)
    return fit_model(get_classifier(kind, rounds), train_df, UNBALANCED), test_df


def _score_test_rows(
    spark: SparkSession, data_dir: str, kind: str, rounds: int | None
) -> DataFrame:
    model, test_df = _fit_trees(spark, data_dir, kind, rounds)
    tree_count = lit(model.tree_count).alias("tree_count")
    return model.score(test_df).select("row_id", LABEL, SCORE, PREDICTION, tree_count)
