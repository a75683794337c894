"""Training jobs that fit models and save them with their evaluation tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, lit

from txnrisk.columns import SCORE
from txnrisk.functions.labels import is_labelled
from txnrisk.models import selection
from txnrisk.models.classifiers import Classifier, fit_model
from txnrisk.models.explain import feature_importances
from txnrisk.models.fitted import Scorer
from txnrisk.models.selection import (
    FOLDS,
    MODEL_COLUMN,
    TRIAL_COLUMN,
    TRIALS,
    CrossValidation,
    score_models,
)
from txnrisk.models.store import load_model, save_model
from txnrisk.models.training import Recipe, TrainingSet
from txnrisk.operators.balancing import BALANCING_METHODS
from txnrisk.operators.metrics import Evaluation, rank_models
from txnrisk.operators.own_metrics import Metric, measure, rank_by_metrics
from txnrisk.operators.splits import (
    FOLD,
    SUBSET,
    get_fit_rows,
    get_holdout_rows,
    stratified_holdout,
)
from txnrisk.session import actions_at_once, map_concurrently, run_concurrently
from txnrisk.sources.formats import create_small_table
from txnrisk.sources.outputs import JobOutput
from txnrisk.sources.workspace import scratch_scope

FINAL_MODEL = "final_model"
TUNED_MODEL = "tuned_model"
ESTIMATE = "estimate"


@dataclass(frozen=True)
class SelectedModel:
    name: str
    model: Scorer


class TuningResult(NamedTuple):
    """The best hyperparameters (``chosen``), with the saved trials and out-of-fold scores."""

    chosen: Classifier
    trials: DataFrame
    scores: DataFrame


def write_model(model: Scorer, name: str, output: JobOutput) -> Scorer:
    """Save a model under ``name`` and return the reloaded copy."""
    save_model(output.spark, model, output.path(name))
    return load_model(output.spark, output.path(name))


def write_cross_validation(
    df: DataFrame,
    recipe: Recipe,
    candidates: Mapping[str, Classifier],
    output: JobOutput,
    num_folds: int = FOLDS,
) -> DataFrame:
    """Save per-fold metrics with their mean and standard deviation; return out-of-fold scores."""
    with CrossValidation(df, recipe, num_folds) as cv:
        scores = output.save("out_of_fold_scores", cv.scores(candidates))
    metrics_df = output.save(
        "fold_metrics", selection.fold_metrics(scores, [MODEL_COLUMN], recipe.label)
    )
    output.save("fold_summary", selection.fold_summary(metrics_df, [MODEL_COLUMN]))
    return scores


def write_leaderboard(
    cv: CrossValidation,
    candidates: Mapping[str, Classifier],
    output: JobOutput,
    objective: selection.Objective = "accuracy",
) -> DataFrame:
    """Save the candidates' out-of-fold scores, and save and return their ranking."""
    scores = output.save("leaderboard_scores", cv.scores(candidates))
    ranking_df = selection.leaderboard(
        scores, list(candidates), cv.recipe.label, objective
    )
    return output.save("leaderboard", ranking_df)


def write_tuning(
    cv: CrossValidation,
    classifier: Classifier,
    output: JobOutput,
    num_trials: int = TRIALS,
    objective: selection.Objective = "precision",
) -> TuningResult:
    """Run a random hyperparameter search to optimize the cross-validated objective."""
    candidates = selection.sample_trials(classifier, num_trials, cv.recipe.seed)
    scores = output.save("tuning_scores", cv.scores(candidates, TRIAL_COLUMN))
    trials_df = selection.summarize_trials(
        scores, candidates, cv.recipe.label, objective
    )
    trials_df = output.save("tuning_trials", trials_df)
    return TuningResult(
        candidates[trials_df.filter("is_chosen").first()[TRIAL_COLUMN]],
        trials_df,
        scores,
    )


def tune_and_refit(
    df: DataFrame,
    recipe: Recipe,
    classifier: Classifier,
    output: JobOutput,
    num_folds: int = FOLDS,
    num_trials: int = TRIALS,
    objective: selection.Objective = "precision",
) -> TuningResult:
    """Tune a classifier, refit the best trial on all rows and save it as ``tuned_model``."""
    objective_cols = selection.required_objective_columns(df, recipe, objective)
    cv, full_set = run_concurrently(
        output.spark,
        lambda: CrossValidation(df, recipe, num_folds, objective_cols),
        lambda: TrainingSet(df, recipe),
    )
    with cv, full_set:
        tuning = write_tuning(cv, classifier, output, num_trials, objective)
        save_model(output.spark, tuning.chosen.fit(full_set), output.path(TUNED_MODEL))
    return tuning


def write_trial_folds(tuning: TuningResult, label: str, output: JobOutput) -> DataFrame:
    """Save metrics per trial and fold; return the fold counts joined with the trial results."""
    group_cols = [TRIAL_COLUMN, FOLD]
    metrics_df = output.save(
        "fold_metrics", selection.fold_metrics(tuning.scores, [TRIAL_COLUMN], label)
    )
    counts_df = Evaluation(tuning.scores, group_cols, label=label).confusion_counts()
    return (
        counts_df.join(metrics_df, group_cols)
        .join(tuning.trials, TRIAL_COLUMN)
        .selectExpr(
            *group_cols,
            "settings",
            "tp + fp + fn + tn AS fold_rows",
            "tp + fn AS fold_frauds",
            "tp AS true_positives",
            "fp AS false_positives",
            "auc",
            "precision AS fraud_precision",
            *tuning.trials.drop(TRIAL_COLUMN, "settings").columns,
        )
    )


@scratch_scope()
def write_quality_report(
    scores: DataFrame, label: str, prefix: str, output: JobOutput
) -> DataFrame:
    """Save each model's curves, confusion matrix and class report; return its saved metrics."""
    evaluation = Evaluation(scores, [MODEL_COLUMN], label=label).with_stored_ladder()
    tables = {
        "metrics": evaluation.ranking_metrics(),
        "confusion_matrix": evaluation.confusion_matrix(),
        "roc_curve": evaluation.roc_curve(),
        "pr_curve": evaluation.pr_curve(),
        "class_report": evaluation.class_report(),
    }
    saved_tables = output.save_all(
        {f"{prefix}_{name}": table for name, table in tables.items()}
    )
    return saved_tables[f"{prefix}_metrics"]


def train_and_report(
    train_df: DataFrame,
    recipe: Recipe,
    name: str,
    classifier: Classifier,
    output: JobOutput,
    num_folds: int = FOLDS,
) -> DataFrame:
    """Cross-validate and fit on 70% of the rows, evaluate on the 30% holdout, then refit on all.

    The refitted model is saved under ``name``. Returns every labelled row with its ``subset`` and
    its score from the model trained on the 70% split.
    """
    split_df = stratified_holdout(train_df, recipe.key, recipe.label, seed=recipe.seed)
    fit_df = get_fit_rows(split_df)

    def evaluate_holdout() -> DataFrame:
        models = {name: fit_model(classifier, fit_df, recipe)}
        output.save(
            "top_features",
            feature_importances(output.spark, models).filter("in_top_ten"),
        )
        scores = score_models(models, split_df, [recipe.key, recipe.label, SUBSET])
        scores = output.save("scores", scores)
        write_quality_report(get_holdout_rows(scores), recipe.label, "holdout", output)
        return scores

    scores, _, _ = run_concurrently(
        output.spark,
        evaluate_holdout,
        lambda: write_cross_validation(
            fit_df, recipe, {name: classifier}, output, num_folds
        ),
        lambda: write_model(fit_model(classifier, train_df, recipe), name, output),
    )
    return scores


def compare_models(
    train_df: DataFrame,
    test_df: DataFrame,
    recipe: Recipe,
    candidates: Mapping[str, Classifier],
    output: JobOutput,
) -> DataFrame:
    """Train and save every candidate, and rank the reloaded models on the test set."""
    with TrainingSet(train_df, recipe) as training_set:
        reloaded_models = map_concurrently(
            output.spark,
            lambda name: write_model(candidates[name].fit(training_set), name, output),
            candidates,
            actions_at_once(output.spark, training_set.size),
        )
    models = dict(zip(candidates, reloaded_models))
    _, ranking_df = write_comparison(models, test_df, recipe.key, recipe.label, output)
    return ranking_df


def write_comparison(
    models: Mapping[str, Scorer],
    test_df: DataFrame,
    key: str,
    label: str,
    output: JobOutput,
    custom_metrics: Mapping[str, Metric] | None = None,
    keep_cols: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Save and return the fitted models' test scores and their ranking by four metrics.

    The ranking also includes any ``custom_metrics``, which may use the columns in ``keep_cols``.
    """
    scores = output.save(
        "test_scores", score_models(models, test_df, [key, label, *keep_cols])
    )
    evaluation = Evaluation(scores, [MODEL_COLUMN], label=label)
    ranking_df = rank_models(
        evaluation.ranking_metrics(), MODEL_COLUMN, tie_order=list(models)
    )
    if custom_metrics:
        ranking_df = ranking_df.union(
            rank_by_metrics(evaluation, custom_metrics, list(models))
        )
    return scores, output.save("model_comparison", ranking_df)


def compare_balancing(
    train_df: DataFrame,
    validation_df: DataFrame,
    recipe: Recipe,
    classifier: Classifier,
    output: JobOutput,
    methods: Sequence[str] = BALANCING_METHODS,
) -> DataFrame:
    """Train one model per balancing method and evaluate each on the same unbalanced validation set.

    Saves the validation scores, and returns each method's class counts and metrics.
    """
    spark, label = output.spark, recipe.label
    recipes = [replace(recipe, balancing=method) for method in methods]

    def fit(recipe: Recipe) -> tuple[Scorer, tuple]:
        with TrainingSet(train_df, recipe) as balanced_set:
            legit_count, fraud_count = balanced_set.class_sizes()
            return classifier.fit(balanced_set), (
                recipe.balancing,
                fraud_count,
                legit_count,
            )

    models, class_counts = zip(*map_concurrently(spark, fit, recipes))
    labelled_df = validation_df.filter(is_labelled(label))
    scores = score_models(
        dict(zip(methods, models)), labelled_df, [recipe.key, label], "method"
    )
    scores = output.save("validation_scores", scores)
    means_df = scores.groupBy("method").agg(avg(SCORE).alias("mean_score"))
    comparison_df = (
        create_small_table(
            spark,
            class_counts,
            "method string, fit_frauds bigint, fit_legitimate bigint",
        )
        .join(means_df, "method", "left")
        .join(
            Evaluation(scores, ["method"], label=label).ranking_metrics(),
            "method",
            "left",
        )
        .selectExpr(
            "method",
            "fit_frauds",
            "fit_legitimate",
            "zeroifnull(row_count) AS validation_rows",
            "mean_score",
            "auc",
            "aucpr",
            "zeroifnull(precision) AS fraud_precision",
            "zeroifnull(recall) AS fraud_recall",
        )
    )
    return output.save("balancing_comparison", comparison_df)


def compare_estimates(
    train_df: DataFrame,
    test_df: DataFrame,
    recipe: Recipe,
    classifier: Classifier,
    encoder: Estimator,
    output: JobOutput,
    num_folds: int = FOLDS,
) -> DataFrame:
    """Return each metric's mean and standard deviation under three evaluation strategies.

    'encoded_once' cross-validates the features as given, 'encoded_per_fold' uses the same folds but
    refits the ``encoder`` in each, and 'test_set' scores the test set as one fold. The gap between
    the first two measures target leakage in the given features. Also saves all scores.
    """

    def cross_validate(name: str, fold_encoder: Estimator | None) -> DataFrame:
        with CrossValidation(train_df, recipe, num_folds, encoder=fold_encoder) as cv:
            return output.save(
                f"{name}_scores", cv.scores({name: classifier}, ESTIMATE)
            )

    def score_test_set() -> DataFrame:
        models = {"test_set": fit_model(classifier, train_df, recipe)}
        fold_df = test_df.withColumn(FOLD, lit(0))
        keep_cols = [recipe.key, recipe.label, FOLD]
        return output.save(
            "test_set_scores", score_models(models, fold_df, keep_cols, ESTIMATE)
        )

    scores = run_concurrently(
        output.spark,
        lambda: cross_validate("encoded_once", None),
        lambda: cross_validate("encoded_per_fold", encoder),
        score_test_set,
    )
    metrics_df = selection.fold_metrics(
        reduce(DataFrame.union, scores), [ESTIMATE], recipe.label
    )
    summary_df = selection.fold_summary(
        output.save("fold_metrics", metrics_df), [ESTIMATE]
    )
    return output.save("fold_summary", summary_df)


def select_tune_finalize(
    train_df: DataFrame,
    recipe: Recipe,
    candidates: Mapping[str, Classifier],
    output: JobOutput,
    num_folds: int = FOLDS,
    num_trials: int = TRIALS,
    rank_by: selection.Objective = "accuracy",
    tune_for: selection.Objective = "precision",
    encoder: Estimator | None = None,
) -> SelectedModel:
    """Select the best candidate, tune it, refit it on all rows and save it.

    Selection and tuning use cross-validation on 70% of the rows. The result is evaluated on the
    30% holdout, including on any objective that is a ``Metric``. An ``encoder`` is refitted for
    each fold and for the holdout, excluding the evaluation rows. The final model is trained on the
    features as given.
    """
    objective_cols = selection.required_objective_columns(
        train_df, recipe, rank_by, tune_for
    )
    objectives = {"rank_by": rank_by, "tune_for": tune_for}
    custom_metrics = {
        role: metric
        for role, metric in objectives.items()
        if isinstance(metric, Metric)
    }
    split_df = stratified_holdout(train_df, recipe.key, recipe.label, seed=recipe.seed)

    def select_and_tune() -> tuple[str, Classifier]:
        with CrossValidation(
            get_fit_rows(split_df), recipe, num_folds, objective_cols, encoder
        ) as cv:
            ranking_df = write_leaderboard(cv, candidates, output, rank_by)
            best_name = ranking_df.filter("model_rank = 1").first()[MODEL_COLUMN]
            tuning = write_tuning(
                cv, candidates[best_name], output, num_trials, tune_for
            )
            return best_name, tuning.chosen

    encoded_df = (
        encoder.fit(get_fit_rows(split_df)).transform(split_df) if encoder else split_df
    )
    (name, tuned_classifier), fit_set, full_set = run_concurrently(
        output.spark,
        select_and_tune,
        lambda: TrainingSet(get_fit_rows(encoded_df), recipe),
        lambda: TrainingSet(train_df, recipe),
    )

    def evaluate_holdout() -> None:
        models = {name: tuned_classifier.fit(fit_set)}
        keep_cols = [recipe.key, recipe.label, *objective_cols]
        scores = output.save(
            "holdout_scores",
            score_models(models, get_holdout_rows(encoded_df), keep_cols),
        )
        write_quality_report(scores, recipe.label, "holdout", output)
        if custom_metrics:
            evaluation = Evaluation(scores, [MODEL_COLUMN], label=recipe.label)
            output.save("holdout_objectives", measure(evaluation, custom_metrics))

    with fit_set, full_set:
        _, final_model = run_concurrently(
            output.spark,
            evaluate_holdout,
            lambda: write_model(tuned_classifier.fit(full_set), FINAL_MODEL, output),
        )
    return SelectedModel(name, final_model)
