"""Cross-validation, model selection and hyperparameter tuning."""

import random
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from functools import reduce
from itertools import chain
from threading import Lock

from pyspark.ml import Estimator
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_position,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc_nulls_last,
    lit,
    posexplode_outer,
    row_number,
    sort_array,
    stddev_pop,
    try_divide,
)

from txnrisk.columns import LABEL, PREDICTION, SCORE
from txnrisk.functions.expressions import large_literal
from txnrisk.functions.labels import prediction
from txnrisk.functions.numbers import nullify_non_finite
from txnrisk.models.binned_rows import max_concurrent_binned_fits
from txnrisk.models.classifiers import (
    Classifier,
    Logistic,
    fit_group,
    is_binned,
    group_by_shared_scan,
)
from txnrisk.models.fitted import FittedModel, Scorer
from txnrisk.models.training import Recipe, TrainingSet
from txnrisk.operators.metrics import Evaluation
from txnrisk.operators.own_metrics import Metric, measure
from txnrisk.operators.splits import FOLD, stratified_folds
from txnrisk.session import actions_at_once, map_concurrently
from txnrisk.sources.formats import require_columns, create_small_table
from txnrisk.sources.workspace import ScratchTable

MODEL_COLUMN = "model_name"
TRIAL_COLUMN = "trial_no"

FOLDS = 10
TRIALS = 10
FOLD_METRICS = ("accuracy", "auc", "recall", "precision", "f1", "kappa", "mcc")

# The metrics on every leaderboard, mapped to their column names.
LEADERBOARD_COLUMNS = {
    "accuracy": "accuracy",
    "auc": "auc",
    "recall": "fraud_recall",
    "precision": "fraud_precision",
    "f1": "f1",
}

# A candidate is identified by its model type or its trial number.
CandidateId = str | int

# The metric to optimise: a name from FOLD_METRICS, a custom metric or any evaluator.
Objective = str | Metric | Evaluator


class CrossValidation(ExitStack):
    """Stratified cross-validation, with each training set prepared from the other folds only.

    The training sets are built once, shared by all candidates, and released on exiting a ``with``
    block. Synthetic rows exist only in the training sets, so validation always uses real rows. The
    scores include the ``keep`` columns, such as an amount that a metric needs.

    A feature fitted on the labels of all rows, such as the merchant encoding, causes target
    leakage. An ``encoder``, such as a ``WoeEncoder`` or a pipeline of encoders, refits such
    features for each fold using only the other folds.
    """

    def __init__(
        self,
        df: DataFrame,
        recipe: Recipe,
        folds: int = FOLDS,
        keep: Sequence[str] = (),
        encoder: Estimator | None = None,
    ):
        super().__init__()
        self.recipe, self._encoder = recipe, encoder
        self._kept = list(dict.fromkeys([recipe.key, recipe.label, FOLD, *keep]))
        self._folds = range(folds)
        self._models: dict[tuple[Classifier, int], Scorer] = {}
        self._rows = stratified_folds(df, recipe.key, folds, recipe.label, recipe.seed)
        splits = map_concurrently(df.sparkSession, self._prepare, self._folds)
        self._training_sets, self._validation_rows = zip(*splits)

    def scores(
        self,
        candidates: Mapping[CandidateId, Classifier],
        candidate_col: str = MODEL_COLUMN,
    ) -> DataFrame:
        """Return out-of-fold scores for each candidate, identified by ``candidate_col``."""
        spark = self._rows.sparkSession
        parallelism = actions_at_once(spark, self._training_sets[0].size)
        unfitted = [
            clf
            for clf in dict.fromkeys(candidates.values())
            if (clf, 0) not in self._models
        ]
        self._fit_all(unfitted, parallelism)

        def score_fold(fold: int) -> DataFrame:
            models = {name: self._models[clf, fold] for name, clf in candidates.items()}
            scores_df = score_models(
                models, self._validation_rows[fold], self._kept, candidate_col
            )
            if all(isinstance(model, FittedModel) for model in models.values()):
                return scores_df
            # Spark ML models are serialized with every task, so avoid one plan holding all folds.
            return self.enter_context(ScratchTable(scores_df))

        return reduce(
            DataFrame.union,
            map_concurrently(spark, score_fold, self._folds, parallelism),
        )

    def _prepare(self, fold: int) -> tuple[TrainingSet, DataFrame]:
        # A scalar literal would be inlined in the generated code, forcing a recompile per fold.
        is_validation = array_contains(lit([fold]), col(FOLD))
        train_df = self._rows.filter(~is_validation)
        val_df = self._rows.filter(is_validation)
        if self._encoder:
            train_df, val_df = map(
                self._encoder.copy().fit(train_df).transform, (train_df, val_df)
            )
        return self.enter_context(TrainingSet(train_df, self.recipe)), val_df

    def _fit_all(self, candidates: Sequence[Classifier], parallelism: int) -> None:
        """Fit fold by fold, so that only the active folds have their full training data cached."""
        groups = [
            group_by_shared_scan(candidates, train) for train in self._training_sets
        ]
        remaining_fits = list(map(len, groups))
        counter_lock = Lock()
        spark = self._rows.sparkSession
        first_train = self._training_sets[0]
        non_logistic = [clf for clf in candidates if type(clf) is not Logistic]
        if non_logistic and all(is_binned(clf, first_train) for clf in non_logistic):
            parallelism = max_concurrent_binned_fits(spark, first_train.size)

        def fit(
            task: tuple[int, list[Classifier]],
        ) -> dict[tuple[Classifier, int], Scorer]:
            fold, group = task
            train = self._training_sets[fold]
            train.fits_at_once = parallelism
            models = fit_group(group, train)
            with counter_lock:
                remaining_fits[fold] -= 1
                if not remaining_fits[fold]:
                    train.release_layout()
            return {(clf, fold): model for clf, model in zip(group, models)}

        tasks = [(fold, group) for fold in self._folds for group in groups[fold]]
        for models in map_concurrently(spark, fit, tasks, parallelism):
            self._models.update(models)


def score_models(
    models: Mapping[CandidateId, Scorer],
    df: DataFrame,
    keep: Sequence[str],
    candidate_col: str = MODEL_COLUMN,
) -> DataFrame:
    """Score with all models in a single scan, returning one row per model and input row."""
    score_cols = []
    for index, model in enumerate(models.values()):
        if isinstance(model, FittedModel):
            require_columns(df, model.features)
            score_cols.append(model.probability())
        else:
            df = model.score(df, prefix=f"_{index}_")
            score_cols.append(col(f"_{index}_{SCORE}"))
    scored_df = df.select(*keep, array(*score_cols).alias("_scores"))
    scored_df = scored_df.select(
        *keep, posexplode_outer("_scores").alias("_place", SCORE)
    )
    candidate_id = lit(list(models))[col("_place")]
    return scored_df.select(
        candidate_id.alias(candidate_col),
        *keep,
        SCORE,
        prediction(SCORE).alias(PREDICTION),
    )


def fold_metrics(
    scores_df: DataFrame, group_cols: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Compute ``FOLD_METRICS`` per fold from out-of-fold scores."""
    metrics = Evaluation(scores_df, [*group_cols, FOLD], label=label).ranking_metrics()
    return metrics.select(*group_cols, FOLD, *FOLD_METRICS)


def fold_summary(metrics: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute each metric's mean and population stddev over the folds where it is defined."""
    return (
        metrics.unpivot(list(group_cols), list(FOLD_METRICS), "metric", "value")
        .groupBy(*group_cols, "metric")
        .agg(
            _fold_mean("value").alias("mean_value"),
            stddev_pop("value").alias("std_value"),
        )
    )


def leaderboard(
    scores_df: DataFrame,
    tie_order: Sequence[str],
    label: str = LABEL,
    objective: Objective = "accuracy",
) -> DataFrame:
    """Return each candidate's mean metrics across folds, ranked by the objective.

    An objective that is not among those metrics gets its own column, as in ``summarize_trials``.
    """
    metrics = fold_metrics(scores_df, [MODEL_COLUMN], label)
    summary_df = metrics.groupBy(MODEL_COLUMN).agg(
        count("*").cast("int").alias("fold_count"),
        *[
            _fold_mean(metric).alias(name)
            for metric, name in LEADERBOARD_COLUMNS.items()
        ],
    )
    if objective in LEADERBOARD_COLUMNS:
        sort_order = desc_nulls_last(LEADERBOARD_COLUMNS[objective])
    else:
        means_df, sort_order = _objective_means(
            scores_df, MODEL_COLUMN, objective, label
        )
        summary_df = summary_df.join(means_df, MODEL_COLUMN)
    tiebreaker = array_position(lit(list(tie_order)), col(MODEL_COLUMN))
    rank = row_number().over(Window.orderBy(sort_order, tiebreaker))
    return summary_df.withColumn("model_rank", rank)


def sample_trials(
    baseline: Classifier, trials: int, seed: int
) -> dict[int, Classifier]:
    """Sample random search trials: trial 0 is ``baseline``, the rest are distinct variants."""
    rng = random.Random(seed)
    candidates = dict.fromkeys(
        [baseline, *(baseline.random_variant(rng) for _ in range(trials * 100))]
    )
    return dict(enumerate(list(candidates)[: trials + 1]))


def summarize_trials(
    scores_df: DataFrame,
    trials: Mapping[int, Classifier],
    label: str = LABEL,
    objective: Objective = "precision",
) -> DataFrame:
    """Return each trial's hyperparameters and mean objective across folds.

    The mean column is ``mean_<name>``, or ``mean_objective`` if the objective has no name.
    ``is_chosen`` flags the best trial, with ties broken by the lowest trial number.
    """
    settings_by_trial = {
        trial_no: trial.settings_json() for trial_no, trial in trials.items()
    }
    settings = large_literal(settings_by_trial, "map<string, string>")[
        col(TRIAL_COLUMN).cast("string")
    ]
    means_df, sort_order = _objective_means(scores_df, TRIAL_COLUMN, objective, label)
    summary_df = means_df.select(
        TRIAL_COLUMN, settings.alias("settings"), *means_df.drop(TRIAL_COLUMN).columns
    )
    rank = row_number().over(Window.orderBy(sort_order, TRIAL_COLUMN))
    return summary_df.withColumn("is_chosen", rank == 1)


def check_objective(objective: Objective) -> None:
    if isinstance(objective, str) and objective not in FOLD_METRICS:
        raise ValueError(
            f"Unknown metric {objective!r}: use one of {', '.join(FOLD_METRICS)}"
        )


def required_objective_columns(
    df: DataFrame, recipe: Recipe, *objectives: Objective
) -> list[str]:
    """Return the columns, besides key and label, that the scores must keep for the objectives.

    Fails fast, before any training, if an objective cannot be evaluated on those columns.
    """
    for objective in objectives:
        check_objective(objective)
    row_metrics = [
        obj for obj in objectives if isinstance(obj, Metric) and not obj.on_ladder
    ]
    metric_cols = [
        recipe.features if metric.uses is None else metric.uses
        for metric in row_metrics
    ]
    columns = list(dict.fromkeys(chain([recipe.key, recipe.label], *metric_cols)))
    placeholder_cols = {FOLD: lit(0), SCORE: lit(0.0), PREDICTION: lit(0)}
    dummy_scores_df = (
        require_columns(df, columns).select(*columns).withColumns(placeholder_cols)
    )
    for metric in row_metrics:
        measure(Evaluation(dummy_scores_df, label=recipe.label), {"objective": metric})
    return columns[2:]


def _objective_means(
    scores_df: DataFrame, candidate_col: str, objective: Objective, label: str
) -> tuple[DataFrame, Column]:
    """Return each candidate's mean objective across folds, and a best-first sort expression."""
    mean_col = f"mean_{objective}" if isinstance(objective, str) else "mean_objective"
    values_df, higher_is_better = _objective_per_fold(
        scores_df, candidate_col, objective, label
    )
    means_df = values_df.groupBy(candidate_col).agg(
        _fold_mean("metric_value").alias(mean_col)
    )
    return means_df, (
        desc_nulls_last(mean_col) if higher_is_better else asc_nulls_last(mean_col)
    )


def _objective_per_fold(
    scores_df: DataFrame, candidate_col: str, objective: Objective, label: str
) -> tuple[DataFrame, bool]:
    """Return one ``metric_value`` per candidate and fold, and whether higher is better."""
    check_objective(objective)
    if isinstance(objective, str):
        metrics = fold_metrics(scores_df, [candidate_col], label)
        return metrics.withColumn("metric_value", col(objective)), True
    if isinstance(objective, Metric):
        evaluation = Evaluation(scores_df, [candidate_col, FOLD], label=label)
        return measure(evaluation, {"objective": objective}), objective.higher_is_better

    probabilities = array_to_vector(array(1 - col(SCORE), SCORE))
    predictions_df = scores_df.withColumns(
        {
            "label": col(label).cast("double"),
            PREDICTION: prediction(SCORE).cast("double"),
            "probability": probabilities,
            "rawPrediction": probabilities,
        }
    )

    def evaluate(task: tuple[CandidateId, int]) -> tuple[CandidateId, float]:
        candidate_id, fold = task
        fold_df = predictions_df.filter(
            (col(candidate_col) == candidate_id) & (col(FOLD) == fold)
        )
        return candidate_id, objective.copy().evaluate(fold_df)

    spark = scores_df.sparkSession
    dtype = dict(scores_df.dtypes)[candidate_col]
    values = map_concurrently(
        spark, evaluate, scores_df.select(candidate_col, FOLD).distinct().collect()
    )
    values_df = create_small_table(
        spark, values, f"{candidate_col} {dtype}, metric_value double"
    )
    return nullify_non_finite(values_df), objective.isLargerBetter()


def _fold_mean(metric: str) -> Column:
    """Average a metric across folds, summing in sorted order so that equal results tie exactly."""
    values = sort_array(collect_list(metric))
    total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
    return try_divide(total, count(metric))
