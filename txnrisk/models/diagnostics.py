"""Classifier diagnostics: learning curves and recursive feature elimination."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bitwise_not,
    col,
    count,
    exp,
    greatest,
    lit,
    log1p,
    posexplode,
    when,
)

from txnrisk.columns import SCORE
from txnrisk.functions.labels import count_frauds, is_labelled
from txnrisk.models.classifiers import Classifier, Logistic, fit_model
from txnrisk.models.explain import FEATURE
from txnrisk.models.selection import score_models
from txnrisk.models.training import Recipe, TrainingSet
from txnrisk.operators.metrics import Evaluation
from txnrisk.operators.quantiles import split_points
from txnrisk.session import map_concurrently, run_concurrently
from txnrisk.sources.formats import create_small_table
from txnrisk.sources.workspace import ScratchTable

CURVE_STEPS = 10


def learning_curve(
    train_df: DataFrame,
    validation_df: DataFrame,
    recipe: Recipe,
    settings: Classifier,
    num_steps: int = CURVE_STEPS,
) -> DataFrame:
    """Compute AUC and mean logistic loss for models fitted on growing stratified subsets.

    Each step trains on a larger fraction of each class, taken in key order. If the validation
    metrics are still improving in the last steps, more labelled rows would help.
    """
    spark = train_df.sparkSession
    key = col(recipe.key)
    label = col(recipe.label)
    # Rank keys in descending order so the number of rows excluded per class is rounded down.
    inverted_keys = {
        str(class_label): when(label == class_label, bitwise_not(key))
        for class_label in (0, 1)
    }
    cutoffs = split_points(
        train_df,
        inverted_keys,
        [1 - step / num_steps for step in range(1, num_steps + 1)],
    )
    if len(cutoffs) < 2:
        raise ValueError("Training needs both frauds and legitimate rows")
    max_keys = [
        when(label == 0, ~legit).otherwise(~fraud)
        for legit, fraud in zip(*cutoffs.values())
    ]
    first_step = sum(((key > max_key).cast("int") for max_key in max_keys), lit(1))
    train_df = train_df.filter(is_labelled(recipe.label)).withColumn(
        "_first_step", first_step
    )

    def fit_step(step: int):
        return fit_model(settings, train_df.filter(col("_first_step") <= step), recipe)

    models = map_concurrently(spark, fit_step, range(1, num_steps + 1))
    combined_df = train_df.unionByName(
        validation_df.filter(is_labelled(recipe.label)), allowMissingColumns=True
    )
    log_odds = posexplode(array(*[model.log_odds() for model in models])).alias(
        "place", SCORE
    )
    scored_df = combined_df.select(label, "_first_step", log_odds)
    scored_df = scored_df.filter("_first_step IS NULL OR _first_step <= place + 1")
    group_cols = ["place", "is_validation"]
    neg_margin = col(SCORE) * (1 - 2 * label)
    loss = greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin)))
    with ScratchTable(
        scored_df.withColumn("is_validation", col("_first_step").isNull())
    ) as eval_df:
        auc_rows, summary_rows = run_concurrently(
            spark,
            Evaluation(eval_df, group_cols, label=recipe.label)
            .ranking_metrics()
            .select(*group_cols, "auc")
            .collect,
            eval_df.groupBy(group_cols)
            .agg(count("*"), count_frauds(recipe.label), avg(loss))
            .collect,
        )
    auc, loss = (
        {row[:2]: row[-1] for row in rows} for rows in (auc_rows, summary_rows)
    )
    records = [
        (
            step_idx + 1,
            row_count,
            fraud_count,
            *(
                metric.get((step_idx, split))
                for metric in (auc, loss)
                for split in (0, 1)
            ),
        )
        for step_idx, is_validation, row_count, fraud_count, _ in sorted(summary_rows)
        if not is_validation
    ]
    return create_small_table(
        spark,
        records,
        """step_no int, train_rows bigint, train_frauds bigint, train_auc double,
           validation_auc double, train_loss double, validation_loss double""",
    )


def eliminate_features(
    train_df: DataFrame,
    validation_df: DataFrame,
    recipe: Recipe,
    settings: Logistic = Logistic(),
) -> DataFrame:
    """Rank and select features by recursive feature elimination.

    Drops the feature with the smallest absolute coefficient and refits, until none remain. A
    feature's rank is the feature count of the last model that included it, and is reported with
    its coefficient in that model and that model's validation AUC. The selected features are those
    of the smallest model with the best AUC.
    """
    models = {}
    eliminated = {}
    remaining = list(recipe.features)
    with TrainingSet(train_df, recipe) as train:
        while remaining:
            models[len(remaining)] = model = settings.fit(
                train.with_features(remaining)
            )
            feature_weights = sorted(zip(model.features, model.weights), reverse=True)
            eliminated[len(remaining)] = weakest = min(
                feature_weights, key=lambda term: abs(term[1])
            )
            remaining.remove(weakest[0])

    scored_df = score_models(models, validation_df, [recipe.label], "size")
    metrics_df = Evaluation(scored_df, ["size"], label=recipe.label).ranking_metrics()
    aucs = dict(metrics_df.select("size", "auc").dropna().collect())
    best_size = max(sorted(aucs), key=aucs.get, default=len(models))
    return create_small_table(
        train_df.sparkSession,
        [
            (name, rank, weight, aucs.get(rank), rank <= best_size)
            for rank, (name, weight) in sorted(eliminated.items())
        ],
        f"""{FEATURE} string, feature_rank int, coefficient double, validation_auc double,
            is_selected boolean""",
    )
