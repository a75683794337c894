"""Walk-forward backtest of a model retrained every month."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds

from txnrisk.columns import DEFAULT_COLUMNS, PREDICTION, SCORE, TransactionColumns
from txnrisk.functions.expressions import large_literal
from txnrisk.functions.labels import count_frauds, count_legits, prediction
from txnrisk.functions.numbers import clamp
from txnrisk.functions.times import as_number, utc_month
from txnrisk.jobs.modelling import write_model
from txnrisk.models.classifiers import Classifier, fit_model
from txnrisk.models.training import Recipe
from txnrisk.operators.card_history import CardHistory
from txnrisk.operators.features import history_features
from txnrisk.operators.metrics import COMPARISON_METRICS, Evaluation
from txnrisk.operators.woe import fit_woe, load_woe, save_woe, woe_encoder
from txnrisk.session import map_concurrently
from txnrisk.sources.outputs import JobOutput
from txnrisk.sources.workspace import materialize, scratch_scope

MONTH = "month_start"

# The first and last second of the years 1 to 9999. Timestamps are clamped to this range.
EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


@scratch_scope()
def backtest_retraining(
    transactions: DataFrame,
    recipe: Recipe,
    settings: Classifier,
    output: JobOutput,
    columns: TransactionColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Score each UTC month with a WoE encoding and a model fitted on all prior months.

    Saves the encodings, models, monthly metrics and scores, and returns the scores. Features are
    point-in-time. A month gets null scores if its training data is missing a class, and rows with
    a null timestamp are dropped.
    """
    valid_df = transactions.filter(col(columns.time).isNotNull())
    features_df = history_features(
        CardHistory.of(valid_df, columns, by_time=True), look_ahead=False
    )
    seconds = as_number(col(columns.time), valid_df.schema[columns.time].dataType)
    month = utc_month(timestamp_seconds(clamp(seconds, *EPOCH_SECONDS_RANGE)))
    # Sort by month so that each month's scans can skip later data.
    sorted_df = materialize(
        features_df.withColumn(MONTH, month).sortWithinPartitions(MONTH)
    )

    train_sizes = {}
    trainable_months = []
    total_frauds = 0
    total_legits = 0
    counts_df = sorted_df.groupBy(MONTH).agg(
        count_frauds(columns.label), count_legits(columns.label)
    )
    for month_start, month_frauds, month_legits in sorted(counts_df.collect()):
        train_sizes[month_start.isoformat()] = total_frauds + total_legits
        trainable_months += [month_start] if total_frauds and total_legits else []
        total_frauds = total_frauds + month_frauds
        total_legits = total_legits + month_legits

    def select_output(df: DataFrame, score: Column) -> DataFrame:
        train_size = large_literal(train_sizes, "map<string, bigint>")[
            col(MONTH).cast("string")
        ]
        return df.select(
            columns.key,
            MONTH,
            columns.label,
            train_size.alias("train_rows"),
            score.alias(SCORE),
        )

    def retrain_and_score(month_start: date) -> DataFrame:
        train_df = sorted_df.filter(col(MONTH) < month_start)
        path = output.path(f"merchant_woe_{month_start}.json")
        save_woe(fit_woe(train_df, columns.merchant, columns.label), path)
        woe = load_woe(
            output.spark,
            path,
            columns.merchant,
            dict(sorted_df.dtypes)[columns.merchant],
        )
        encoder = woe_encoder(woe, columns.merchant)
        model = fit_model(settings, encoder.attach_to(train_df), recipe)
        model = write_model(model, f"model_{month_start}", output)
        return select_output(
            encoder.attach_to(sorted_df.filter(col(MONTH) == month_start)),
            model.probability(),
        )

    unscored_df = select_output(
        sorted_df.filter(~col(MONTH).isin(trainable_months)), lit(None).cast("double")
    )
    scores = reduce(
        DataFrame.union,
        map_concurrently(output.spark, retrain_and_score, trainable_months),
        unscored_df,
    )
    scores = output.save(
        "scored_transactions", scores.withColumn(PREDICTION, prediction(SCORE))
    )
    metrics_df = Evaluation(scores, [MONTH], label=columns.label).ranking_metrics()
    output.save(
        "monthly_metrics", metrics_df.select(MONTH, "row_count", *COMPARISON_METRICS)
    )
    return scores
