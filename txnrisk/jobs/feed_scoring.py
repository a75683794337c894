"""Score new feed transactions using each card's stored history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from txnrisk.columns import DEFAULT_COLUMNS, MERCHANT_WOE, SCORE
from txnrisk.functions.labels import DEFAULT_THRESHOLD, decision
from txnrisk.jobs.ingest import merge_feed
from txnrisk.models.classifiers import Logistic
from txnrisk.models.pipeline import fit_fraud_pipeline
from txnrisk.models.spark_ml import SparkClassifier
from txnrisk.models.training import Recipe, count_training_classes
from txnrisk.operators.card_history import CardHistory
from txnrisk.operators.features import history_features
from txnrisk.operators.skew import skew_safe_left_join
from txnrisk.operators.splits import ordered_split, get_train_rows
from txnrisk.operators.upsert import ACTION
from txnrisk.sources.outputs import JobOutput
from txnrisk.sources.workspace import materialize, scratch_scope


@scratch_scope()
def fit_raw_model(
    transactions: DataFrame, settings: Logistic = Logistic()
) -> SparkClassifier:
    """Fit a merchant encoding, preprocessing and logistic regression pipeline on the train split."""
    split_df = ordered_split(transactions, DEFAULT_COLUMNS.key)
    train_df = materialize(get_train_rows(history_features(CardHistory.of(split_df))))
    recipe = Recipe(DEFAULT_COLUMNS.key, balancing="none")
    return fit_fraud_pipeline(
        settings.estimator(sum(count_training_classes(train_df))), train_df, recipe
    )


def prepare_new_transactions(
    existing_df: DataFrame, lines_df: DataFrame, output: JobOutput
) -> DataFrame:
    """Validate and merge a feed, and return the inserted transactions with history features.

    The history covers existing, updated and other inserted transactions. Only cards with a new
    transaction are shuffled to compute it.
    """
    card_col = DEFAULT_COLUMNS.card
    is_new = col(ACTION) == "inserted"
    merged_df = merge_feed(existing_df, lines_df, output)
    active_cards_df = (
        merged_df.filter(is_new).select(card_col, lit(True).alias("_pays")).distinct()
    )
    affected_df = (
        skew_safe_left_join(merged_df, active_cards_df, [card_col])
        .filter(is_new | col("_pays"))
        .drop("_pays")
    )
    return history_features(CardHistory.of(affected_df)).filter(is_new).drop(ACTION)


def write_decisions(
    transactions: DataFrame,
    model: SparkClassifier,
    output: JobOutput,
    cut: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Save each transaction's decision with its merchant and preprocessed model inputs.

    Overwrites the previous run's table, so reruns do not create duplicates.
    """
    prepared_df = model.prepare(model.score(transactions))
    feature_cols = [name for name in prepared_df.columns if name.startswith("z_")]
    output_cols = [
        DEFAULT_COLUMNS.key,
        DEFAULT_COLUMNS.merchant,
        MERCHANT_WOE,
        *feature_cols,
        SCORE,
    ]
    decisions_df = prepared_df.select(
        *output_cols, decision(SCORE, cut).alias("decision")
    )
    return output.save("scored_transactions", decisions_df)
