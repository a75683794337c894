"""History features of the raw transactions, the train/test split and the merchant encoding."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnrisk import columns as names
from txnrisk.jobs.feature_sets import write_encoding, write_feature_sets
from txnrisk.jobs.feature_table import FeatureTable
from txnrisk.operators import features, splits, woe
from txnrisk.operators.card_history import CardHistory
from txnrisk.sources.outputs import JobOutput
from txnrisk.sources.tables import TRANSACTIONS
from txnrisk.sources.workspace import new_scratch_path

REFRESH_BATCHES = 3


def time_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seconds since the previous transaction, per card and per card-merchant pair."""
    return _compute_history_features(
        spark, data_dir, [names.TIME_GAP, names.TIME_GAP_BY_MERCHANT]
    )


def running_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount's running mean and sample standard deviation per card and merchant."""
    return _compute_history_features(
        spark, data_dir, [names.RUNNING_MEAN, names.RUNNING_STD]
    )


def abnormal_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amounts over two standard deviations above the card's prior mean at the merchant."""
    return _compute_history_features(
        spark, data_dir, [features.AMOUNT_LIMIT, names.IS_ABNORMAL]
    )


def merchant_visit_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the transactions of each card-merchant pair, starting at 1."""
    return _compute_history_features(spark, data_dir, [names.VISIT_NUMBER])


def card_transaction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and running transaction counts per card."""
    return _compute_history_features(
        spark, data_dir, [names.CARD_COUNT, features.RUNNING_COUNT]
    )


def travel_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kilometres from the previous transaction, per card and per card-merchant pair."""
    return _compute_history_features(
        spark, data_dir, [names.DISTANCE, names.DISTANCE_BY_MERCHANT]
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time history features in event-time order.

    No row depends on later transactions, which prevents look-ahead leakage during training.
    """
    timestamped = TRANSACTIONS.read(spark, data_dir).filter(col("txn_time").isNotNull())
    history = CardHistory.of(timestamped, by_time=True)
    return features.history_features(history, keep=["txn_id"], look_ahead=False)


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that imply an impossible travel speed since the card's previous one."""
    return features.find_impossible_travel(
        CardHistory.of(TRANSACTIONS.read(spark, data_dir))
    )


def abnormal_rule_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the abnormal-amount fraud rule at one, two and three standard deviations."""
    return features.evaluate_abnormal_rule(
        CardHistory.of(TRANSACTIONS.read(spark, data_dir))
    )


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the last 20% of transactions by arrival order to 'test' and the rest to 'train'."""
    return split_transactions(spark, data_dir).select("txn_id", splits.SPLIT)


def woe_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the merchant weight of evidence on training rows, save it as JSON and read it back."""
    split_df = split_transactions(spark, data_dir)
    with JobOutput(spark, "merchant_encoding", output_dir) as output:
        return write_encoding(split_df, output)


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each transaction's merchant by weight of evidence, fitted on training rows only."""
    split_df = split_transactions(spark, data_dir)
    encoder = woe.woe_encoder(
        woe.fit_woe(splits.get_train_rows(split_df), "merchant"), "merchant"
    )
    return encoder.attach_to(split_df).select(
        "txn_id", splits.SPLIT, names.MERCHANT_WOE
    )


def build_feature_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the training and test sets with all ten derived features, and return them together."""
    transactions = TRANSACTIONS.read(spark, data_dir)
    with JobOutput(spark, "feature_sets", output_dir) as output:
        return write_feature_sets(transactions, output)


def refresh_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REFRESH_BATCHES,
) -> DataFrame:
    """Incrementally refresh a stored feature table in batches, skipping existing rows."""
    table = FeatureTable(
        spark, output_dir or new_scratch_path(spark, "feature_table"), look_ahead=True
    )
    for batch in splits.ordered_batches(
        TRANSACTIONS.read(spark, data_dir), "txn_id", batches
    ):
        table.add(batch)
    return table.read().select("txn_id", *names.HISTORY_FEATURES)


def split_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw transactions and add the train/test ``split_name`` column."""
    return splits.ordered_split(TRANSACTIONS.read(spark, data_dir), "txn_id")


def _compute_history_features(
    spark: SparkSession, data_dir: str, feature_names: Sequence[str]
) -> DataFrame:
    history = CardHistory.of(TRANSACTIONS.read(spark, data_dir))
    return features.history_features(history, feature_names, keep=["txn_id"])
