"""Feature distributions by class, merchant and train/test split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txnrisk import columns as names
from txnrisk.operators import binning, distributions
from txnrisk.operators.card_history import CardHistory
from txnrisk.operators.features import history_features
from txnrisk.operators.splits import SPLIT, split_name, get_train_rows
from txnrisk.session import run_concurrently
from txnrisk.sources.tables import MODEL_INPUTS, TRANSACTIONS
from txnrisk.sources.workspace import materialize

BINNED_FEATURES = (
    "amount",
    names.TIME_GAP_BY_MERCHANT,
    names.VISIT_NUMBER,
    names.CARD_COUNT,
)
VIOLIN_FEATURES = (names.TIME_GAP, names.DISTANCE)
VIOLIN_GROUP = ("feature_name", "merchant", names.LABEL)
FLAG_FEATURES = ("is_online", names.IS_ABNORMAL)


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each transaction to one of five equal-frequency amount bins."""
    binned_df = binning.assign_bins(TRANSACTIONS.read(spark, data_dir), "amount")
    return binned_df.select("txn_id", "bin_no", "lower_edge", "upper_edge")


def bivariate_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of fraud and of legitimate training rows per bin for four features."""
    train_df = materialize(
        get_train_rows(
            _select_feature_columns(spark, data_dir, BINNED_FEATURES, [names.LABEL])
        )
    )
    return binning.class_shares(
        train_df, binning.quantile_edges(train_df, BINNED_FEATURES)
    )


def bivariate_shares_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-bin class percentages for all model features, using approximate bin edges."""
    inputs_df = MODEL_INPUTS.read(spark, data_dir)
    edges = binning.approximate_edges(inputs_df, names.MODEL_FEATURES)
    return binning.class_shares(inputs_df, edges)


def binned_feature_woe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-bin weight of evidence and the information value of each numeric feature."""
    numeric_features = [
        name for name in names.MODEL_FEATURES if name not in FLAG_FEATURES
    ]
    return binning.binned_woe(MODEL_INPUTS.read(spark, data_dir), numeric_features)


def train_test_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-bin drift of four features between the training and out-of-time test sets."""
    features_df = materialize(
        _select_feature_columns(spark, data_dir, BINNED_FEATURES, [])
    )
    return binning.train_test_shift(features_df, BINNED_FEATURES)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of time gaps and distances per merchant and class."""
    return distributions.box_statistics(_violin_values(spark, data_dir), VIOLIN_GROUP)


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of time gaps and distances per merchant and class."""
    return distributions.density_curves(_violin_values(spark, data_dir), VIOLIN_GROUP)


def class_density_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``class_density`` from finely binned values, to within 1% of curve height."""
    values_df = _violin_values(spark, data_dir)
    return distributions.density_curves(values_df, VIOLIN_GROUP, approximate=True)


def _select_feature_columns(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str],
    extra_cols: Sequence[str],
) -> DataFrame:
    """Return the requested columns and the train/test split, without computing other features."""
    derived = [name for name in features if name in names.HISTORY_FEATURES]
    raw = [name for name in features if name not in derived]
    df = TRANSACTIONS.read(spark, data_dir)
    split_expr, features_df = run_concurrently(
        spark,
        lambda: split_name(df, "txn_id"),
        lambda: history_features(
            CardHistory.of(df), derived, keep=["txn_id", *extra_cols, *raw]
        ),
    )
    return features_df.withColumn(SPLIT, split_expr).drop("txn_id")


def _violin_values(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _select_feature_columns(
        spark, data_dir, VIOLIN_FEATURES, ["merchant", names.LABEL]
    )
    return distributions.unpivot_labelled_features(
        get_train_rows(df), VIOLIN_FEATURES, "merchant"
    )
