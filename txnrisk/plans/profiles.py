"""Exploratory profiles of the raw transactions and of the training set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnrisk.columns import HISTORY_FEATURES, IS_ABNORMAL, MERCHANT_WOE, MODEL_FEATURES
from txnrisk.jobs.feature_sets import write_feature_sets
from txnrisk.jobs.reports import write_report
from txnrisk.operators import associations, profile
from txnrisk.operators.profile import COLUMN, ColumnRoles
from txnrisk.operators.splits import SPLIT, get_train_rows
from txnrisk.plans.features import split_transactions
from txnrisk.sources.files import join
from txnrisk.sources.outputs import JobOutput
from txnrisk.sources.tables import TRANSACTIONS

RAW_ROLES = ColumnRoles(
    numeric=("txn_time", "amount", "latitude", "longitude", "signal_a", "signal_b"),
    categories=("merchant", "is_online", "is_fraud"),
    identifiers=("credit_card_number",),
)
TRAIN_SET_ROLES = ColumnRoles(
    numeric=(
        *RAW_ROLES.numeric,
        *(f for f in HISTORY_FEATURES if f != IS_ABNORMAL),
        MERCHANT_WOE,
    ),
    categories=(*RAW_ROLES.categories, IS_ABNORMAL),
    identifiers=RAW_ROLES.identifiers,
)


def class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution and total amounts for the training and test sets."""
    return profile.class_totals(split_transactions(spark, data_dir), [SPLIT])


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns and duplicate transactions."""
    return profile.table_profile(_payments(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's completeness, exact distinct count and inferred type."""
    payments = _payments(spark, data_dir)
    return profile.column_profile(profile.value_counts(payments), payments.schema)


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles, moments and zero counts for each raw numeric column."""
    return profile.numeric_profile(_payments(spark, data_dir), RAW_ROLES.numeric)


def profile_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each raw numeric column."""
    return profile.histograms(_payments(spark, data_dir), RAW_ROLES.numeric)


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent, smallest and largest values of the raw columns."""
    return profile.top_values(
        profile.value_counts(_payments(spark, data_dir)), RAW_ROLES
    )


def profile_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts as a cheaper alternative to exact counts."""
    return profile.approximate_distinct_counts(TRANSACTIONS.read(spark, data_dir))


def profile_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the raw numeric columns as a cheaper alternative to exact ones."""
    return profile.approximate_percentiles(
        _payments(spark, data_dir), RAW_ROLES.numeric
    )


def assoc_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between the raw numeric columns, online flag and label."""
    columns = [*RAW_ROLES.numeric, "is_online", "is_fraud"]
    return associations.correlation_matrix(_payments(spark, data_dir), columns)


def assoc_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise uncertainty coefficients (Theil's U) for the raw categorical columns."""
    columns = [*RAW_ROLES.identifiers, *RAW_ROLES.categories]
    return associations.uncertainty_coefficients(_payments(spark, data_dir), columns)


def assoc_correlation_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation ratio (eta) for each categorical-numeric pair of raw columns."""
    payments = _payments(spark, data_dir)
    return associations.correlation_ratios(
        payments, RAW_ROLES.categories, RAW_ROLES.numeric
    )


def raw_data_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "raw_data",
) -> DataFrame:
    """Save the full report on the raw transactions under ``name``, and return its overview."""
    payments = _payments(spark, data_dir)
    with _report_output(spark, name, output_dir) as output:
        return write_report(payments, RAW_ROLES, output).drop(
            "fraud_mean", "legit_mean"
        )


def train_set_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "train_set",
) -> DataFrame:
    """Save the full training set report, and return feature statistics and label correlations."""
    transactions = TRANSACTIONS.read(spark, data_dir)
    with _report_output(spark, name, output_dir) as output:
        train = get_train_rows(write_feature_sets(transactions, output))
        overview = write_report(train, TRAIN_SET_ROLES, output)
    feature_stats = overview.filter(col(COLUMN).isin(*MODEL_FEATURES))
    return feature_stats.withColumnRenamed(COLUMN, "feature_name").drop(
        "distinct_count"
    )


def _report_output(spark: SparkSession, name: str, output_dir: str | None) -> JobOutput:
    return JobOutput(spark, name, join(output_dir, name) if output_dir else None)


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions without ``txn_id``, which is only a sequence number."""
    return TRANSACTIONS.read(spark, data_dir).drop("txn_id")
