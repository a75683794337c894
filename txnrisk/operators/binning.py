"""Equal-frequency binning of numeric features and per-bin statistics.

Each feature has a short list of edges. Bins are right-closed; the first also includes its lower edge.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    get,
    lit,
    nullif,
    try_divide,
    zeroifnull,
)

from txnrisk.columns import LABEL
from txnrisk.functions.expressions import double_sql
from txnrisk.functions.labels import is_labelled
from txnrisk.functions.numbers import finite, finite_sql
from txnrisk.functions.stacking import stack_columns
from txnrisk.operators.quantiles import column_percentiles
from txnrisk.operators.sketches import sketch_quantiles
from txnrisk.operators.splits import SPLIT, get_train_rows
from txnrisk.operators.woe import class_counts, with_information_value
from txnrisk.sources.formats import create_small_table

DEFAULT_BINS = 5
MISSING_BIN = -1

Edges = Mapping[str, Sequence[float]]

BIN_KEYS = ["feature_name", "bin_no"]


def quantile_edges(
    df: DataFrame, features: Sequence[str], num_bins: int = DEFAULT_BINS
) -> Edges:
    """Compute exact, deduplicated edges. Constant features get one bin; all-missing ones get none."""
    percentiles = column_percentiles(
        df, features, [i / num_bins for i in range(num_bins + 1)]
    )
    edges = {name: sorted(set(percentiles.get(name, []))) for name in features}
    return {
        name: values * 2 if len(values) == 1 else values
        for name, values in edges.items()
    }


def approximate_edges(
    df: DataFrame, features: Sequence[str], num_bins: int = DEFAULT_BINS
) -> Edges:
    """Approximate the edges in a single scan, keeping duplicates. The outer edges are exact."""
    probabilities = [i / num_bins for i in range(1, num_bins)]
    sketches_df = sketch_quantiles(
        df, [finite(name) for name in features], probabilities
    )
    return {
        name: [sketch.low, *sketch.quantiles, sketch.high] if sketch.value_count else []
        for name, sketch in zip(features, sorted(sketches_df.collect()))
    }


def bin_number(feature: str, edges: Sequence[float]) -> Column:
    """Return the bin index (the number of inner edges below the value), or -1 if it is missing."""
    comparisons = [
        f"int(double(`{feature}`) > {double_sql(edge)})" for edge in edges[1:-1]
    ]
    return expr(
        f"if({finite_sql(feature)} IS NULL, {MISSING_BIN}, {' + '.join(comparisons) or 0})"
    )


def assign_bins(df: DataFrame, feature: str, num_bins: int = DEFAULT_BINS) -> DataFrame:
    """Add ``bin_no``, ``lower_edge`` and ``upper_edge`` columns for one feature."""
    edges = quantile_edges(df, [feature], num_bins)[feature]
    edge_array = lit(list(edges)).cast("array<double>")
    bin_no = nullif(bin_number(feature, edges), lit(MISSING_BIN))
    return df.withColumn("bin_no", bin_no).withColumns(
        {
            "lower_edge": get(edge_array, col("bin_no")),
            "upper_edge": get(edge_array, col("bin_no") + 1),
        }
    )


def bin_class_counts(df: DataFrame, edges: Edges, label: str = LABEL) -> DataFrame:
    """Frauds and legitimate rows per feature and occupied bin; missing values form bin -1."""
    return class_counts(_binned(df, edges, label), BIN_KEYS, label)


def class_shares(df: DataFrame, edges: Edges, label: str = LABEL) -> DataFrame:
    """Compute the percentage of each class in each bin, including empty bins.

    Rows with a missing value are not binned but count towards their class total, so a feature's
    percentages can sum to less than 100.
    """
    counts_df = bin_class_counts(df, edges, label)
    bins_df = (
        counts_df.unionByName(
            _build_bin_table(df.sparkSession, edges), allowMissingColumns=True
        )
        .repartition("feature_name")
        .groupBy(*BIN_KEYS)
        .agg(
            F.max("lower_edge").alias("lower_edge"),
            F.max("upper_edge").alias("upper_edge"),
            zeroifnull(F.sum("fraud_count")).alias("fraud_users"),
            zeroifnull(F.sum("legit_count")).alias("no_fraud_users"),
        )
    )
    return bins_df.withColumns(
        {
            "fraud_percent": _share_of_feature("fraud_users") * 100,
            "no_fraud_percent": _share_of_feature("no_fraud_users") * 100,
        }
    ).filter(col("bin_no") != MISSING_BIN)


def binned_woe(
    df: DataFrame,
    features: Sequence[str],
    label: str = LABEL,
    num_bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Compute weight of evidence per bin and information value per feature, for screening."""
    labelled_df = df.filter(is_labelled(label))
    counts_df = bin_class_counts(
        labelled_df, quantile_edges(labelled_df, features, num_bins), label
    )
    return with_information_value(counts_df, "feature_name")


def train_test_shift(
    df: DataFrame, features: Sequence[str], num_bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compare train and test distributions using bins fitted on the training rows only."""
    edges = quantile_edges(get_train_rows(df), features, num_bins)
    splits = ("train", "test")
    return (
        _binned(df, edges, SPLIT)
        .groupBy(*BIN_KEYS)
        .agg(*[count_if(col(SPLIT) == name).alias(f"{name}_count") for name in splits])
        .withColumns(
            {f"{name}_share": _share_of_feature(f"{name}_count") for name in splits}
        )
    )


def _binned(df: DataFrame, edges: Edges, passthrough_col: str) -> DataFrame:
    bin_exprs = {name: bin_number(name, values) for name, values in edges.items()}
    return stack_columns(
        df, bin_exprs, "feature_name", [passthrough_col]
    ).withColumnRenamed("value", "bin_no")


def _build_bin_table(spark: SparkSession, edges: Edges) -> DataFrame:
    records = [
        (name, bin_no, lower, upper)
        for name, values in edges.items()
        for bin_no, (lower, upper) in enumerate(zip(values, values[1:]))
    ]
    return create_small_table(
        spark,
        records,
        "feature_name string, bin_no int, lower_edge double, upper_edge double",
    )


def _share_of_feature(count_col: str) -> Column:
    return try_divide(
        count_col, F.sum(count_col).over(Window.partitionBy("feature_name"))
    )
