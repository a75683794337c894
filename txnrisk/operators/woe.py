"""Weight of evidence (WoE): the risk of a category or bin relative to the overall population."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, struct

from txnrisk.columns import LABEL, MERCHANT_WOE
from txnrisk.functions.labels import count_frauds, count_legits
from txnrisk.operators.skew import LookupTable
from txnrisk.sources.formats import safe_overwrite_writer

# Additive smoothing, applied to both class counts of every category to keep WoE finite.
SMOOTHING = 0.5

_COUNT_COLUMNS = ("legit_count", "fraud_count")


def class_counts(
    df: DataFrame, group_by: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Compute ``fraud_count`` and ``legit_count`` per non-null category (batch or streaming)."""
    return (
        df.dropna(subset=list(group_by))
        .groupBy(*group_by)
        .agg(
            count_frauds(label).alias("fraud_count"),
            count_legits(label).alias("legit_count"),
        )
    )


def with_woe(counts_df: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Add ``woe`` to the class counts of any number of categories. Positive means lower risk."""
    totals = counts_df.agg(struct(*_smoothed_totals(smoothing))).scalar()
    legit_share, fraud_share = _class_shares(smoothing)
    return (
        counts_df.withColumn("_totals", totals)
        .withColumn("woe", log(legit_share / fraud_share))
        .drop("_totals")
    )


def with_information_value(
    counts_df: DataFrame, feature_col: str, smoothing: float = SMOOTHING
) -> DataFrame:
    """Add per-bin ``woe`` and per-feature ``information_value`` to binned class counts.

    Assumes a small number of bins per feature.
    """
    window = Window.partitionBy(feature_col)
    legit_share, fraud_share = _class_shares(smoothing)
    woe = log(legit_share / fraud_share)
    return (
        counts_df.withColumn("_totals", struct(*_smoothed_totals(smoothing, window)))
        .withColumn("woe", woe)
        .withColumn(
            "information_value", F.sum((legit_share - fraud_share) * woe).over(window)
        )
        .drop("_totals")
    )


def fit_woe(
    train_df: DataFrame, category: str, label: str = LABEL, smoothing: float = SMOOTHING
) -> DataFrame:
    """Fit a WoE encoding, returning one row per category with its class counts and ``woe``."""
    return with_woe(class_counts(train_df, [category], label), smoothing)


def woe_encoder(
    encoding: DataFrame, category: str, output_col: str = MERCHANT_WOE
) -> LookupTable:
    """Build a lookup that adds WoE as ``output_col``. Null and unseen categories map to null."""
    return LookupTable(
        encoding.select(category, col("woe").alias(output_col)), [category]
    )


def save_woe(encoding: DataFrame, path: str) -> None:
    """Write the encoding as a directory of JSON Lines files, overwriting any existing one."""
    safe_overwrite_writer(encoding, path).json(str(path))


def load_woe(
    spark: SparkSession, path: str, category: str, dtype: str = "string"
) -> DataFrame:
    """Read a saved encoding whose category column has the SQL type ``dtype``."""
    schema = f"`{category}` {dtype}, fraud_count bigint, legit_count bigint, woe double"
    return spark.read.json(str(path), schema, mode="FAILFAST")


def _smoothed_totals(
    smoothing: float, window: WindowSpec | None = None
) -> list[Column]:
    totals = {name: F.sum(col(name) + smoothing) for name in _COUNT_COLUMNS}
    return [
        (total.over(window) if window else total).alias(name)
        for name, total in totals.items()
    ]


def _class_shares(smoothing: float) -> list[Column]:
    return [(col(name) + smoothing) / col("_totals")[name] for name in _COUNT_COLUMNS]
