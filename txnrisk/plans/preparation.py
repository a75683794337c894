"""Standalone preprocessing steps that prepare the model inputs for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from txnrisk.columns import LABEL, MODEL_FEATURES
from txnrisk.functions.labels import is_labelled
from txnrisk.models.preparation import Preparation
from txnrisk.operators import splits
from txnrisk.operators.neighbours import nearest_neighbours
from txnrisk.operators.oversampling import (
    append_synthetic_rows,
    generate_synthetic_rows,
)
from txnrisk.sources.outputs import JobOutput
from txnrisk.sources.tables import MODEL_INPUTS


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 70/30 split into 'fit' and 'holdout', stratified by class."""
    split_df = splits.stratified_holdout(MODEL_INPUTS.read(spark, data_dir), "row_id")
    return split_df.select("row_id", LABEL, splits.SUBSET)


def impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row once per imputation strategy: training mean and zero."""
    population, mean_preparation = _fit_preparation_on_train(spark, data_dir)
    strategies = {
        "mean": mean_preparation,
        "zero": Preparation.zero_filling(MODEL_FEATURES),
    }
    imputed_structs = [
        struct(
            lit(strategy).alias("strategy"),
            "row_id",
            *[expr(scale.filled_sql).alias(scale.name) for scale in preparation.scales],
        )
        for strategy, preparation in strategies.items()
    ]
    return population.select(inline(array(*imputed_structs)))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert features to z-scores using the training mean and standard deviation."""
    population, preparation = _fit_preparation_on_train(spark, data_dir)
    return preparation.standardize(population).select("row_id", *MODEL_FEATURES)


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fraud row's five nearest neighbours within the fraud class, for oversampling."""
    frauds = _impute_labelled_rows(spark, data_dir).filter(col(LABEL) == 1)
    points = frauds.select(
        col("row_id").alias("id"), array(*MODEL_FEATURES).alias("vector")
    )
    return nearest_neighbours(points).withColumnRenamed("id", "row_id")


def smote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exact: bool = False,
) -> DataFrame:
    """Balance the classes with SMOTE, save the dataset and return the synthetic rows.

    Set ``exact`` to use exact rather than approximate neighbour search (measured recall: 95%).
    """
    imputed = _impute_labelled_rows(spark, data_dir)
    synthetic = generate_synthetic_rows(imputed, MODEL_FEATURES, "row_id", exact=exact)
    with JobOutput(spark, "oversampling", output_dir) as output:
        balanced = output.save(
            "balanced_set", append_synthetic_rows(imputed, synthetic)
        )
    return balanced.filter(col("base_id").isNotNull()).select(*synthetic.columns)


def _fit_preparation_on_train(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Preparation]:
    population = MODEL_INPUTS.read(spark, data_dir)
    train = splits.get_train_rows(splits.ordered_split(population, "row_id"))
    return population, Preparation.fit(train, MODEL_FEATURES)


def _impute_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = MODEL_INPUTS.read(spark, data_dir).filter(is_labelled(LABEL))
    return Preparation.fit(labelled, MODEL_FEATURES).fill(labelled)
