"""A Spark ML pipeline from transactions with a raw merchant string to fraud probabilities."""

from typing import ClassVar

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasSeed
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txnrisk.columns import DEFAULT_COLUMNS, LABEL, MERCHANT_WOE, MODEL_FEATURES
from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.functions.labels import is_labelled
from txnrisk.models.spark_ml import SparkClassifier
from txnrisk.models.stages import Filler, Stage, Standardizer, WoeEncoder, param
from txnrisk.models.training import Recipe, in_fixed_order
from txnrisk.operators.balancing import balance
from txnrisk.sources.workspace import materialize, scratch_scope


class TrainingStage(Stage, Transformer, HasLabelCol):
    """Changes the rows that later stages are trained on. Excluded from the fitted pipeline."""


class LabelledRows(TrainingStage):
    """Keeps the rows whose ``labelCol`` is 0 or 1."""

    defaults: ClassVar = {"labelCol": LABEL}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        label = self.getLabelCol()
        return dataset.filter(is_labelled(label)).withColumn(
            label, col(label).cast("int")
        )


class Balancer(TrainingStage, HasInputCols, HasSeed):
    """Balances the classes. Outputs the key, label and ``inputCols`` in deterministic row order."""

    keyCol = param("keyCol", "a unique whole number", TypeConverters.toString)
    method = param("method", "one of BALANCING_METHODS", TypeConverters.toString)
    exactNeighbours = param("exactNeighbours", "for 'smote'", TypeConverters.toBoolean)
    defaults: ClassVar = {
        "inputCols": list(MODEL_FEATURES),
        "keyCol": DEFAULT_COLUMNS.key,
        "labelCol": LABEL,
        "method": "smote",
        "seed": DEFAULT_SEED,
        "exactNeighbours": False,
    }

    def _transform(self, dataset: DataFrame) -> DataFrame:
        balanced_df, row_count = balance(
            dataset,
            self.getOrDefault(self.method),
            self.getInputCols(),
            self.getOrDefault(self.keyCol),
            self.getLabelCol(),
            self.getSeed(),
            exact_neighbours=self.getOrDefault(self.exactNeighbours),
        )
        return in_fixed_order(materialize(balanced_df), row_count)


class TrainingPipeline(Pipeline):
    """A pipeline whose fitted model omits each ``TrainingStage``, so it scores every row once."""

    @scratch_scope()
    def _fit(self, dataset: DataFrame) -> PipelineModel:
        stages = super()._fit(dataset).stages
        return PipelineModel(
            [stage for stage in stages if not isinstance(stage, TrainingStage)]
        )

    @classmethod
    def load(cls, path: str) -> "TrainingPipeline":
        return cls(stages=Pipeline.load(path).getStages())


def fraud_pipeline(
    classifier: Estimator, recipe: Recipe, merchant_col: str = DEFAULT_COLUMNS.merchant
) -> TrainingPipeline:
    """Build a pipeline of merchant encoding, imputation, balancing, scaling and classification.

    The encoder is fitted on all rows, so a merchant without labels is known, with neutral counts.
    Later stages are fitted on labelled rows only. The merchant column is required only if the
    recipe uses its encoding.
    """
    label = recipe.label
    features = list(recipe.features)
    stages = (
        [WoeEncoder(inputCol=merchant_col, labelCol=label)]
        if MERCHANT_WOE in features
        else []
    )
    stages.append(LabelledRows(labelCol=label))
    # The standardiser already imputes the mean, which suffices unless rows are added before it.
    if recipe.fill != "mean" or recipe.balancing != "none":
        stages.append(Filler(inputCols=features, strategy=recipe.fill))
    if recipe.balancing != "none":
        column_params = {"inputCols": features, "keyCol": recipe.key, "labelCol": label}
        sampling_params = {
            "seed": recipe.seed,
            "exactNeighbours": recipe.exact_neighbours,
        }
        stages.append(
            Balancer(method=recipe.balancing, **column_params, **sampling_params)
        )
    stages.append(
        Standardizer(inputCols=features, outputCol=classifier.getFeaturesCol())
    )
    return TrainingPipeline(
        stages=[*stages, classifier.copy({classifier.labelCol: label})]
    )


def fit_fraud_pipeline(
    classifier: Estimator,
    train_df: DataFrame,
    recipe: Recipe,
    merchant_col: str = DEFAULT_COLUMNS.merchant,
) -> SparkClassifier:
    """Fit a ``fraud_pipeline``. The model takes the raw merchant column instead of its encoding."""
    input_cols = tuple(
        merchant_col if name == MERCHANT_WOE else name for name in recipe.features
    )
    text_cols = tuple(
        name
        for name, dtype in train_df.dtypes
        if name == merchant_col and dtype == "string"
    )
    return SparkClassifier(
        fraud_pipeline(classifier, recipe, merchant_col).fit(train_df),
        probability=classifier.getProbabilityCol(),
        inputs=input_cols,
        text_features=text_cols if merchant_col in input_cols else (),
    )
