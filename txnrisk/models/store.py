"""Save and load fitted models with their preprocessing parameters.

A model directory contains:

* ``model_features.parquet``: each feature's index, preprocessing, and linear weight or importance.
* ``model_leaves.parquet``: for boosted trees, one row per leaf.
* ``spark_ml``: for any other classifier, a ``PipelineModel`` in Spark ML's native format.
* ``member_<n>``: for a blend, one subdirectory per member model.
* ``model.json``: the model type and ordered feature names. It is written last, so a partially
  saved model cannot be loaded.
"""

import json

from pyspark.ml import PipelineModel
from pyspark.sql import Row, SparkSession

from txnrisk.models.blend import Blend
from txnrisk.models.fitted import LinearModel, Scorer, TreeModel
from txnrisk.models.leaves import Leaf, Split
from txnrisk.models.preparation import FeatureScale, Preparation
from txnrisk.models.spark_ml import SparkClassifier
from txnrisk.sources.files import Location, join
from txnrisk.sources.formats import save_table, create_small_table

SPARK_ML = "spark_ml"
METADATA_FILE = "model.json"
FEATURE_TABLE = "model_features.parquet"
FEATURE_SCHEMA = """
    feature_name string, feature_no int, fill_value double, centre double, spread double,
    weight double, intercept double, importance double"""
LEAF_TABLE = "model_leaves.parquet"
LEAF_SCHEMA = """
    leaf_id bigint, tree_no int, leaf_value double,
    tests array<struct<feature_name: string, threshold: double, above: boolean>>"""

# Models are sent to every task, so reject tables larger than any realistic model.
MAX_MODEL_ROWS = 1_000_000


def save_model(spark: SparkSession, model: Scorer, folder: str) -> None:
    """Save the preprocessing, classifier and feature names, overwriting any existing model."""
    savers = {
        LinearModel: _save_linear_model,
        TreeModel: _save_tree_model,
        SparkClassifier: _save_spark_classifier,
        Blend: _save_blend,
    }
    if type(model) not in savers:
        raise TypeError(
            f"Cannot save a {type(model).__name__}: wrap it in a SparkClassifier"
        )
    features = model.features
    metadata_file = Location(spark, join(folder, METADATA_FILE))
    metadata_file.write_text("{}")
    metadata = savers[type(model)](spark, model, folder)
    metadata_file.write_text(json.dumps(metadata | {"features": features}, indent=2))


def load_model(spark: SparkSession, folder: str) -> Scorer:
    """Load a model written by ``save_model``, reading its type from the metadata."""
    metadata_file = Location(spark, join(folder, METADATA_FILE))
    metadata = (
        json.loads(metadata_file.read_text() or "{}") if metadata_file.exists() else {}
    )
    match metadata.get("kind"):
        case "linear":
            return load_linear_model(spark, folder)
        case "trees":
            return load_tree_model(spark, folder)
        case "spark_ml":
            return _load_spark_classifier(spark, folder, metadata)
        case "blend":
            members = (
                load_model(spark, join(folder, name)) for name in metadata["members"]
            )
            return Blend(tuple(members))
    raise FileNotFoundError(f"No completely saved model in {str(folder)!r}")


def load_linear_model(spark: SparkSession, folder: str) -> LinearModel:
    """Load a linear model from the feature table in ``folder``."""
    feature_rows = _load_feature_rows(spark, folder)
    weights = tuple(row.weight for row in feature_rows)
    if None in weights:
        raise ValueError(f"The model in {str(folder)!r} has no linear weights")
    return LinearModel(
        _build_preparation(feature_rows), weights, feature_rows[0].intercept
    )


def load_tree_model(spark: SparkSession, folder: str) -> TreeModel:
    """Load a tree model from the feature and leaf tables in ``folder``."""
    feature_rows = _load_feature_rows(spark, folder)
    leaves = tuple(
        Leaf(row.tree_no, row.leaf_value, tuple(Split(*split) for split in row.tests))
        for row in sorted(_load_rows(spark, join(folder, LEAF_TABLE), LEAF_SCHEMA))
    )
    importances = tuple(row.importance for row in feature_rows)
    return TreeModel(
        _build_preparation(feature_rows),
        leaves,
        None if None in importances else importances,
    )


def _save_linear_model(spark: SparkSession, model: LinearModel, folder: str) -> dict:
    fitted_params = [(weight, model.intercept, abs(weight)) for weight in model.weights]
    _save_features(spark, model.preparation, fitted_params, folder)
    return {"kind": "linear"}


def _save_tree_model(spark: SparkSession, model: TreeModel, folder: str) -> dict:
    importances = model.importances or [None] * len(model.features)
    _save_features(
        spark, model.preparation, [(None, None, x) for x in importances], folder
    )
    leaf_rows = [
        (leaf_id, leaf.tree_no, leaf.value, [split._asdict() for split in leaf.tests])
        for leaf_id, leaf in enumerate(model.leaves, 1)
    ]
    _save_rows(spark, leaf_rows, join(folder, LEAF_TABLE), LEAF_SCHEMA)
    return {"kind": "trees"}


def _save_spark_classifier(
    spark: SparkSession, model: SparkClassifier, folder: str
) -> dict:
    path = join(folder, SPARK_ML)
    if set(Location(spark, path).names()) - {"metadata", "stages"}:
        raise FileExistsError(
            f"{path!r} is not a saved pipeline, so it is left untouched"
        )
    if model.preparation:
        _save_features(
            spark, model.preparation, [(None,) * 3] * len(model.features), folder
        )
    is_pipeline = isinstance(model.model, PipelineModel)
    pipeline = model.model if is_pipeline else PipelineModel([model.model])
    pipeline.write().overwrite().save(path)
    flags = {"has_preparation": bool(model.preparation), "is_pipeline": is_pipeline}
    columns = {"probability": model.probability, "text_features": model.text_features}
    return {"kind": "spark_ml", **columns, **flags}


def _load_spark_classifier(
    spark: SparkSession, folder: str, metadata: dict
) -> SparkClassifier:
    pipeline = PipelineModel.load(join(folder, SPARK_ML))
    return SparkClassifier(
        pipeline if metadata["is_pipeline"] else pipeline.stages[0],
        (
            _build_preparation(_load_feature_rows(spark, folder))
            if metadata["has_preparation"]
            else None
        ),
        metadata["probability"],
        tuple(metadata["features"]),
        tuple(metadata.get("text_features", ())),
    )


def _save_blend(spark: SparkSession, model: Blend, folder: str) -> dict:
    names = [f"member_{index}" for index in range(1, len(model.members) + 1)]
    for name, member in zip(names, model.members):
        save_model(spark, member, join(folder, name))
    return {"kind": "blend", "members": names}


def _save_features(
    spark: SparkSession,
    preparation: Preparation,
    fitted_params: list[tuple],
    folder: str,
) -> None:
    """Write the feature table. ``fitted_params`` has (weight, intercept, importance) per feature."""
    feature_rows = [
        (scale.name, feature_no, scale.fill_value, scale.centre, scale.spread, *params)
        for feature_no, (scale, params) in enumerate(
            zip(preparation.scales, fitted_params), 1
        )
    ]
    _save_rows(spark, feature_rows, join(folder, FEATURE_TABLE), FEATURE_SCHEMA)


def _load_feature_rows(spark: SparkSession, folder: str) -> list[Row]:
    rows = _load_rows(spark, join(folder, FEATURE_TABLE), FEATURE_SCHEMA)
    return sorted(rows, key=lambda row: row.feature_no)


def _build_preparation(feature_rows: list[Row]) -> Preparation:
    scales = (
        FeatureScale(r.feature_name, r.fill_value, r.centre, r.spread)
        for r in feature_rows
    )
    return Preparation(tuple(scales))


def _save_rows(
    spark: SparkSession, records: list[tuple], path: str, schema: str
) -> None:
    save_table(create_small_table(spark, records, schema).coalesce(1), path)


def _load_rows(spark: SparkSession, path: str, schema: str) -> list[Row]:
    rows = spark.read.schema(schema).parquet(path).take(MAX_MODEL_ROWS + 1)
    if len(rows) > MAX_MODEL_ROWS:
        raise ValueError(
            f"{path!r} has over {MAX_MODEL_ROWS} rows, too many for a model"
        )
    return rows
