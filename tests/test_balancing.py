import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests.support import (
    assert_same_rows,
    fit_reference_logistic,
    pairwise_auc,
    standardize_features,
)
from txnrisk.operators.balancing import balance
from txnrisk.operators.oversampling import class_sizes
from txnrisk.plans import training
from txnrisk.sources.outputs import read_output


def make_labelled_df(spark, fraud_count, legit_count):
    """Build a DataFrame with the given class counts, plus two rows with null or invalid labels."""
    label = f"CASE id WHEN -1 THEN NULL WHEN -2 THEN 7 ELSE int(id < {fraud_count}) END AS is_fraud"
    return spark.range(-2, fraud_count + legit_count).selectExpr(
        "id", "double(id) AS x", label
    )


def test_oversampling_samples_minority_class_uniformly(spark):
    balanced, row_count = balance(
        make_labelled_df(spark, 10_010, 10), "oversample", ["x"], "id"
    )
    balanced = balanced.toPandas()
    copies = balanced[balanced.id.isna()]
    assert row_count == len(balanced) == 2 * 10_010 and balanced._place.is_unique
    assert set(copies.is_fraud) == {0} and set(copies.x) == set(range(10_010, 10_020))
    assert copies.x.value_counts().between(880, 1_120).all()


@pytest.mark.parametrize("sizes", [(7, 7), (40, 3), (100_003, 170_001)])
def test_undersampling_reduces_majority_class_to_minority_size(spark, sizes):
    balanced, row_count = balance(
        make_labelled_df(spark, *sizes), "undersample", ["x"], "id"
    )
    assert class_sizes(balanced) == (min(sizes),) * 2 and row_count == 2 * min(sizes)


@pytest.mark.parametrize("method", ["oversample", "undersample"])
def test_sampling_is_independent_of_row_order_and_table_size(spark, request, method):
    df = make_labelled_df(spark, 60, 200)
    expected = balance(df, method, ["x"], "id").rows.toArrow()
    request.getfixturevalue("as_if_huge")
    shuffled = df.orderBy(desc("x")).repartition(3)
    assert_same_rows(balance(shuffled, method, ["x"], "id").rows, expected, tolerance=0)


def test_methods_are_evaluated_on_same_unresampled_validation_set(
    spark, sample_dir, tmp_path
):
    actual = (
        training.compare_balancing(spark, sample_dir, tmp_path)
        .toPandas()
        .set_index("method")
    )
    splits = training.split_train_test(spark, sample_dir)
    train, validation = (
        split.where("is_fraud IN (0, 1)").toPandas() for split in splits
    )
    minority_count = train.is_fraud.sum()
    majority_count = (1 - train.is_fraud).sum()
    assert dict(zip(actual.index, zip(actual.fit_frauds, actual.fit_legitimate))) == {
        "none": (minority_count, majority_count),
        "smote": (majority_count, majority_count),
        "oversample": (majority_count, majority_count),
        "undersample": (minority_count, minority_count),
    }
    saved_scores = read_output(spark, tmp_path, "validation_scores").toPandas()
    for method, scores in saved_scores.groupby("method"):
        assert sorted(scores.row_id) == sorted(validation.row_id)
        expected = (len(scores), scores.score.mean(), pairwise_auc(scores))
        metrics = actual.loc[method]
        assert (
            metrics.validation_rows,
            metrics.mean_score,
            metrics.auc,
        ) == pytest.approx(expected)
        assert metrics.auc > 0.8

    *weights, intercept = fit_reference_logistic(
        standardize_features(train), train.is_fraud
    )
    margins = standardize_features(validation, fitted_on=train) @ weights + intercept
    assert actual.mean_score["none"] == pytest.approx(
        np.mean(1 / (1 + np.exp(-margins))), abs=1e-4
    )


def test_rejects_unknown_balancing_method(spark, odd_dir):
    with pytest.raises(ValueError, match="Unknown balancing method"):
        training.compare_balancing(spark, odd_dir, methods=["none", "magic"])
