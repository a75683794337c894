import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from tests.support import (
    assert_same_rows,
    fit_reference_logistic,
    run_sql,
    standardize_features,
)
from txnrisk.columns import MODEL_FEATURES
from txnrisk.jobs.feed_scoring import fit_raw_model
from txnrisk.models.pipeline import TrainingPipeline, fraud_pipeline
from txnrisk.models.training import Recipe
from txnrisk.operators.card_history import CardHistory
from txnrisk.operators.features import history_features
from txnrisk.plans import features_sql, storage, storage_sql
from txnrisk.sources.outputs import read_output
from txnrisk.sources.tables import TRANSACTIONS
from txnrisk.streaming.card_features import backfill, start_decisions


def test_balancing_applies_during_fit_but_not_transform(spark, tmp_path):
    label = "if(id < 100, int(id < 10), NULL) AS is_fraud"
    df = spark.range(110).selectExpr(
        "id", "'m' AS merchant", "double(id < 10) AS x", label
    )
    pipeline = fraud_pipeline(
        DecisionTreeClassifier(), Recipe("id", ("x", "transformed_merchant"))
    )
    pipeline.save(str(tmp_path / "unfitted"))
    scored_df = TrainingPipeline.load(str(tmp_path / "unfitted")).fit(df).transform(df)
    expected = [(n, 1 if n < 10 else -1, n < 10) for n in range(110)]
    actual = sorted(scored_df.select("id", "z_x", "prediction").collect())
    assert np.array(actual) == pytest.approx(np.array(expected))


def test_csv_feed_is_scored_by_saved_model_using_merged_history(
    spark, sample_dir, tmp_path
):
    output_dir = tmp_path / "out"
    first_run = storage.score_csv_feed(spark, sample_dir, output_dir).toArrow()
    actual = first_run.sort_by("txn_id").to_pandas()

    merged = run_sql(storage_sql.MERGED_TRANSACTIONS, sample_dir)
    pq.write_table(merged.drop_columns("merge_action"), TRANSACTIONS.path(tmp_path))
    histories = run_sql(features_sql.HISTORY_FEATURE_TABLE, tmp_path).to_pandas()
    inserted = merged.to_pandas().query("merge_action == 'inserted'").merge(histories)
    woe = (
        run_sql(features_sql.WOE_FIT, sample_dir).to_pandas().set_index("merchant").woe
    )
    inserted = inserted.assign(
        transformed_merchant=inserted.merchant.map(woe)
    ).sort_values("txn_id")
    train = (
        run_sql(features_sql.TRAINING_SET, sample_dir)
        .to_pandas()
        .query("is_fraud in (0, 1)")
    )
    z = standardize_features(inserted, fitted_on=train)
    *weights, intercept = fit_reference_logistic(
        standardize_features(train), train.is_fraud
    )

    assert list(actual.txn_id) == list(inserted.txn_id) and list(
        actual.merchant
    ) == list(inserted.merchant)
    assert np.allclose(
        actual.transformed_merchant, inserted.transformed_merchant, equal_nan=True
    )
    assert np.allclose(actual[[f"z_{name}" for name in MODEL_FEATURES]], z, atol=1e-6)
    assert (
        actual.z_transformed_merchant[actual.transformed_merchant.isna()] == 0
    ).all()
    assert np.allclose(
        actual.score, 1 / (1 + np.exp(-z @ weights - intercept)), atol=1e-3
    )
    assert ((actual.decision == "reject") == (actual.score > 0.5)).all()

    storage.score_csv_feed(
        spark, sample_dir, output_dir, model_dir=output_dir / "model"
    )
    assert_same_rows(read_output(spark, output_dir, "scored_transactions"), first_run)


def test_model_with_built_in_encoding_scores_stream_like_batch(
    spark, odd_transactions, tmp_path
):
    model = fit_raw_model(odd_transactions)
    decisions_df = backfill(
        odd_transactions,
        tmp_path,
        lambda *args: start_decisions(*args, None, model),
        batches=1,
    )
    features_df = history_features(CardHistory.of(odd_transactions), look_ahead=False)
    assert_same_rows(
        decisions_df.drop("decision"),
        model.score(features_df).select("txn_id", "score"),
    )
