"""Tests for pipeline serving and long-running scoring. All payloads are synthetic test data."""

import json
import shutil
import time
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import assert_same_rows, run_sql
from tests.test_cli import run
from txnrisk.models.pipeline import fit_fraud_pipeline
from txnrisk.models.store import load_linear_model, save_model
from txnrisk.models.training import Recipe
from txnrisk.plans import streams_sql
from txnrisk.sources.formats import create_small_table
from txnrisk.sources.tables import SCORE_REQUESTS
from txnrisk.streaming import scoring
from txnrisk.streaming.runner import read_stream


@pytest.fixture(scope="module")
def payments(spark):
    merchant = "if(id < 30, 'risky', 'safe') AS merchant"
    label = "int(id < 20) AS is_fraud"
    return spark.range(100, numPartitions=1).selectExpr(
        "id", merchant, "id % 7 AS x", label
    )


@pytest.fixture(scope="module")
def pipeline(payments):
    recipe = Recipe("id", ("transformed_merchant", "x"), balancing="none")
    return fit_fraud_pipeline(LogisticRegression(maxIter=5), payments, recipe)


def send(input_dir, payloads, sent_at=datetime(2025, 7, 1)):
    input_dir.mkdir(exist_ok=True)
    rows = [
        {"request_id": n, "sent_at": sent_at, "payload": text}
        for n, text in payloads.items()
    ]
    table = pa.Table.from_pylist(rows, to_arrow_schema(SCORE_REQUESTS.schema))
    pq.write_table(table, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")


def test_text_feature_accepts_any_value_without_relaxing_other_validation(spark):
    expected = {
        '{"shop": "Caf\\u00e9 ", "x": 1}': ("Café ", 1),
        '{"shop": 12}': ("12", None),
        '{"shop": null, "x": 2}': (None, 2),
        '{"shop": "a", "x": "1"}': None,
        '{"shop": "a"} and more': None,
        '{"shop": "a"}, {"shop": "b"}]}': None,
    }
    payloads_df = create_small_table(
        spark, [(text,) for text in expected], "payload string"
    )
    parsed_col = scoring.parse_payload(col("payload"), ["shop", "x"], ["shop"])
    assert dict(payloads_df.select("payload", parsed_col).collect()) == expected


def test_pipeline_without_encoding_does_not_require_merchant_column(payments):
    recipe = Recipe("id", ("x",), balancing="none")
    model = fit_fraud_pipeline(LogisticRegression(maxIter=1), payments, recipe)
    assert (
        model.text_features == () and model.score(payments.select("x")).count() == 100
    )


def test_state_with_ttl_deduplicates_requests_across_restarts(spark, odd_dir, tmp_path):
    input_dir = tmp_path / "in"
    options = ["--model", tmp_path / "model", "--remember", "1 hour"]
    save_model(spark, load_linear_model(spark, odd_dir), tmp_path / "model")
    input_dir.mkdir()
    for name in ("first.parquet", "again.parquet"):
        shutil.copy(SCORE_REQUESTS.path(odd_dir), input_dir / name)
        responses = run(spark, "serve", input_dir, tmp_path / "out", *options)
    assert_same_rows(responses, run_sql(streams_sql.SCORING_RESPONSES, odd_dir))


def test_expired_ids_are_evicted_and_late_requests_still_get_responses(
    spark, odd_dir, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    model = load_linear_model(spark, odd_dir)

    def score_and_count_state_rows(ids, sent_at):
        send(input_dir, dict.fromkeys(ids, "{}"), sent_at)
        requests_df = read_stream(spark, input_dir, SCORE_REQUESTS.schema)
        query = scoring.start_scoring(
            requests_df, output_dir, model, remember="200 milliseconds"
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    assert score_and_count_state_rows(range(50), datetime(2025, 7, 1)) == 50
    time.sleep(0.5)
    assert score_and_count_state_rows(range(50, 53), datetime(2020, 1, 1)) == 3
    responses = scoring.read_responses(spark, output_dir).select("request_id").collect()
    assert sorted(responses) == [(request_id,) for request_id in range(53)]
