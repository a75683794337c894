import json
import math
import shutil
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.support import assert_same_rows, run_sql
from txnrisk.cli import build_parser
from txnrisk.columns import HISTORY_FEATURES
from txnrisk.models.store import load_linear_model, save_model
from txnrisk.operators.woe import load_woe
from txnrisk.plans import streams, streams_sql
from txnrisk.plans.features import woe_fit
from txnrisk.sources.formats import create_small_table
from txnrisk.sources.tables import MODEL_SCORES, SCORE_REQUESTS, TRANSACTIONS
from txnrisk.streaming import card_features, card_state, monitors, scoring
from txnrisk.streaming.runner import STATE_STORE, read_stream

# Synthetic payloads mapped to their expected (a, b) values; None marks an invalid payload.
PAYLOADS = {
    '{"b": 2, "a": -1.5e2}': (-150, 2),
    " {} \n": (None, None),
    '{"a": null, "A": "x", "c": {"b": [true]}, "unparsed": "x"}': (None, None),
    '{"a": 1e999, "b": 100000000000000000000}': (math.inf, 1e20),
    None: None,
    "": None,
    "null": None,
    "7": None,
    '[{"a": 1}]': None,
    '{"a": "1"}': None,
    '{"a": ""}': None,
    '{"a": "NaN"}': None,
    '{"a": NaN}': None,
    '{"a": true}': None,
    '{"a": [1]}': None,
    '{"a": {}, "b": 1}': None,
    "{'a': 1}": None,
    '{"a": 1,}': None,
    '{"a": 1': None,
    '{"a": 1, "c": [1, }': None,
    '{"a": 1} and more': None,
    '{"a": 1}, {"a": 2}': None,
    '{"a": 1}, {"a": 2}]}': None,
}


def inject_failure_once(monkeypatch, target, name, after_call):
    """Patch a function so its second call raises, either before or after the original runs."""
    original = getattr(target, name)
    call_counter = count(1)

    def fail_on_second_call(*args):
        should_fail = next(call_counter) == 2
        if after_call or not should_fail:
            original(*args)
        if should_fail:
            raise InterruptedError

    monkeypatch.setattr(target, name, fail_on_second_call)


def stream_in_three_batches(spark, table, data_dir, input_dir):
    rows = pq.read_table(table.path(data_dir))
    input_dir.mkdir()
    for part in range(3):
        pq.write_table(
            rows.take(list(range(part, len(rows), 3))), input_dir / f"{part}.parquet"
        )
    return read_stream(spark, input_dir, table.schema, maxFilesPerTrigger=1)


def run_with_restart(start_query):
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        start_query().awaitTermination()
    start_query().awaitTermination()


def roll_back_log_entries(*log_entries):
    """Delete the given Spark log entries to simulate a crash before they were written."""
    for entry in log_entries:
        for file in entry.parent.glob(f"*{entry.name}*"):
            file.unlink()


def ingest_batch(spark, rows, stream_dir):
    """Add a file to the feature stream's inbox, process it and return the last query progress."""
    inbox = stream_dir / card_features.INBOX
    inbox.mkdir(exist_ok=True)
    pq.write_table(rows, inbox / f"{len(list(inbox.iterdir()))}.parquet")
    stream_df = card_features.read_inbox(spark, stream_dir, TRANSACTIONS.schema)
    query = card_features.start_card_features(stream_df, stream_dir)
    query.awaitTermination()
    return query.lastProgress


def test_parse_payload_requires_single_json_object_with_numeric_fields(spark):
    payloads_df = create_small_table(
        spark, [(text,) for text in PAYLOADS], "payload string"
    )
    parsed_df = payloads_df.select(
        "payload", scoring.parse_payload(col("payload"), ["a", "b"])
    )
    assert dict(parsed_df.collect()) == PAYLOADS


@pytest.mark.parametrize("after_saving", [False, True])
def test_scoring_writes_each_response_exactly_once(
    spark, odd_dir, tmp_path, after_saving
):
    requests_df = stream_in_three_batches(
        spark, SCORE_REQUESTS, odd_dir, tmp_path / "in"
    )
    model = load_linear_model(spark, odd_dir)
    output_dir = tmp_path / "out"
    expected = run_sql(streams_sql.SCORING_RESPONSES, odd_dir)
    scoring.start_scoring(requests_df, output_dir, model).awaitTermination()
    roll_back_log_entries(output_dir / "_checkpoint/commits/2")
    if not after_saving:
        roll_back_log_entries(output_dir / "answers/_spark_metadata/2")
        assert scoring.read_responses(spark, output_dir).count() < len(expected)

    shutil.copy(tmp_path / "in/0.parquet", tmp_path / "in/redelivered.parquet")
    resumed_query = scoring.start_scoring(requests_df, output_dir, model)
    resumed_query.awaitTermination()
    assert [progress.batchId for progress in resumed_query.recentProgress] == [2, 3]
    assert resumed_query.lastProgress.sink.description.startswith("FileSink")
    assert_same_rows(scoring.read_responses(spark, output_dir), expected)


def test_redelivered_requests_are_deduplicated_before_shuffle():
    batch = pa.record_batch(
        {"request_id": [7] * 5_000 + [8], "score": [None] * 5_000 + [0.5]}
    )
    (deduplicated,) = scoring._deduplicate_before_shuffle(iter([batch]))
    assert deduplicated.to_pydict() == {"request_id": [7, 8], "score": [None, 0.5]}


def test_daily_totals_are_idempotent_and_rewrite_only_affected_days(
    spark, odd_dir, tmp_path
):
    scores_df = stream_in_three_batches(spark, MODEL_SCORES, odd_dir, tmp_path / "in")
    output_dir = tmp_path / "out"
    monitors.start_daily_decisions(scores_df, output_dir).awaitTermination()
    roll_back_log_entries(output_dir / "_checkpoint/commits/2")
    monitors.start_daily_decisions(scores_df, output_dir).awaitTermination()
    expected = run_sql(streams_sql.DAILY_DECISIONS, odd_dir)
    assert_same_rows(monitors.read_daily_decisions(spark, output_dir), expected)

    files_before = set(output_dir.rglob("*.parquet"))
    pq.write_table(
        pq.read_table(tmp_path / "in/0.parquet")[:1], tmp_path / "in/late.parquet"
    )
    monitors.start_daily_decisions(scores_df, output_dir).awaitTermination()
    assert len(files_before ^ set(output_dir.rglob("*.parquet"))) == 2


def test_woe_stream_counts_each_batch_exactly_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    stream_df = stream_in_three_batches(spark, TRANSACTIONS, odd_dir, tmp_path / "in")
    output_dir = tmp_path / "out"
    inject_failure_once(monkeypatch, monitors, "save_woe", after_call=True)
    run_with_restart(lambda: monitors.start_woe(stream_df, output_dir))
    assert_same_rows(
        monitors.read_woe(spark, output_dir), run_sql(streams_sql.CURRENT_WOE, odd_dir)
    )


@pytest.mark.parametrize("after_saving", [False, True])
def test_decision_stream_recovers_card_state_after_restart(
    spark, odd_dir, tmp_path, monkeypatch, after_saving
):
    write_batch = card_features.write_batch

    def fail_on_second_batch(df, table_path, batch_id):
        should_fail = table_path.endswith(card_features.RESULTS) and batch_id == 1
        if after_saving or not should_fail:
            write_batch(df, table_path, batch_id)
        if should_fail:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Interrupt"
    ):
        patch.setattr(card_features, "write_batch", fail_on_second_batch)
        streams.stream_raw_decisions(spark, odd_dir, tmp_path)
    decisions_df = streams.stream_raw_decisions(spark, odd_dir, tmp_path)
    assert_same_rows(decisions_df, run_sql(streams_sql.DECISIONS_ON_ARRIVAL, odd_dir))


def test_batch_updates_only_affected_state_and_splits_hot_card(
    spark, odd_dir, as_if_huge, tmp_path
):
    rows = pq.read_table(TRANSACTIONS.path(odd_dir)).sort_by("txn_id")
    ingest_batch(spark, rows[:150], tmp_path)
    ingest_batch(spark, rows[150:-3][::-1], tmp_path)
    (state_metrics,) = ingest_batch(spark, rows[-3:], tmp_path).stateOperators
    assert state_metrics.numRowsUpdated <= 2 * 3 < state_metrics.numRowsTotal
    assert len(pq.read_table(tmp_path / "results/batch_no=2")) == 3

    ingest_batch(spark, rows[:20], tmp_path)
    assert card_features.read_quarantine(spark, tmp_path).isEmpty()
    features_df = card_features.read_results(spark, tmp_path).select(
        "txn_id", *HISTORY_FEATURES
    )
    assert_same_rows(features_df, run_sql(streams_sql.FEATURES_ON_ARRIVAL, odd_dir))


def test_redelivered_rows_are_ignored_and_late_rows_are_quarantined(
    spark, odd_dir, tmp_path
):
    rows = pq.read_table(TRANSACTIONS.path(odd_dir)).sort_by("txn_id")
    valid_rows = rows.drop_null()[:2]
    invalid_rows = valid_rows.set_column(0, "txn_id", pa.array([-5, None], pa.int64()))
    num_state_keys = card_features.get_or_init_state_key_count(
        spark, tmp_path, expected_rows=len(rows)
    )

    ingest_batch(spark, pa.concat_tables([rows[:150], rows[100:150]]), tmp_path)
    (state_metrics,) = ingest_batch(spark, rows[:150], tmp_path).stateOperators
    assert (state_metrics.numRowsUpdated, state_metrics.numRowsTotal) == (
        0,
        num_state_keys,
    )
    ingest_batch(
        spark, pa.concat_tables([rows[120:300], invalid_rows, rows[250:300]]), tmp_path
    )
    roll_back_log_entries(tmp_path / "_checkpoint/commits/2")
    assert (
        card_features.get_or_init_state_key_count(spark, tmp_path, expected_rows=10**9)
        == num_state_keys
    )
    ingest_batch(spark, rows[299:], tmp_path)

    features_df = card_features.read_results(spark, tmp_path).select(
        "txn_id", *HISTORY_FEATURES
    )
    assert_same_rows(features_df, run_sql(streams_sql.FEATURES_ON_ARRIVAL, odd_dir))
    expected = invalid_rows.append_column("set_aside_as", pa.array(["late", "no_key"]))
    assert_same_rows(card_features.read_quarantine(spark, tmp_path), expected)


@pytest.mark.parametrize("spread", [0, 50])
def test_hot_card_is_preaggregated_regardless_of_row_order(spread):
    rng = np.random.default_rng(4)
    keys = rng.permutation(30_000)
    amounts = 0.1 + spread * rng.random(30_000)
    null_mask = np.arange(30_000) < 10_500
    payments = {
        "key": keys,
        "payment": keys.astype(str),
        "group": ["fleet"] * len(keys),
    }
    table = pa.table(payments | {"amount": pa.array(amounts, mask=null_mask)})
    summaries = pa.Table.from_batches(
        card_state._summarise(iter(table.to_batches(10_000)))
    )
    assert len(summaries) == 3

    partials = [
        card_state.Summary(*json.loads(text))
        for text in summaries["summary"].to_pylist()
    ]
    total = reduce(card_state.Summary.merged, partials)
    non_null = amounts[~null_mask]
    assert total[:5] == (30_000, 0, 29_999, "29999", len(non_null))
    moments = (
        pytest.approx((non_null.mean(), len(non_null) * non_null.var()))
        if spread
        else (0.1, 0.0)
    )
    assert (total.mean, total.squares) == moments


def test_resumed_stream_reuses_encoding_after_input_grows(spark, odd_dir, tmp_path):
    data_dir = shutil.copytree(odd_dir, tmp_path / "data")
    output_dir = tmp_path / "out"
    rows = pq.read_table(TRANSACTIONS.path(data_dir)).sort_by("txn_id")
    encodings = []
    for num_rows in (len(rows) // 2, len(rows)):
        pq.write_table(rows[:num_rows], TRANSACTIONS.path(data_dir))
        assert (
            streams.stream_raw_decisions(spark, data_dir, output_dir).count()
            == num_rows
        )
        encoding = load_woe(
            spark, output_dir / "encoding/merchant_woe.json", "merchant"
        )
        encodings.append(encoding.toArrow())
    assert_same_rows(*encodings, tolerance=0)


def test_live_command_gives_same_decisions_with_too_few_state_keys(
    spark, odd_dir, tmp_path
):
    save_model(spark, load_linear_model(spark, odd_dir), tmp_path / "model")
    woe_fit(spark, odd_dir, tmp_path / "encoding")
    argv = ["live", TRANSACTIONS.path(odd_dir), tmp_path / "out", "--expected-rows", 1]
    argv += [
        "--model",
        tmp_path / "model",
        "--encoding",
        tmp_path / "encoding/merchant_woe.json",
    ]
    args = build_parser().parse_args(list(map(str, argv)))
    assert_same_rows(
        args.command(spark, args), run_sql(streams_sql.DECISIONS_ON_ARRIVAL, odd_dir)
    )
    assert card_features.get_or_init_state_key_count(spark, tmp_path / "out") == 1


def test_stream_uses_rocksdb_without_changing_session_config(spark, odd_dir, tmp_path):
    streams.stream_score(spark, odd_dir, tmp_path)
    assert "RocksDB" in (tmp_path / "_checkpoint/offsets/0").read_text()
    assert spark.conf.get(STATE_STORE, None) is None


def test_state_key_count_stays_small_for_large_stream(spark, tmp_path):
    assert (
        4_000
        < card_features.get_or_init_state_key_count(
            spark, tmp_path, expected_rows=20_000_000
        )
        < 5_000
    )


def test_partition_emits_one_summary_per_group_across_arrow_batches(monkeypatch):
    monkeypatch.setattr(card_state, "first_deliveries", iter)
    keys = np.arange(300)
    payment = '{"_time":"a\\\\b"}'
    constants = {"payment": payment, "amount": 2.5, "card": "card", "visit": "visit"}
    table = pa.table(
        {"key": keys} | {name: [value] * len(keys) for name, value in constants.items()}
    )
    summaries = pa.Table.from_batches(
        card_state._summarise_partition(table.to_batches(10))
    )
    assert summaries["group"].to_pylist() == ["card", "visit"]
    assert json.loads(summaries["summary"][0].as_py()) == [
        300,
        0,
        299,
        payment,
        300,
        2.5,
        0,
    ]


def test_deserializes_legacy_checkpoint_state():
    summary = [2, 1, 7, '{"_key":7}', 0, None, 0.0]
    ((group, summary_json),) = card_state._deserialize_state(
        json.dumps({'{"_card":1}': summary})
    ).items()
    assert (group, json.loads(summary_json)) == ('{"_card":1}', summary)


def test_state_handles_sum_of_squares_overflow(spark, odd_dir, tmp_path):
    rows = pq.read_table(TRANSACTIONS.path(odd_dir)).drop_null().take([0, 0, 0])
    rows = rows.set_column(0, "txn_id", pa.array([1, 2, 3]))
    rows = rows.set_column(
        rows.column_names.index("amount"), "amount", [[1e200, -1e200, 5.0]]
    )
    ingest_batch(spark, rows[:2], tmp_path)
    ingest_batch(spark, rows[2:], tmp_path)
    last_row = card_features.read_results(spark, tmp_path).filter("txn_id = 3").first()
    assert last_row.times_using_same_merchant == 3
    assert last_row.running_mean_amount_by_merchant == pytest.approx(5 / 3)
