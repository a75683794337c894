"""Streaming jobs that process all available input in a data directory and then stop.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnrisk.columns import DEFAULT_COLUMNS, HISTORY_FEATURES
from txnrisk.jobs.feature_sets import ENCODING
from txnrisk.models.store import load_linear_model
from txnrisk.operators.woe import load_woe
from txnrisk.plans.features import woe_fit
from txnrisk.sources.files import join
from txnrisk.sources.outputs import is_run_complete
from txnrisk.sources.tables import MODEL_SCORES, SCORE_REQUESTS, TRANSACTIONS, Table
from txnrisk.sources.workspace import new_scratch_path
from txnrisk.streaming import card_features, monitors, scoring
from txnrisk.streaming.runner import read_stream

MAX_FILES_PER_TRIGGER = 1_000


def stream_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score requests with the saved linear model and return one response per request."""
    stream_dir = output_dir or new_scratch_path(spark, "answers")
    requests = read_table_stream(spark, data_dir, SCORE_REQUESTS)
    scoring.start_scoring(
        requests, stream_dir, load_linear_model(spark, data_dir)
    ).awaitTermination()
    return scoring.read_responses(spark, stream_dir)


def stream_card_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each transaction's history features as of its arrival."""
    stream_dir = output_dir or new_scratch_path(spark, "live_features")
    features_df = _replay_transactions(
        spark, data_dir, stream_dir, card_features.start_card_features
    )
    return features_df.select("txn_id", *HISTORY_FEATURES)


def stream_raw_decisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a score and decision per raw transaction, using the data available on arrival."""
    stream_dir = output_dir or new_scratch_path(spark, "live_decisions")
    start_query = partial(
        card_features.start_decisions,
        encoding=_load_or_fit_encoding(spark, data_dir, join(stream_dir, "encoding")),
        model=load_linear_model(spark, data_dir),
    )
    return _replay_transactions(spark, data_dir, stream_dir, start_query)


def stream_woe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute cumulative class counts and weight of evidence per merchant."""
    stream_dir = output_dir or new_scratch_path(spark, "live_encoding")
    monitors.start_woe(
        read_table_stream(spark, data_dir, TRANSACTIONS), stream_dir
    ).awaitTermination()
    return monitors.read_woe(spark, stream_dir)


def stream_daily_decisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate decision counts, chargeback rates and fraud amounts per model and UTC day."""
    stream_dir = output_dir or new_scratch_path(spark, "daily_decisions")
    scores = read_table_stream(spark, data_dir, MODEL_SCORES)
    monitors.start_daily_decisions(scores, stream_dir).awaitTermination()
    return monitors.read_daily_decisions(spark, stream_dir)


def _replay_transactions(
    spark: SparkSession,
    data_dir: str,
    stream_dir: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
) -> DataFrame:
    """Backfill a card stream with all stored transactions, sizing its state by the row count."""
    transactions = TRANSACTIONS.read(spark, data_dir)
    card_features.get_or_init_state_key_count(spark, stream_dir, transactions.count())
    return card_features.backfill(transactions, stream_dir, start_query)


def _load_or_fit_encoding(
    spark: SparkSession, data_dir: str, encoding_dir: str
) -> DataFrame:
    """Fit the encoding on the first run and reload it on restart to keep decisions consistent."""
    if not is_run_complete(spark, encoding_dir):
        return woe_fit(spark, data_dir, encoding_dir)
    return load_woe(spark, join(encoding_dir, ENCODING), DEFAULT_COLUMNS.merchant)


def read_table_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_stream(
        spark,
        table.path(data_dir),
        table.schema,
        maxFilesPerTrigger=MAX_FILES_PER_TRIGGER,
    )
