"""Compute card history features and decisions on a stream of raw transactions.

Keys must increase across micro-batches; see ``deliveries`` for how other rows are handled. Keyed
state provides the prior history of each card in a batch, which then runs through the same
operators as a static table. This distributes high-volume cards across many tasks and keeps a
single feature definition for training and serving.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from txnrisk.columns import DEFAULT_COLUMNS, SCORE, TransactionColumns
from txnrisk.functions.labels import DEFAULT_THRESHOLD, decision
from txnrisk.models.fitted import Scorer
from txnrisk.operators.card_history import CardHistory
from txnrisk.operators.features import history_features
from txnrisk.operators.splits import ordered_batches
from txnrisk.operators.woe import woe_encoder
from txnrisk.sources.batches import (
    list_completed_batches,
    has_batch,
    read_batches,
    write_batch,
)
from txnrisk.sources.files import Location, join
from txnrisk.sources.formats import require_columns
from txnrisk.sources.workspace import materialize, scratch_scope
from txnrisk.streaming.card_state import stream_prior_summaries
from txnrisk.streaming.deliveries import PriorResults, with_quarantine_reason
from txnrisk.streaming.runner import read_stream, start

INBOX = "inbox"
RESULTS = "results"
QUARANTINE = "set_aside"
STATE_KEY_COUNT_FILE = "_state_keys.txt"
BACKFILL_BATCHES = 3

# A state key holds at most twice this many summaries, at about 200 bytes each.
PAYMENTS_PER_STATE_KEY = 256
# Each key adds milliseconds to a large batch. Past this limit, fill keys before adding more.
STATE_KEYS_SOFT_LIMIT = 512
MAX_PAYMENTS_PER_STATE_KEY = 4_096


def start_card_features(
    transactions: DataFrame,
    folder: str,
    columns: TransactionColumns = DEFAULT_COLUMNS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each incoming transaction's key, card and features to the table in ``folder``."""

    def compute_features(history: CardHistory, _: DataFrame) -> DataFrame:
        return history_features(
            history, keep=[columns.key, columns.card], look_ahead=False
        )

    return _start_history_query(
        transactions, compute_features, folder, columns, interval
    )


def start_decisions(
    transactions: DataFrame,
    folder: str,
    encoding: DataFrame | None,
    model: Scorer,
    cut: float = DEFAULT_THRESHOLD,
    columns: TransactionColumns = DEFAULT_COLUMNS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each incoming transaction's key, score and decision to the table in ``folder``.

    ``encoding`` can be ``None`` if the model encodes merchants itself.
    """
    encoder = None if encoding is None else woe_encoder(encoding, columns.merchant)
    raw_features = [name for name in model.features if name in transactions.columns]
    passthrough_cols = list(
        dict.fromkeys([columns.key, columns.merchant, *raw_features])
    )

    def compute_decisions(history: CardHistory, batch_df: DataFrame) -> DataFrame:
        df = history_features(history, keep=passthrough_cols, look_ahead=False)
        scored_df = model.score(
            encoder.attach_to(df, source=batch_df) if encoder else df
        )
        return scored_df.select(
            columns.key, SCORE, decision(SCORE, cut).alias("decision")
        )

    return _start_history_query(
        transactions, compute_decisions, folder, columns, interval
    )


def read_inbox(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream Parquet files recursively from the ``inbox`` directory in ``folder``."""
    return read_stream(spark, join(folder, INBOX), schema, recursiveFileLookup=True)


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read all results written to ``folder`` so far by the feature or decision stream."""
    return read_batches(spark, join(folder, RESULTS))


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quarantined rows, which are excluded from results and card history.

    The ``set_aside_as`` column gives the reason: 'late' or 'no_key'.
    """
    return read_batches(spark, join(folder, QUARANTINE))


def get_or_init_state_key_count(
    spark: SparkSession, folder: str, expected_rows: int | None = None
) -> int:
    """Return the state key count for the stream in ``folder``, set permanently by the first call.

    Call this before the stream first starts, with its expected lifetime transaction count.
    Summaries then share state keys, which speeds up large batches. Underestimating increases time
    and memory use proportionally but does not affect results. Without an estimate, each summary
    gets its own key, so the stream can grow without limit.
    """
    count_file = Location(spark, join(folder, STATE_KEY_COUNT_FILE))
    if not (count_file.exists() and count_file.read_text()):
        key_count = (
            2**62 if expected_rows is None else _estimate_state_key_count(expected_rows)
        )
        count_file.write_text(str(key_count))
    return int(count_file.read_text())


def backfill(
    transactions: DataFrame,
    folder: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    key: str = DEFAULT_COLUMNS.key,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Replay a static table through a streaming query in key order and return the results.

    This populates card history before the stream goes live on the same ``inbox`` directory.
    Streams consume whole files and a table's files may not be in key order, so each key range is
    written to separate files. Later calls write only rows above the highest key in the inbox.
    """
    spark = transactions.sparkSession
    schema = transactions.schema
    inbox = join(folder, INBOX)
    completed = list_completed_batches(spark, inbox)
    max_key = (
        read_batches(spark, inbox).agg(F.max(key)).first()[0] if completed else None
    )
    if max_key is not None:
        transactions = transactions.filter(col(key) > max_key)
    for batch_id, df in enumerate(
        ordered_batches(transactions, key, batches), len(completed)
    ):
        write_batch(df, inbox, batch_id)
        start_query(read_inbox(spark, folder, schema), folder).awaitTermination()
    return read_results(spark, folder)


def _estimate_state_key_count(payment_count: int) -> int:
    capped_key_count = min(
        payment_count // PAYMENTS_PER_STATE_KEY, STATE_KEYS_SOFT_LIMIT
    )
    return 1 + max(capped_key_count, payment_count // MAX_PAYMENTS_PER_STATE_KEY)


def _start_history_query(
    transactions: DataFrame,
    transform_batch: Callable[[CardHistory, DataFrame], DataFrame],
    folder: str,
    columns: TransactionColumns,
    interval: str | None,
) -> StreamingQuery:
    """Apply ``transform_batch`` to each micro-batch's card history and rows, and write the output.

    On restart, Spark replays an interrupted batch from the prior state and overwrites its results.
    """
    spark = transactions.sparkSession
    results_path = join(folder, RESULTS)
    require_columns(transactions, set(columns.required) - {columns.label})

    def process_batch(rows_and_summaries_df: DataFrame, batch_id: int) -> None:
        if has_batch(spark, results_path, batch_id + 1):
            raise RuntimeError(
                f"The checkpoint in {str(folder)!r} is older than the results"
            )
        prior_results = PriorResults(spark, results_path, batch_id, columns.key)
        with scratch_scope():
            # Materialize the batch so that later reads do not rerun the stateful operator.
            with prior_results.known_to_tasks():
                df = materialize(rows_and_summaries_df)
            valid_df, row_count, invalid_df = prior_results.sort_out(
                df.filter("_earlier IS NULL").drop("_earlier")
            )
            # Always write the first batch to establish the quarantine table's schema.
            if invalid_df is not None or batch_id == 0:
                invalid_df = valid_df.limit(0) if invalid_df is None else invalid_df
                write_batch(
                    with_quarantine_reason(invalid_df, columns.key),
                    join(folder, QUARANTINE),
                    batch_id,
                )

            summaries_df = df.filter("_earlier IS NOT NULL").select("_earlier.*")
            history = CardHistory.of(valid_df, columns, row_count=row_count).following(
                summaries_df
            )
            write_batch(transform_batch(history, valid_df), results_path, batch_id)

    summary_stream = stream_prior_summaries(
        transactions, columns, get_or_init_state_key_count(spark, folder)
    )
    summary_stream = summary_stream.select(struct("*").alias("_earlier"))
    combined_stream = transactions.unionByName(summary_stream, allowMissingColumns=True)
    return start(
        spark, combined_stream.writeStream.foreachBatch(process_batch), folder, interval
    )
