"""An append-only table of history features, updated incrementally from transaction batches."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, min_by, struct, xxhash64

from txnrisk.columns import CARD_COUNT, DEFAULT_COLUMNS, TransactionColumns
from txnrisk.operators.card_history import CARD_KEYS, CardHistory, card_totals
from txnrisk.operators.features import history_features
from txnrisk.operators.skew import skew_safe_left_join
from txnrisk.operators.upsert import count_distinct_keys
from txnrisk.sources.batches import list_completed_batches, read_batches, write_batch
from txnrisk.sources.files import join
from txnrisk.sources.formats import require_columns
from txnrisk.sources.workspace import materialize, scratch_scope

# Batch ID for an empty first batch, which is written to establish the table schema.
MIN_KEY_SENTINEL = -(2**63)

# Batches up to this row count look up their cards with an IN filter, so the scan can skip pages.
MAX_NAMED_CARDS = 1_000


class _NewRows(NamedTuple):
    rows: DataFrame
    size: int
    highest_key: int


class FeatureTable:
    """Features for all ingested transactions, computed incrementally per batch.

    The folder holds three Parquet tables, and each batch appends one partition to each: feature
    ``rows``, ``summaries`` per card and merchant (the state for later batches), and updated
    ``card_totals``. Existing data is never rewritten, so write volume is proportional to batch
    size. The feature rows are written last, which commits the batch. A batch's ID is its maximum
    key, which serves as a high-water mark for detecting redelivery.

    With ``look_ahead``, each row is read with its card's latest total count. Otherwise it has the
    running count as of that row.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: TransactionColumns = DEFAULT_COLUMNS,
        look_ahead: bool = False,
    ):
        self.spark = spark
        self.columns = columns
        self._look_ahead = look_ahead
        self._rows, self._summaries, self._totals = (
            join(folder, name) for name in ("rows", "summaries", "card_totals")
        )

    @scratch_scope()
    def add(self, batch_df: DataFrame, keep: Sequence[str] = ()) -> None:
        """Append features for the batch's new rows, whose keys must exceed all stored keys.

        Feature rows include the key, the card and any additional columns in ``keep``.
        """
        stored = list_completed_batches(self.spark, self._rows)
        new_batch = self._new_rows(batch_df, stored)
        if stored and not new_batch.size:
            return
        batch_id = new_batch.highest_key if new_batch.size else MIN_KEY_SENTINEL

        history = CardHistory.of(new_batch.rows, self.columns, row_count=new_batch.size)
        sorted_df = history.summaries().sortWithinPartitions(*CARD_KEYS)
        summary_df = write_batch(sorted_df, self._summaries, batch_id)
        if stored:
            prior_df = materialize(self._earlier(summary_df, stored, new_batch.size))
            history = history.continuing(
                summary_df, at_merchants=prior_df, anywhere=prior_df
            )
            summary_df = summary_df.unionByName(prior_df)
        write_batch(
            card_totals(summary_df, self.columns.card, CARD_COUNT),
            self._totals,
            batch_id,
        )
        keep_cols = list(dict.fromkeys([self.columns.key, self.columns.card, *keep]))
        write_batch(
            history_features(history, keep=keep_cols, look_ahead=False),
            self._rows,
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row per transaction across all completed batches."""
        stored = list_completed_batches(self.spark, self._rows)
        df = read_batches(self.spark, self._rows, stored)
        if not self._look_ahead:
            return df
        card_col = self.columns.card
        updates_df = read_batches(self.spark, self._totals, stored)
        totals_df = updates_df.groupBy(card_col).agg(
            F.max(CARD_COUNT).alias(CARD_COUNT)
        )
        return skew_safe_left_join(df.drop(CARD_COUNT), totals_df, [card_col]).select(
            *df.columns
        )

    def _earlier(
        self, summary_df: DataFrame, stored: Sequence[int], batch_size: int
    ) -> DataFrame:
        """Read the stored summaries for the cards in the current batch's summaries."""
        prior_df = read_batches(self.spark, self._summaries, stored)
        cards_df = summary_df.select(*CARD_KEYS).distinct()
        if batch_size > MAX_NAMED_CARDS:
            return prior_df.join(cards_df, CARD_KEYS, "left_semi")
        return prior_df.filter(
            col(*CARD_KEYS).isin([card for (card,) in cards_df.collect()])
        )

    def _new_rows(self, batch_df: DataFrame, stored: Sequence[int]) -> _NewRows:
        """Return the rows that are not yet stored, deduplicated by key."""
        key = self.columns.key
        require_columns(batch_df, set(self.columns.required) - {self.columns.label})
        is_new = col(key) > stored[-1] if stored else lit(True)
        old_count, new_count, min_key, max_key = batch_df.agg(
            count_if(~is_new), count_if(is_new), F.min(key), F.max(key)
        ).first()
        if old_count:
            batch_ids = [batch_id for batch_id in stored if batch_id >= min_key]
            old_keys_df = batch_df.filter(~is_new).select(key).distinct()
            late_df = old_keys_df.join(
                read_batches(self.spark, self._rows, batch_ids), key, "left_anti"
            )
            if row := late_df.first():
                raise ValueError(
                    f"{key} {row[key]} arrived after higher ones were stored"
                )
        new_df = batch_df.filter(is_new)
        distinct_count = (
            count_distinct_keys(new_df, key) if new_count > 1 else new_count
        )
        if distinct_count < new_count:
            min_hash_row = min_by(struct("*"), xxhash64("*")).alias("_first")
            new_df = new_df.groupBy(key).agg(min_hash_row).select("_first.*")
        return _NewRows(new_df, distinct_count, max_key)
