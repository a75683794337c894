"""Separate new transactions from redelivered, late and null-key rows.

A stream retries a failed batch on every restart, so raising on a bad row would block it forever.
Instead, a row is *new* if its key exceeds all keys in earlier batches, and duplicates within a
batch count once. Any other row is skipped if its key already has a result, or quarantined if not.

Keys increase monotonically, so the highest stored key acts as a high-water mark and no
per-transaction state is needed. The same rule must apply to a batch's rows and to its card state
updates, so it is implemented in both ``sort_out`` and ``first_deliveries``.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when, xxhash64

from txnrisk.operators.upsert import count_distinct_keys
from txnrisk.sources.batches import read_batches

QUARANTINE_REASON = "set_aside_as"

# A stream's plan is fixed at startup, so tasks get each batch's high-water mark from this property.
HIGHEST_KEY = "txnrisk.highestStoredKey"


class ClassifiedBatch(NamedTuple):
    """A batch's new rows, an upper bound on their count, and any rows to quarantine."""

    new: DataFrame
    most_new_rows: int
    set_aside: DataFrame | None


class PriorResults:
    """The results written to ``table`` before batch ``number``.

    These batches are immutable, so a batch replayed after a restart is classified the same way.
    """

    def __init__(self, spark: SparkSession, table: str, number: int, key: str):
        self._spark = spark
        self._table = table
        self._numbers = range(number)
        self._key = key
        latest_first = (
            read_batches(spark, table, [batch_id]) for batch_id in self._numbers[::-1]
        )
        max_keys = (df.agg(F.max(key)).first()[0] for df in latest_first)
        self.highest_key = next(
            (max_key for max_key in max_keys if max_key is not None), None
        )

    @contextmanager
    def known_to_tasks(self) -> Iterator[None]:
        """Pass the high-water mark to this block's jobs so ``first_deliveries`` drops old rows."""
        sc = self._spark.sparkContext
        if self.highest_key is not None:
            sc.setLocalProperty(HIGHEST_KEY, str(self.highest_key))
        try:
            yield
        finally:
            sc.setLocalProperty(HIGHEST_KEY, None)

    def sort_out(self, batch: DataFrame) -> ClassifiedBatch:
        """Split a batch into deduplicated new rows and rows to quarantine.

        Prior results are scanned only if the batch has old keys, and only within that key range.
        """
        key = col(self._key)
        is_old = lit(False) if self.highest_key is None else key <= self.highest_key
        is_new = key.isNotNull() & ~is_old
        old_key = when(is_old, key)
        new_count, rejected_count, min_old_key, max_old_key = batch.agg(
            count_if(is_new), count_if(~is_new), F.min(old_key), F.max(old_key)
        ).first()

        new_df = batch.filter(is_new)
        rejected_df = batch.filter(~is_new)
        if new_count > 1 and count_distinct_keys(new_df, self._key) < new_count:
            new_df = new_df.distinct()
        if min_old_key is not None:
            stored_keys = read_batches(self._spark, self._table, self._numbers).select(
                key
            )
            seen_keys = stored_keys.filter(key.between(min_old_key, max_old_key))
            rejected_df = rejected_df.join(seen_keys, self._key, "left_anti").select(
                *batch.columns
            )
        return ClassifiedBatch(
            new_df, new_count, rejected_df if rejected_count else None
        )


def with_quarantine_reason(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn(
        QUARANTINE_REASON, when(col(key).isNull(), "no_key").otherwise("late")
    )


def row_hash(df: DataFrame) -> Column:
    """Hash all columns along with their null indicators, because Spark's hash skips nulls."""
    return xxhash64("*", *[isnull(f"`{name}`") for name in df.columns])


def first_deliveries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's new rows, deduplicated on ``key`` and ``row_hash``.

    Duplicates must already be in the same partition.
    """
    highest_key = TaskContext.get().getLocalProperty(HIGHEST_KEY)
    seen = set()
    for batch in batches:
        if highest_key is not None:
            batch = batch.filter(pc.greater(batch["key"], int(highest_key)))
        is_first = []
        for key, digest in zip(
            *(batch[name].to_numpy().tolist() for name in ("key", "row_hash"))
        ):
            dedup_key = (key << 64) + digest
            is_first.append(dedup_key not in seen)
            seen.add(dedup_key)
        yield batch.filter(pa.array(is_first, pa.bool_()))
