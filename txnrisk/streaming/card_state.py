"""Maintain card histories in Spark's keyed streaming state.

The state stores one small summary per card and one per card-merchant pair. Raw payment rows never
reach it, because each task pre-aggregates its rows into summaries. This limits skew: even a card
with a third of all payments sends its stateful task only a few rows per input task.

Passing a state key to Python takes milliseconds, while merging a summary takes microseconds, so
summaries are hash-bucketed into shared state keys. A hot card's merchants spread across buckets.
"""

import json
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    from_json,
    lit,
    pmod,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from txnrisk.columns import TransactionColumns
from txnrisk.operators.card_history import (
    AMOUNT_MOMENT_COLUMNS,
    CARD_KEYS,
    CARD_MERCHANT_KEYS,
    LAST_PAYMENT_COLUMNS,
    CURRENT_AMOUNT_COLUMN,
    as_summaries,
)
from txnrisk.streaming.deliveries import first_deliveries, row_hash

# Array index and Spark type of each field that Spark reads from a JSON-serialized ``Summary``.
SUMMARY_FIELDS = {
    "_payments": (0, "bigint"),
    "last_payment": (3, "string"),
    "_amounts": (4, "bigint"),
    "_mean": (5, "double"),
    "_squares": (6, "double"),
}

# Partition a card's rows into ranges of 2 ** KEY_RANGE_BITS keys, which co-locates duplicates.
KEY_RANGE_BITS = 14

# Rows a task aggregates at a time. Large enough that a card rarely yields multiple summaries.
AGGREGATION_CHUNK_ROWS = 200_000


class Summary(NamedTuple):
    """Aggregate of a set of card payments. Only Spark reads or writes the ``last_payment`` JSON."""

    payments: int
    first_key: int
    last_key: int
    last_payment: str
    amounts: int
    mean: float | None
    squares: float | None

    def merged(self, other: "Summary") -> "Summary":
        """Return the combined summary. The operands may be in either order."""
        latest = self if self.last_key > other.last_key else other
        return Summary(
            self.payments + other.payments,
            min(self.first_key, other.first_key),
            latest.last_key,
            latest.last_payment,
            *self._moments_with(other),
        )

    def _moments_with(self, other: "Summary") -> tuple[int, float | None, float | None]:
        """Merge moments per Chan, Golub and LeVeque (1979), so equal amounts keep zero variance."""
        if not (self.amounts and other.amounts):
            source = self if self.amounts else other
            return source.amounts, source.mean, source.squares
        count = self.amounts + other.amounts
        delta = other.mean - self.mean
        shift = delta * (other.amounts / count)
        return (
            count,
            self.mean + shift,
            self.squares + other.squares + delta * shift * self.amounts,
        )


def stream_prior_summaries(
    transactions: DataFrame, columns: TransactionColumns, num_state_keys: int
) -> DataFrame:
    """Stream the prior history of the cards in each micro-batch of ``transactions``.

    Emits one summary per previously seen card in the batch, with a null ``_merchant``, and one per
    previously seen card-merchant pair. Only new rows, as defined in ``deliveries``, are counted.
    The result does not depend on ``num_state_keys``, but the value must not change when a stream
    resumes from its checkpoint.
    """
    rows = (
        as_summaries(
            transactions.withColumn("_row_hash", row_hash(transactions)), columns
        )
        .where("_card IS NOT NULL AND _key IS NOT NULL")
        .repartition("_card", shiftright(col("_key").cast("long"), KEY_RANGE_BITS))
    )
    card_key, pair_key = (
        to_json(struct(*names)) for names in (CARD_KEYS, CARD_MERCHANT_KEYS)
    )
    payments = rows.select(
        col("_key").cast("long").alias("key"),
        col("_row_hash").alias("row_hash"),
        to_json(struct(*LAST_PAYMENT_COLUMNS)).alias("payment"),
        col(CURRENT_AMOUNT_COLUMN).alias("amount"),
        card_key.alias("card"),
        when(col("_merchant").isNotNull(), pair_key).alias("visit"),
    )
    prior = (
        payments.mapInArrow(_summarise_partition, "group string, summary string")
        .withColumn("state_key", pmod(xxhash64("group"), num_state_keys))
        .groupBy("state_key")
        .applyInPandasWithState(
            _update_state,
            "group string, summary string",
            "summaries string",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    # Strip the quotes that Spark may add when it reads an infinite value as a string.
    fields = {
        name: btrim(col("summary")[index], lit('"')).cast(data_type)
        for name, (index, data_type) in SUMMARY_FIELDS.items()
    }
    last_payment = from_json("last_payment", rows.select(*LAST_PAYMENT_COLUMNS).schema)
    return (
        prior.withColumn(
            "group", from_json("group", rows.select(*CARD_MERCHANT_KEYS).schema)
        )
        .withColumn("summary", from_json("summary", "array<string>"))
        .withColumns(fields)
        .withColumn("last_payment", last_payment)
        .select("group.*", "last_payment.*", "_payments", *AMOUNT_MOMENT_COLUMNS)
    )


def _summarise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's new payments both by card and by card-merchant pair."""
    return _summarise(
        batch.append_column("group", batch[group_col]).filter(
            batch[group_col].is_valid()
        )
        for batch in _coalesce_batches(first_deliveries(batches))
        for group_col in ("card", "visit")
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine Arrow batches into tables of about ``AGGREGATION_CHUNK_ROWS`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= AGGREGATION_CHUNK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _summarise(
    batches: Iterator[pa.Table | pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate each Arrow batch of payments into one JSON summary per group."""
    aggregations = [
        ("key", "count"),
        ("key", "min"),
        ("key", "max"),
        ("payment", "last"),
    ]
    aggregations += [
        ("amount", name) for name in ("count", "mean", "variance", "min", "max")
    ]
    for batch in filter(len, batches):
        sorted_table = pa.table(batch).sort_by("key")
        stats = sorted_table.group_by("group", use_threads=False).aggregate(
            aggregations
        )
        *key_stats, payment, count, mean, variance, low, high = (
            stats[f"{column}_{func}"] for column, func in aggregations
        )
        is_constant = pc.equal(low, high).fill_null(True)
        squares = pc.if_else(is_constant, 0.0, pc.multiply(count, variance))
        fields = map(
            _as_json,
            [*key_stats, payment, count, pc.if_else(is_constant, low, mean), squares],
        )
        joined_fields = pc.binary_join_element_wise(*fields, ",")
        summaries = pc.binary_join_element_wise("[", joined_fields, "]", "")
        yield from pa.table(
            {"group": stats["group"], "summary": summaries}
        ).to_batches()


def _as_json(values: pa.ChunkedArray) -> pa.ChunkedArray:
    """JSON-encode each number or string. Strings must not contain control characters."""
    encoded = values.cast(pa.string())
    if pa.types.is_floating(values.type):
        encoded = pc.replace_substring(
            pc.replace_substring(encoded, "inf", "Infinity"), "nan", "NaN"
        )
    elif not pa.types.is_integer(values.type):
        escaped = pc.replace_substring(
            pc.replace_substring(encoded, "\\", "\\\\"), '"', '\\"'
        )
        encoded = pc.binary_join_element_wise('"', escaped, '"', "")
    return encoded.fill_null("null")


def _update_state(
    _: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a micro-batch's summaries into one key's state and yield their previous values.

    Summaries are deserialized only when they need to be merged.
    """
    incoming: dict[str, list[str]] = {}
    for frame in frames:
        for group, summary_json in zip(
            frame["group"].tolist(), frame["summary"].tolist()
        ):
            incoming.setdefault(group, []).append(summary_json)

    stored = _deserialize_state(state.get[0]) if state.exists else {}
    prior_summaries = [(group, stored[group]) for group in incoming if group in stored]
    for group, partials in incoming.items():
        stored[group] = _merge_summaries(stored.get(group), partials)
    state.update(("\n".join([*stored, *stored.values()]),))
    if prior_summaries:
        yield pd.DataFrame(prior_summaries, columns=["group", "summary"], dtype=object)


def _merge_summaries(prior_json: str | None, partials: list[str]) -> str:
    """Merge new partial summaries with the prior summary, if any, and return the result as JSON."""
    if prior_json is None and len(partials) == 1:
        return partials[0]
    total = reduce(
        Summary.merged, (Summary(*json.loads(partial)) for partial in partials)
    )
    if prior_json is not None:
        prior = Summary(*json.loads(prior_json))
        if total.first_key <= prior.last_key:
            raise RuntimeError(
                f"The state has key {prior.last_key}, but the results do not"
            )
        total = prior.merged(total)
    return json.dumps(total)


def _deserialize_state(state: str) -> dict[str, str]:
    """Parse state stored as group lines, then summary lines, or as a legacy JSON object."""
    lines = state.split("\n")
    if len(lines) == 1:
        return {
            group: json.dumps(summary) for group, summary in json.loads(state).items()
        }
    return dict(zip(lines, lines[len(lines) // 2 :]))
