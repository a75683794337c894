"""Count the pages containing each passage across all shards of a host.

Each shard range-partitions its counts into buckets by passage hash, with one packed row per bucket.
Counts are summed per bucket, and each shard receives totals only for its own recurring passages.
This keeps group sizes bounded regardless of host size.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from txnrisk.llm.arrays import (
    pack,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    unpack,
)

COUNT_COLUMNS = ("passages", "pages", "stories")
PACKED_COUNTS_SCHEMA = ", ".join(f"{name} binary" for name in COUNT_COLUMNS)
SHARD_COUNTS_SCHEMA = (
    f"host string, shard bigint, needed bigint, bucket bigint, {PACKED_COUNTS_SCHEMA}"
)
TOTALS_SCHEMA = f"host string, shard bigint, {PACKED_COUNTS_SCHEMA}"


def build_shard_counts(
    shard: pa.Table,
    passages: np.ndarray,
    page_counts: np.ndarray,
    stories: np.ndarray,
    hash_bits: int = 64,
) -> pa.Table:
    """Pack a shard's counts as ``SHARD_COUNTS_SCHEMA``. ``passages`` are ``hash_bits``-bit hashes.

    Each page count covers pages that duplicate one story, or pages with unique content if the
    story is 0.
    """
    buckets = (passages / 2.0**hash_bits * shard["buckets"][0].as_py()).astype(np.int64)
    metadata = shard.select(["host", "shard", "needed"])
    return _pack_counts(metadata, "bucket", buckets, passages, page_counts, stories)


def aggregate_host_totals(shard_counts_df: DataFrame) -> GroupedData:
    """Return ``TOTALS_SCHEMA`` rows by shard, for passages on at least ``needed`` host pages."""

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        passages, page_counts, stories, shards = _unpack_counts(bucket)
        offsets = run_offsets(passages)
        distinct_counts = page_counts * (stories == 0)
        story_starts = run_offsets(passages, stories)[:-1]
        distinct_counts[story_starts] += stories[story_starts] != 0
        page_counts, stories = (
            row_sums(counts, offsets)[offsets_to_row_indices(offsets)]
            for counts in (page_counts, distinct_counts)
        )
        is_recurring = page_counts >= bucket["needed"][0].as_py()
        result_columns = (
            column[is_recurring] for column in (shards, passages, page_counts, stories)
        )
        return _pack_counts(bucket.select(["host"]), "shard", *result_columns)

    return (
        shard_counts_df.groupBy("host", "bucket")
        .applyInArrow(aggregate_bucket, TOTALS_SCHEMA)
        .groupBy("host", "shard")
    )


def read_totals(totals: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return passage hashes with their host-level page counts and distinct story counts."""
    passages, page_counts, story_counts, _ = _unpack_counts(totals)
    return passages, page_counts, story_counts.astype(np.int64)


def _pack_counts(
    metadata: pa.Table,
    key_column: str,
    keys: np.ndarray,
    passages: np.ndarray,
    *counts: np.ndarray,
) -> pa.Table:
    """Pack one row per key, each with the first row of ``metadata``. Hashes are delta-encoded."""
    order = np.lexsort((passages, keys))
    offsets = run_offsets(keys[order])
    groups = [order[start:end] for start, end in pairwise(offsets)]
    columns = [[np.diff(passages[group], prepend=np.uint64(0)) for group in groups]]
    columns += [[column[group] for group in groups] for column in counts]
    table = metadata.take(np.zeros(len(groups), np.int64))
    table = table.append_column(key_column, pa.array(keys[order[offsets[:-1]]]))
    for column, parts in zip(COUNT_COLUMNS, columns):
        table = table.append_column(
            column, pa.array(list(map(pack, parts)), pa.binary())
        )
    return table


def _unpack_counts(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Unpack ``COUNT_COLUMNS`` and each entry's shard into arrays sorted by passage and story."""
    deltas, *counts = (
        list(map(unpack, table[name].to_pylist())) for name in COUNT_COLUMNS
    )
    hashes = [np.cumsum(part, dtype=np.uint64) for part in deltas]
    empty = np.zeros(0, np.uint64)
    passages, page_counts, stories = (
        np.concatenate([empty, *parts]) for parts in (hashes, *counts)
    )
    shards = np.repeat(
        table["shard"].to_numpy(), np.fromiter(map(len, deltas), np.int64)
    )
    order = np.lexsort((stories, passages))
    return (
        passages[order],
        page_counts[order].astype(np.int64),
        stories[order],
        shards[order],
    )
