"""Upsert change records into an existing table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    lit,
    max_by,
    shiftright,
    struct,
)

from txnrisk.sources.workspace import materialize

ACTION = "merge_action"


def latest_per_key(df: DataFrame, key_cols: Sequence[str], version: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version``.

    Partial aggregation reduces hot keys before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), version).alias("_latest")
    )
    return latest_df.select(*key_cols, "_latest.*").select(*df.columns)


def upsert(
    target_df: DataFrame, changes_df: DataFrame, key: str, version: str
) -> DataFrame:
    """Merge the latest change per key, replacing matched rows in full and inserting new keys.

    ``merge_action`` is 'kept', 'updated' or 'inserted'. The changes are materialized first so that
    Spark knows their size. A small batch is then broadcast and the target is not shuffled, which
    would not be possible with a full outer join.
    """
    latest_df = materialize(
        latest_per_key(changes_df, [key], version).select(*target_df.columns)
    )
    changed_keys_df = latest_df.select(key)
    unchanged_df = target_df.join(changed_keys_df, key, "left_anti").withColumn(
        ACTION, lit("kept")
    )
    matched_df = target_df.join(changed_keys_df, key, "left_semi")
    updated_keys_df = matched_df.select(key, lit("updated").alias(ACTION))
    upserted_df = latest_df.join(updated_keys_df, key, "left").fillna(
        {ACTION: "inserted"}
    )
    return unchanged_df.unionByName(upserted_df).select(*target_df.columns, ACTION)


def count_distinct_keys(df: DataFrame, key: str) -> int:
    """Return the exact number of distinct non-null integer keys.

    Each range of 64 keys is shuffled as one bitmap, so sequential IDs are very cheap to count.
    """
    long_key = col(key).cast("long")
    bit = call_function(
        "shiftleft", lit(1).cast("long"), long_key.bitwiseAND(63).cast("int")
    )
    bitmaps_df = df.groupBy(shiftright(long_key, 6)).agg(bit_or(bit).alias("mask"))
    return bitmaps_df.agg(F.sum(bit_count("mask"))).first()[0] or 0
