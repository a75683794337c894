"""Helpers for reading file streams and starting streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from txnrisk.sources.files import Location, join

CHECKPOINT = "_checkpoint"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# State never expires, so keep it on disk in RocksDB and checkpoint only each batch's changed keys.
STATE_DEFAULTS = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, path: str, schema: StructType, **options
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``, oldest first."""
    reader = spark.readStream.schema(schema).options(**options)
    if Location(spark, path).is_folder():
        return reader.parquet(str(path))
    # The file source requires a folder or a glob, so wrap a single file name in a glob pattern.
    folder, separator, filename = str(path).rpartition("/")
    return reader.parquet(f"{folder}{separator}{{{filename}}}")


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a query checkpointed under ``folder``.

    With a trigger ``interval`` such as '1 minute', the query runs until stopped. Otherwise it
    processes all available data and exits. Session settings override ``STATE_DEFAULTS``.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", join(folder, CHECKPOINT)).trigger(
        **trigger
    )
    unset_keys = [key for key in STATE_DEFAULTS if spark.conf.get(key, None) is None]
    # A query copies the config at startup, so the caller's session can be restored afterwards.
    try:
        for key in unset_keys:
            spark.conf.set(key, STATE_DEFAULTS[key])
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
