"""Plain Parquet tables written incrementally, one ``batch_no=<number>`` partition per batch.

A batch is complete once Spark has written its ``_SUCCESS`` marker. An interrupted batch is
overwritten on retry.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txnrisk.sources.files import Location, join
from txnrisk.sources.formats import safe_overwrite_writer

PARTITION = "batch_no="
SUCCESS = "_SUCCESS"
MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def write_batch(rows: DataFrame, table: str, number: int) -> DataFrame:
    """Write one batch, overwriting any previous attempt, and read it back."""
    path = _partition_path(table, number)
    safe_overwrite_writer(rows, path).option(MARK_SUCCESS, True).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def has_batch(spark: SparkSession, table: str, number: int) -> bool:
    return Location(spark, join(_partition_path(table, number), SUCCESS)).exists()


def list_completed_batches(spark: SparkSession, table: str) -> list[int]:
    """Return the completed batch numbers in ascending order."""
    partitions = [
        name for name in Location(spark, table).names() if name.startswith(PARTITION)
    ]
    batch_numbers = sorted(int(name.removeprefix(PARTITION)) for name in partitions)
    return [number for number in batch_numbers if has_batch(spark, table, number)]


def read_batches(
    spark: SparkSession, table: str, batch_numbers: Sequence[int] | None = None
) -> DataFrame:
    """Read the given batches, or all completed batches by default."""
    batch_numbers = (
        list_completed_batches(spark, table) if batch_numbers is None else batch_numbers
    )
    if not batch_numbers:
        raise FileNotFoundError(f"No finished batch in {str(table)!r}")
    return spark.read.parquet(
        *[_partition_path(table, number) for number in batch_numbers]
    )


def _partition_path(table: str, number: int) -> str:
    return join(table, f"{PARTITION}{number}")
