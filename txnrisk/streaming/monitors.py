"""Streaming aggregations for the merchant WoE encoding and each model's daily decision totals.

No watermark is set, so late rows are always counted. The state still stays small, with one row per
merchant or per model and day.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from txnrisk.columns import DEFAULT_COLUMNS, TransactionColumns
from txnrisk.functions.labels import DEFAULT_THRESHOLD
from txnrisk.functions.times import utc_day
from txnrisk.operators.cuts import FRAUD_LIMIT
from txnrisk.operators.decisions import decision_totals
from txnrisk.operators.woe import class_counts, load_woe, save_woe, with_woe
from txnrisk.sources.files import Location, join
from txnrisk.sources.workspace import ScratchTable
from txnrisk.streaming.runner import start

ENCODING_FOLDERS = ("merchant_woe_a.json", "merchant_woe_b.json")
CURRENT_ENCODING_FILE = "current_encoding.txt"
DAILY_DECISIONS_TABLE = "days"
DAILY_DECISIONS_SCHEMA = """
    model_name string, score_day date, row_count bigint, accepted_count bigint,
    rejected_count bigint, chargeback_rate double, amount_lossed double, amount_saved double,
    over_limit boolean"""


def start_woe(
    transactions: DataFrame,
    folder: str,
    columns: TransactionColumns = DEFAULT_COLUMNS,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that keeps the saved weight of evidence (WoE) encoding up to date.

    New totals change every weight, so each batch rewrites the full encoding. Batches alternate
    between two folders, and a pointer file records the most recently completed one.
    """
    spark = transactions.sparkSession

    def write_encoding(counts: DataFrame, batch_id: int) -> None:
        name = ENCODING_FOLDERS[batch_id % 2]
        # Materialize the counts: they are read twice, and recomputing would update the state again.
        with ScratchTable(counts) as materialized_counts:
            save_woe(with_woe(materialized_counts), join(folder, name))
        Location(spark, join(folder, CURRENT_ENCODING_FILE)).write_text(name)

    counts = class_counts(transactions, [columns.merchant], columns.label)
    writer = counts.writeStream.outputMode("complete").foreachBatch(write_encoding)
    return start(spark, writer, folder, interval)


def read_woe(
    spark: SparkSession, folder: str, columns: TransactionColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Read the latest complete encoding. Its files are overwritten two batches later."""
    pointer_file = Location(spark, join(folder, CURRENT_ENCODING_FILE))
    if (
        not pointer_file.exists()
        or (name := pointer_file.read_text()) not in ENCODING_FOLDERS
    ):
        raise FileNotFoundError(f"No finished batch in {str(folder)!r}")
    return load_woe(spark, join(folder, name), columns.merchant)


def start_daily_decisions(
    scores: DataFrame,
    folder: str,
    cut: float = DEFAULT_THRESHOLD,
    fraud_limit: float = FRAUD_LIMIT,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts decision totals per model and UTC day.

    The table is partitioned by day and model, and a batch overwrites only the changed partitions.
    The totals come from the streaming state, so replaying a batch is idempotent.
    """

    def upsert(updates_df: DataFrame, _: int) -> None:
        # Partition by hash because not every model name is a valid folder name.
        writer = updates_df.withColumn("model_hash", xxhash64("model_name")).write
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("score_day", "model_hash").parquet(
            join(folder, DAILY_DECISIONS_TABLE)
        )

    scores_with_day = scores.withColumn("score_day", utc_day("scored_at"))
    totals = decision_totals(
        scores_with_day, ["model_name", "score_day"], cut, fraud_limit
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(upsert)
    return start(scores.sparkSession, writer, folder, interval)


def read_daily_decisions(spark: SparkSession, folder: str) -> DataFrame:
    df = spark.read.schema(f"{DAILY_DECISIONS_SCHEMA}, model_hash bigint").parquet(
        join(folder, DAILY_DECISIONS_TABLE)
    )
    return df.select(*StructType.fromDDL(DAILY_DECISIONS_SCHEMA).names)
