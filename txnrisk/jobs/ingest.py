"""Ingest CSV transaction feeds."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.columns import DEFAULT_COLUMNS
from txnrisk.functions.numbers import nullify_non_finite
from txnrisk.operators.file_order import number_rows
from txnrisk.operators.upsert import upsert
from txnrisk.sources.feed import validate_feed
from txnrisk.sources.outputs import JobOutput
from txnrisk.sources.tables import TRANSACTIONS


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's text files as feed lines, treating file path order as arrival order."""
    lines_df = spark.read.text(str(folder)).selectExpr(
        "_metadata.file_name", "value AS line_text"
    )
    numbered_df = number_rows(lines_df, "line_id", in_file="line_no")
    return numbered_df.selectExpr(
        "line_id", "file_name", "int(line_no) AS line_no", "line_text"
    )


def ingest_feed(lines_df: DataFrame, output: JobOutput) -> DataFrame:
    """Save and return a feed's valid records; also save quarantined lines and rejected files."""
    feed = validate_feed(lines_df, TRANSACTIONS.schema, DEFAULT_COLUMNS.key)
    saved_tables = output.save_all(
        {
            "records": feed.records,
            "quarantine": feed.bad_lines,
            "refused_files": feed.refused_files,
        }
    )
    return saved_tables["records"]


def merge_feed(
    existing_df: DataFrame, lines_df: DataFrame, output: JobOutput
) -> DataFrame:
    """Upsert the latest feed line per key into the transactions; save and return the result."""
    records_df = ingest_feed(lines_df, output)
    merged_df = upsert(
        nullify_non_finite(existing_df),
        records_df,
        DEFAULT_COLUMNS.key,
        version="line_id",
    )
    return output.save("transactions", merged_df)
