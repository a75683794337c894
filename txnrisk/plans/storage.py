"""CSV feed ingestion, upserts and scoring, and transaction exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txnrisk.functions.numbers import nullify_non_finite
from txnrisk.jobs import feed_scoring
from txnrisk.jobs.ingest import ingest_feed, merge_feed
from txnrisk.jobs.modelling import write_model
from txnrisk.models.store import load_model
from txnrisk.session import map_concurrently, run_concurrently
from txnrisk.sources.formats import FORMATS, load_table, save_table
from txnrisk.sources.outputs import JobOutput
from txnrisk.sources.tables import FEED_LINES, TRANSACTIONS


def ingest_csv_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the CSV feed into typed records, rejecting non-CSV files and malformed lines."""
    lines = FEED_LINES.read(spark, data_dir)
    with JobOutput(spark, "feed_ingest", output_dir) as output:
        return ingest_feed(lines, output)


def merge_csv_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's transactions and corrections into a new copy of the transaction table."""
    existing = TRANSACTIONS.read(spark, data_dir)
    lines = FEED_LINES.read(spark, data_dir)
    with JobOutput(spark, "feed_merge", output_dir) as output:
        return merge_feed(existing, lines, output)


def score_csv_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return scores, decisions and preprocessed features for the feed's new transactions.

    One saved pipeline holds the merchant encoding, the preprocessing and the classifier. It is
    fitted on the stored training rows, unless ``model_dir`` points to a previously saved pipeline.
    """
    existing = TRANSACTIONS.read(spark, data_dir)
    lines = FEED_LINES.read(spark, data_dir)
    with JobOutput(spark, "feed_scoring", output_dir) as output:

        def load_or_fit_model():
            if model_dir:
                return load_model(spark, model_dir)
            return write_model(feed_scoring.fit_raw_model(existing), "model", output)

        model, new_transactions = run_concurrently(
            spark,
            load_or_fit_model,
            lambda: feed_scoring.prepare_new_transactions(existing, lines, output),
        )
        return feed_scoring.write_decisions(new_transactions, model, output)


def export_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the transactions to CSV and Parquet, read both back and return their union."""
    transactions = nullify_non_finite(TRANSACTIONS.read(spark, data_dir))
    with JobOutput(spark, "export", output_dir) as output:

        def export_and_reload(file_format: str) -> DataFrame:
            path = output.path(f"transactions.{file_format}")
            save_table(transactions, path)
            loaded = load_table(spark, path, TRANSACTIONS.schema)
            return loaded.select(lit(file_format).alias("file_format"), "*")

        csv_df, parquet_df = map_concurrently(spark, export_and_reload, FORMATS)
    return csv_df.unionByName(parquet_df)
