"""Input table definitions. Each is a ``<name>.parquet`` file or directory under ``data_dir``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from txnrisk.columns import MODEL_FEATURES
from txnrisk.sources.files import join
from txnrisk.sources.formats import load_table


@dataclass(frozen=True)
class Table:
    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return join(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table and enforce its schema. Raise ``ValueError`` if a column is missing."""
        return load_table(spark, self.path(data_dir), self.schema).selectExpr(
            *self.schema.names
        )


def _schema(**dtypes: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in dtypes.items()])


# Raw payments; txn_id is the arrival order and txn_time is in Unix seconds.
TRANSACTIONS = Table(
    "card_transactions",
    _schema(
        txn_id=LongType(),
        credit_card_number=LongType(),
        txn_time=LongType(),
        merchant=StringType(),
        amount=DoubleType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
        is_online=IntegerType(),
        signal_a=DoubleType(),
        signal_b=DoubleType(),
        is_fraud=IntegerType(),
    ),
)

# Incoming payment CSV files, one row per line; line_id is the arrival order.
FEED_LINES = Table(
    "feed_lines",
    _schema(
        line_id=LongType(),
        file_name=StringType(),
        line_no=IntegerType(),
        line_text=StringType(),
    ),
)

# Log of payments scored by production models.
MODEL_SCORES = Table(
    "model_scores",
    _schema(
        payment_id=LongType(),
        model_name=StringType(),
        scored_at=TimestampType(),
        merchant=StringType(),
        amount=DoubleType(),
        is_fraud=IntegerType(),
        score=DoubleType(),
    ),
)

# Dataset with precomputed model features.
MODEL_INPUTS = Table(
    "model_inputs",
    _schema(
        row_id=LongType(),
        **dict.fromkeys(MODEL_FEATURES, DoubleType()),
        is_fraud=IntegerType(),
    ),
)

# Scoring service requests, with the features as a JSON object.
SCORE_REQUESTS = Table(
    "score_requests",
    _schema(request_id=LongType(), sent_at=TimestampType(), payload=StringType()),
)
