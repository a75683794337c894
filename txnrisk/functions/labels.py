"""Column expressions for fraud labels and score thresholds."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, when

from txnrisk.functions.expressions import as_column

DEFAULT_THRESHOLD = 0.5


def is_labelled(label: str) -> Column:
    return col(label).isin(0, 1)


def count_frauds(label: str) -> Column:
    return count_if(col(label) == 1)


def count_legits(label: str) -> Column:
    return count_if(col(label) == 0)


def prediction(score: Column | str, cut: float = DEFAULT_THRESHOLD) -> Column:
    """Return 1 if the score exceeds the threshold ``cut``, otherwise 0."""
    return (as_column(score) > cut).cast("int")


def decision(score: Column | str, cut: float = DEFAULT_THRESHOLD) -> Column:
    """Return 'accept' at or below the threshold, 'reject' above it, and null for a null score."""
    score = as_column(score)
    return when(score <= cut, "accept").when(score > cut, "reject")
