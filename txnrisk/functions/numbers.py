"""Numeric helpers that handle nulls, non-finite values and division by zero."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    exp,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    var_pop,
    when,
)

from txnrisk.functions.expressions import double_sql


def finite_sql(name: str) -> str:
    return f"if(abs(double(`{name}`)) < {double_sql(math.inf)}, double(`{name}`), NULL)"


def finite(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return expr(finite_sql(name))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: finite(name) for name in float_cols})


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_where(condition: Column, name: str) -> Column:
    """Sum the finite values of the rows matching the condition, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, finite(name))), lit(0.0))


def is_constant(value: Column | str) -> Column:
    """Check whether a group's values are all equal. Rounding makes a variance check unreliable."""
    return F.min(value) == F.max(value)


def exact_mean(value: Column | str) -> Column:
    """Compute a group's mean, with no rounding error when all values are equal."""
    return when(is_constant(value), F.min(value)).otherwise(avg(value))


def exact_variance(value: Column | str) -> Column:
    """Compute a group's population variance, returning exactly 0 when all values are equal."""
    return when(is_constant(value), 0.0).otherwise(var_pop(value))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to ``[low, high]``."""
    return greatest(least(value, lit(high)), lit(low))


def sigmoid(log_odds: Column) -> Column:
    return 1.0 / (1.0 + exp(-log_odds))
