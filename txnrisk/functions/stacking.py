"""Unpivot columns into rows so they can all be aggregated in a single scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, posexplode

from txnrisk.functions.expressions import large_literal
from txnrisk.functions.numbers import finite


def stack_columns(
    df: DataFrame,
    columns: Mapping[str, Column],
    name_col: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` to long format: ``id_cols``, the name in ``name_col``, and ``value``.

    This compiles to a short loop, whereas the code generated for ``unpivot`` grows per column.
    """
    values = posexplode(array(*columns.values())).alias("_place", "value")
    column_name = large_literal(list(columns), "array<string>")[col("_place")]
    return df.select(*id_cols, values).select(
        *id_cols, column_name.alias(name_col), "value"
    )


def stack_numbers(
    df: DataFrame, columns: Sequence[str], name_col: str, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns as doubles, replacing non-finite values with null."""
    return stack_columns(
        df, {column: finite(column) for column in columns}, name_col, id_cols
    )
