"""Validate and parse incoming CSV files, represented as one row per line."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    from_csv,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType, StructType

from txnrisk.sources.formats import CSV_DIALECT

_INTEGER_PATTERN = r"-?[0-9]++"
_DECIMAL_PATTERN = rf"{_INTEGER_PATTERN}(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
# A quote opens a quoted field only at the start of the field.
_TEXT_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",][^,]*+|)'
# Spark's CSV parser treats these two characters as end of input.
_END_MARKER_PATTERN = r"[\x00\uFFFF]"


@dataclass(frozen=True)
class ValidatedFeed:
    """A feed split into typed ``records`` with their ``line_id``, bad lines and rejected files."""

    records: DataFrame
    bad_lines: DataFrame
    refused_files: DataFrame


def validate_feed(lines_df: DataFrame, schema: StructType, key: str) -> ValidatedFeed:
    """Validate and parse the lines of all ``.csv`` files, skipping each file's header.

    A line is valid if it has exactly the schema's fields, each empty or of the expected type, and
    a non-null ``key``. Spark's CSV parser is more permissive, accepting an unclosed quote or the
    number ``1d``, so a regex validates each line first. It also extracts string fields verbatim.
    """
    is_csv = lower("file_name").endswith(".csv")
    pattern = (
        r"\A" + ",".join(_field_pattern(field.dataType) for field in schema) + r"\z"
    )
    is_well_formed = col("line_text").rlike(pattern)
    parsed = from_csv(
        regexp_replace("line_text", _END_MARKER_PATTERN, "_"),
        f"{schema.toDDL()}, _unparsed string",
        {**CSV_DIALECT, "columnNameOfCorruptRecord": "_unparsed"},
    )
    # Use a generator (explode) so the record is parsed once rather than once per field reference.
    parsed_df = lines_df.filter(is_csv & (col("line_no") != 1)).select(
        "*", explode(array(when(is_well_formed, parsed))).alias("record")
    )
    record = col("record")
    has_overflow = record["_unparsed"].isNotNull()
    for field in schema:
        if isinstance(field.dataType, DoubleType):
            has_overflow |= F.abs(record[field.name]) == math.inf
    rejection_reason = (
        when(record.isNull(), "malformed")
        .when(has_overflow, "number out of range")
        .when(record[key].isNull(), f"no {key}")
    )
    checked_df = parsed_df.withColumn("problem", rejection_reason)
    string_cols = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    raw = {
        c: regexp_extract("line_text", pattern, i) for i, c in enumerate(string_cols, 1)
    }
    valid_df = checked_df.filter("problem IS NULL").select(
        "line_id", "line_text", "record.*"
    )
    records_df = valid_df.withColumns(raw).withColumns(
        {c: _unquote(col(c)) for c in string_cols}
    )
    non_csv_df = lines_df.filter(~is_csv)
    return ValidatedFeed(
        records=records_df.select("line_id", *schema.names),
        bad_lines=checked_df.filter("problem IS NOT NULL").select(
            *lines_df.columns, "problem"
        ),
        refused_files=non_csv_df.groupBy("file_name").agg(
            count("*").alias("line_count")
        ),
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))


def _field_pattern(dtype: DataType) -> str:
    if isinstance(dtype, StringType):
        return _TEXT_FIELD_PATTERN
    if isinstance(dtype, (IntegralType, DoubleType)):
        number_pattern = (
            _DECIMAL_PATTERN if isinstance(dtype, DoubleType) else _INTEGER_PATTERN
        )
        return f'(?:{number_pattern}|"(?:{number_pattern})?")?'
    raise TypeError(
        f"A feed holds text, whole numbers and doubles, not {dtype.simpleString()}"
    )
