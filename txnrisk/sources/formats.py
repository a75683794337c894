"""Load and save tables as CSV or Parquet, based on the file extension."""

from collections.abc import Iterable, Sequence
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.sources.files import Location

FORMATS = ("csv", "parquet")

# RFC 4180: quotes are escaped by doubling, and whitespace and backslashes are literal.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def file_format(path: str) -> str:
    """Return 'csv' or 'parquet' from the case-insensitive extension, or raise ``ValueError``."""
    suffix = PurePosixPath(str(path)).suffix.lower().removeprefix(".")
    if suffix not in FORMATS:
        raise ValueError(f"Unsupported suffix in {str(path)!r}: use .csv or .parquet")
    return suffix


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` if a required column is missing."""
    actual_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise ValueError(f"Missing required columns: {', '.join(missing_cols)}")
    return df


def load_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read a file or directory. Columns in ``schema`` are required and are cast to its types.

    Types of CSV columns outside the schema are inferred, which takes a second pass. Malformed
    records raise an error. Multiline CSV files are not splittable, so pass ``multiline=False``
    for large files whose values contain no line breaks.
    """
    dtypes = {field.name: field.dataType for field in schema or []}
    if file_format(path) == "parquet":
        df = require_columns(spark.read.parquet(str(path)), dtypes)
        cols_to_cast = [
            name for name in dtypes if df.schema[name].dataType != dtypes[name]
        ]
        return df.withColumns(
            {name: df[name].cast(dtypes[name]) for name in cols_to_cast}
        )

    options = {
        **CSV_DIALECT,
        "header": True,
        "multiLine": multiline,
        "mode": "FAILFAST",
    }
    # Spark always parses "Infinity"; also accept the spelling that pandas writes.
    options |= {"positiveInf": "inf", "negativeInf": "-inf"}
    csv_df = require_columns(spark.read.csv(str(path), **options), dtypes)
    if set(csv_df.columns) - set(dtypes):
        csv_df = spark.read.csv(str(path), inferSchema=True, **options)
    read_schema = StructType()
    for field in csv_df.schema:
        read_schema.add(field.name, dtypes.get(field.name, field.dataType))
    return spark.read.csv(str(path), schema=read_schema, enforceSchema=False, **options)


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a directory of CSV or Parquet files, overwriting any table saved at ``path``."""
    fmt = file_format(path)
    options = {**CSV_DIALECT, "header": True} if fmt == "csv" else {}
    safe_overwrite_writer(df, path, partition_by).format(fmt).options(**options).save(
        str(path)
    )


def safe_overwrite_writer(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that overwrites previous Spark output at ``path``.

    Raises ``FileExistsError`` if the path contains non-Spark files or input files of ``df``.
    """
    existing_names = set(Location(df.sparkSession, path).names())
    spark_prefixes = (
        "part-",
        "_",
        ".part-",
        "._",
        *(f"{name}=" for name in partition_by),
    )
    if not all(name.startswith(spark_prefixes) for name in existing_names):
        raise FileExistsError(
            f"{str(path)!r} is not a saved table, so it is left untouched"
        )
    # Spark file names are unique, so a matching name means an input file is in the target path.
    if existing_names and existing_names & {
        PurePosixPath(file).name for file in df.inputFiles()
    }:
        raise FileExistsError(f"{str(path)!r} is being read, so it is left untouched")
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by)


def create_small_table(
    spark: SparkSession, records: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame with known size statistics, e.g. for bin edges or coefficients."""
    schema = StructType.fromDDL(ddl)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )
