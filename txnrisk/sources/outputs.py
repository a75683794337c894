"""Job output directories, readable only when the manifest marks the latest run as complete."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from txnrisk.session import map_concurrently
from txnrisk.sources.files import Location, join
from txnrisk.sources.formats import load_table, save_table
from txnrisk.sources.workspace import new_scratch_path

MANIFEST = "_manifest.json"


class JobOutput:
    """Context manager that tracks a job's outputs in a manifest.

    The manifest marks the run as incomplete on entry. On a successful exit, it marks the run as
    complete and lists its outputs. An interrupted run is therefore never read as a valid result,
    and rerunning the job overwrites its partial output.
    """

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None = None):
        self.spark = spark
        self.job = job
        self.folder = str(output_dir) if output_dir else new_scratch_path(spark, job)
        self._outputs: set[str] = set()

    def __enter__(self) -> "JobOutput":
        self._write_manifest(complete=False)
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self._write_manifest(complete=True)

    def path(self, name: str) -> str:
        """Register ``name`` as an output of this run and return its path."""
        self._outputs.add(name)
        return join(self.folder, name)

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back."""
        path = self.path(f"{name}.parquet")
        save_table(df, path, partition_by)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        saved_dfs = map_concurrently(
            self.spark, lambda name: self.save(name, tables[name]), tables
        )
        return dict(zip(tables, saved_dfs))

    def _write_manifest(self, complete: bool) -> None:
        manifest = {
            "job": self.job,
            "complete": complete,
            "outputs": sorted(self._outputs),
        }
        Location(self.spark, join(self.folder, MANIFEST)).write_text(
            json.dumps(manifest, indent=2)
        )


def is_run_complete(spark: SparkSession, output_dir: str) -> bool:
    return _manifest(spark, output_dir).get("complete", False)


def list_completed_outputs(spark: SparkSession, output_dir: str) -> list[str]:
    """List the latest run's outputs, or raise ``FileNotFoundError`` if it did not complete."""
    manifest = _manifest(spark, output_dir)
    if not manifest.get("complete"):
        raise FileNotFoundError(f"No finished run in {str(output_dir)!r}")
    return manifest["outputs"]


def read_output(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a table written by the latest run in ``output_dir``."""
    if f"{name}.parquet" not in list_completed_outputs(spark, output_dir):
        raise FileNotFoundError(
            f"The last run in {str(output_dir)!r} wrote no table {name!r}"
        )
    return load_table(spark, join(output_dir, f"{name}.parquet"))


def _manifest(spark: SparkSession, output_dir: str) -> dict:
    location = Location(spark, join(output_dir, MANIFEST))
    return json.loads(location.read_text() or "{}") if location.exists() else {}
