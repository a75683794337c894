"""Manage intermediate tables in the shared scratch directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from txnrisk.sources.files import TemporaryFolder, join

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="txnrisk-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return join(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


class ScratchTable:
    """A DataFrame materialized as a temporary Parquet table in the shared directory.

    Unlike a cache, the table survives executor loss, and downstream reads benefit from column
    pruning. Joins and aggregations on the ``bucket_by`` column avoid a shuffle. As a context
    manager, it returns the materialized DataFrame and drops the table on exit.
    """

    def __init__(self, rows: DataFrame, bucket_by: str | None = None, **options: str):
        spark = rows.sparkSession
        self._folder = TemporaryFolder(spark, get_shared_folder(spark))
        writer = rows.write.mode("append").format("parquet").options(**options)
        if bucket_by is None:
            writer.save(self._folder.path)
            self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)
            return

        # Bucketing metadata exists only in the catalog. The entry can be dropped once resolved.
        table_name = f"scratch_{uuid.uuid4().hex}"
        conf_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        num_buckets = min(int(spark.conf.get(conf_key)) for conf_key in conf_keys)
        writer.bucketBy(num_buckets, bucket_by).saveAsTable(
            table_name, path=self._folder.uri
        )
        self.rows = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info) -> None:
        self.drop()

    def scoped(self) -> "ScratchTable":
        """Register the table for cleanup when the enclosing ``scratch_scope``, if any, exits."""
        if scope := _scope.get():
            scope.callback(self.drop)
        return self

    def drop(self) -> None:
        self._folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Store ``rows`` as Parquet until the enclosing ``scratch_scope`` or the application exits."""
    return ScratchTable(rows).scoped().rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Drop a block's or function's scratch tables on exit. Results must be saved before then."""
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


@contextmanager
def outside_scope() -> Iterator[None]:
    """Keep a block's scratch tables until application exit, e.g. those backing a fitted model."""
    token = _scope.set(None)
    try:
        yield
    finally:
        _scope.reset(token)
