"""Skew-resistant window calculations and joins.

A window function processes each group in a single task. To avoid stragglers, skewed groups are
split into slices of consecutive rows. Each slice is windowed independently, then combined with
aggregates of the preceding slices. As in Spark's range partitioning, slice boundaries come from a
bounded sample. Sampling only affects load balancing: every row is processed, and results do not
depend on the boundaries. The boundaries are embedded in the query plan as literals, so slice
assignment is deterministic across task retries.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StringType

from txnrisk.functions.expressions import large_literal, evaluate_once
from txnrisk.functions.times import as_number
from txnrisk.sources.workspace import ScratchTable

SLICE = "_slice"

# Session config keys and defaults: the row count below which a group is never split, and the
# maximum size of a broadcast lookup table.
MIN_SLICE_ROWS = "spark.txnrisk.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000
MAX_BROADCAST_BYTES = "spark.txnrisk.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20

# Together these cap the sample at about a million keys, regardless of table size.
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 64

_HASHED_TYPES = (NumericType, StringType)


@dataclass(frozen=True)
class Slices:
    """Slice boundaries for the skewed groups of a table.

    ``key`` is a struct of a row's ``group`` hash and its ordering values. ``cuts`` maps each
    skewed group to the start keys of its slices. Hash collisions are harmless: colliding groups
    just share the same boundaries.
    """

    key: Column
    key_type: str
    cuts: dict[int, list[Row]]

    @classmethod
    def none(cls) -> "Slices":
        """Return a plan with no boundaries, for a table whose groups are known to be small."""
        return cls(struct(lit(0).alias("group")), "struct<group: int>", {})

    @property
    def is_cut(self) -> Column:
        """Whether the row belongs to a skewed group."""
        return self.key["group"].isin(list(self.cuts))

    @property
    def number(self) -> Column:
        """The row's slice index: non-decreasing in a group's sort order, 0 for unsplit groups."""
        if not self.cuts:
            return lit(0)
        bounds = sorted(
            {bound for group_bounds in self.cuts.values() for bound in group_bounds}
        )
        bounds_lit = large_literal(
            [bound.asDict() for bound in bounds], f"array<{self.key_type}>"
        )
        slice_index = _count_at_or_below(bounds_lit, len(bounds), self.key)
        return when(self.is_cut, slice_index).otherwise(0)

    @property
    def most_per_group(self) -> int:
        return 1 + max(map(len, self.cuts.values()), default=0)


def min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SLICE_ROWS, str(DEFAULT_MIN_SLICE_ROWS)))


def fits_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    limit = spark.conf.get(MAX_BROADCAST_BYTES, str(DEFAULT_MAX_BROADCAST_BYTES))
    return size_in_bytes <= int(limit)


def plan_slices(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    row_count: int | None = None,
) -> Slices:
    """Detect groups larger than one slice and compute their range boundaries on ``order_by``.

    The ``order_by`` columns must contain non-null numbers or timestamps. Pass ``row_count``
    (exact or an upper bound) to avoid a count action.
    """
    row_count = df.count() if row_count is None else row_count
    rows_per_slice = max(min_slice_rows(df.sparkSession), row_count // MAX_SLICES)
    if row_count <= rows_per_slice:
        return Slices.none()

    sort_cols = [
        as_number(col(name), df.schema[name].dataType).alias(name) for name in order_by
    ]
    key = struct(xxhash64(lit(0), *group_by).alias("group"), *sort_cols)
    keys_df = df.select(key.alias("key")).select("key.*")
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    samples_by_group = defaultdict(list)
    for row in keys_df.sample(stride / rows_per_slice, 0).dropna().collect():
        samples_by_group[row.group].append(row)
    group_bounds = {
        group: sorted(keys)[stride::stride] for group, keys in samples_by_group.items()
    }
    skewed_group_bounds = {
        group: bounds for group, bounds in group_bounds.items() if bounds
    }
    return Slices(key, keys_df.schema.simpleString(), skewed_group_bounds)


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    count_cols: Sequence[str],
    slices: Slices | None = None,
) -> DataFrame:
    """Add a running sum ``<name>_so_far`` and group total ``<name>_total`` for each count column.

    ``order_by`` must be unique within a group, and the running sum includes the current row. When
    ``df`` is an aggregate, pass ``slices`` planned on its input, which is cheaper to sample.
    """
    slices = slices or plan_slices(df, group_by, order_by)
    slice_window = Window.partitionBy(*group_by, SLICE).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_exprs = {
        f"{name}_so_far": F.sum(name).over(running_window) for name in count_cols
    }
    sum_exprs |= {
        f"{name}_total": F.sum(name).over(total_window) for name in count_cols
    }
    sliced_df = df.withColumn(SLICE, slices.number)
    partial_sums_df = sliced_df.withColumns(sum_exprs)
    if not slices.cuts:
        return partial_sums_df.drop(SLICE)

    # One row per slice of a skewed group, so MAX_SLICES bounds both the window and the broadcast.
    group_window = Window.partitionBy(*group_by)
    prior_window = group_window.orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_key = struct(*group_by, SLICE)
    offsets_df = (
        sliced_df.filter(slices.is_cut)
        .groupBy(*group_by, SLICE)
        .agg(*[F.sum(c).alias(c) for c in count_cols])
        .select(
            slice_key.alias("_slice_key"),
            struct(*[F.sum(c).over(prior_window).alias(c) for c in count_cols]).alias(
                "_earlier"
            ),
            struct(*[F.sum(c).over(group_window).alias(c) for c in count_cols]).alias(
                "_all"
            ),
        )
    )
    adjusted_sums = {}
    for name in count_cols:
        running_col = f"{name}_so_far"
        total_col = f"{name}_total"
        adjusted_sums[running_col] = col(running_col) + zeroifnull(
            col("_earlier")[name]
        )
        adjusted_sums[total_col] = coalesce(col("_all")[name], col(total_col))
    return (
        partial_sums_df.join(
            broadcast(offsets_df), slice_key == col("_slice_key"), "left"
        )
        .withColumns(adjusted_sums)
        .drop(SLICE, *offsets_df.columns)
    )


class LookupTable:
    """A materialized lookup table whose estimated size determines the join strategy.

    The table must have one row per key and contain only scalar columns or arrays of doubles.
    When used as a context manager, the materialized table is dropped on exit.
    """

    def __init__(self, df: DataFrame, on: Sequence[str]):
        self.on = list(on)
        self._stored = ScratchTable(df).scoped()
        self.table = self._stored.rows
        sizes = [octet_length(name) for name, dtype in df.dtypes if dtype == "string"]
        sizes += [
            8 * array_size(name)
            for name, dtype in df.dtypes
            if dtype == "array<double>"
        ]
        row_bytes = sum(map(zeroifnull, sizes), lit(16 * len(df.columns)).cast("long"))
        total_bytes = self.table.agg(F.sum(row_bytes)).first()[0] or 0
        self.fits_broadcast = fits_broadcast(df.sparkSession, total_bytes)

    def __enter__(self) -> "LookupTable":
        return self

    def __exit__(self, *exc_info) -> None:
        self._stored.drop()

    def attach_to(self, df: DataFrame, source: DataFrame | None = None) -> DataFrame:
        """Left-join the lookup table to ``df``. Null join keys never match.

        Small tables are broadcast. Larger ones use a sort-merge join that salts hot keys and
        replicates their lookup rows. If given, ``source`` is used to detect hot keys; it should
        have the same keys as ``df`` and be cheaper to read. A stream's keys are not known in
        advance, so without ``source`` it is not salted and the micro-batch size bounds each task.
        """
        columns = [
            *df.columns,
            *(name for name in self.table.columns if name not in self.on),
        ]
        if self.fits_broadcast:
            return df.join(broadcast(self.table), self.on, "left").select(*columns)
        if df.isStreaming and source is None:
            return df.join(self.table.hint("merge"), self.on, "left").select(*columns)

        slices = plan_slices(df if source is None else source, self.on, [])
        # Hashes depend on the data type, so cast the lookup's join keys to match the input schema.
        lookup_df = self.table.withColumns(
            {name: col(name).cast(df.schema[name].dataType) for name in self.on}
        )
        n_salts = when(slices.is_cut, slices.most_per_group).otherwise(1)
        # Hashing the partition ID spreads even duplicate rows and, unlike rand(), is retry-safe.
        hash_cols = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, _HASHED_TYPES)
        ]
        salted_df = df.withColumn(
            "_salt", pmod(xxhash64(spark_partition_id(), *hash_cols), n_salts)
        )
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*self.on, "_salt"], "left"
        ).select(*columns)


def skew_safe_left_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table of any size (one row per key) to a DataFrame with skewed keys."""
    return LookupTable(lookup_df, on).attach_to(df)


def _count_at_or_below(sorted_array: Column, size: int, key: Column) -> Column:
    """Count the elements <= ``key`` in an ascending array of length ``size`` by binary search."""
    strides = lit([2**power for power in reversed(range(size.bit_length()))])

    def binary_search(key: Column) -> Column:
        def advance(offset: Column, stride: Column) -> Column:
            candidate = get(sorted_array, offset + stride - 1)
            return offset + when(candidate <= key, stride).otherwise(0)

        return aggregate(strides, lit(0), advance)

    return evaluate_once(key, binary_search)
