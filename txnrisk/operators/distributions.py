"""Violin plot statistics: quartiles, whiskers and kernel density estimates per group.

Grouping keys can be high-cardinality and heavily skewed, so values are pre-aggregated into counts
before the shuffle, and group statistics are joined back with a skew-safe lookup.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    explode,
    floor,
    lit,
    rint,
    sequence,
    stddev_samp,
    when,
)

from txnrisk.columns import LABEL
from txnrisk.functions.labels import is_labelled
from txnrisk.functions.numbers import clamp, is_constant
from txnrisk.functions.stacking import stack_numbers
from txnrisk.operators.quantiles import group_percentiles
from txnrisk.operators.skew import LookupTable, skew_safe_left_join
from txnrisk.sources.workspace import materialize

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5

GRID_POINTS = 100
# The grid extends this many bandwidths beyond the smallest and largest value.
GRID_MARGIN = 2
MIN_DEVIATION = 1e-6
MIN_DENSITY = 1e-30
# Beyond this many bandwidths the Gaussian kernel underflows to 0 in double precision.
KERNEL_CUTOFF = 39
# Binning values at this resolution changes a curve by less than 1% of its height.
CELLS_PER_BANDWIDTH = 32


def unpivot_labelled_features(
    df: DataFrame, features: Sequence[str], category: str, label: str = LABEL
) -> DataFrame:
    """Unpivot features to one row per finite ``value``, keeping labelled rows with a category."""
    labelled = df.filter(is_labelled(label))
    values = stack_numbers(labelled, features, "feature_name", [category, label])
    return values.select("feature_name", category, label, "value").dropna()


def box_statistics(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact quartiles and whiskers (extremes within 1.5 IQR of Q1 and Q3) per group."""
    counts = materialize(values.groupBy(*by, "value").count())
    with_quartiles = skew_safe_left_join(
        counts, group_percentiles(counts, by, QUARTILES), by
    )
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    max_whisker_length = (q3 - q1) * WHISKER_IQR_MULTIPLIER
    return with_quartiles.groupBy(*by, "value_count", *QUARTILES).agg(
        F.min(when(value >= q1 - max_whisker_length, value)).alias("whisker_low"),
        F.max(when(value <= q3 + max_whisker_length, value)).alias("whisker_high"),
    )


def density_curves(
    values: DataFrame,
    by: Sequence[str],
    num_points: int = GRID_POINTS,
    approximate: bool = False,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per group on an evenly spaced grid.

    Uses Scott's rule for the bandwidth and omits groups with zero or negligible variance. The
    exact method evaluates each distinct value's kernel at every grid point within the cutoff. With
    ``approximate``, values are first binned and replaced by their bin's mean, which makes the cost
    of kernel evaluation independent of the row count.
    """
    values = materialize(values.select(*by, "value"))
    grids = LookupTable(_build_grids(values, by, num_points), by)
    value = col("value")
    if approximate:
        bin_no = floor((value - col("start")) / col("bandwidth") * CELLS_PER_BANDWIDTH)
        binned = grids.attach_to(values).groupBy(*by, bin_no.alias("cell"))
        counts = binned.agg(avg(value).alias("value"), count("*").alias("count"))
    else:
        counts = values.groupBy(*by, value).count()
    weighted = grids.attach_to(counts, source=values).filter(
        col("bandwidth").isNotNull()
    )

    def get_grid_index(bandwidth_offset: int) -> Column:
        x = value + col("bandwidth") * bandwidth_offset
        return clamp(rint((x - col("start")) / col("step")), 0, num_points - 1).cast(
            "int"
        )

    grid_value = col("start") + col("point_no") * col("step")
    support_indices = sequence(
        get_grid_index(-KERNEL_CUTOFF), get_grid_index(KERNEL_CUTOFF)
    )
    offset = (grid_value - value) / col("bandwidth")
    kernel_sums = (
        weighted.withColumn("point_no", explode(support_indices))
        .groupBy(*by, "point_no")
        .agg(F.sum(col("count") * exp(offset * offset / -2)).alias("mass"))
    )
    density = col("mass") / (col("size") * col("bandwidth") * math.sqrt(2 * math.pi))
    return (
        grids.table.withColumn(
            "point_no", explode(sequence(lit(0), lit(num_points - 1)))
        )
        .join(kernel_sums.hint("merge"), [*by, "point_no"], "left")
        .select(
            *by,
            "point_no",
            "bandwidth",
            grid_value.alias("grid_value"),
            when(density >= MIN_DENSITY, density).otherwise(0.0).alias("density"),
        )
    )


def _build_grids(values: DataFrame, by: Sequence[str], num_points: int) -> DataFrame:
    """Compute each group's ``size``, ``bandwidth``, grid ``start`` and grid ``step``."""
    stddev = when(~is_constant("value"), stddev_samp("value"))
    bandwidth = when(stddev >= MIN_DEVIATION, stddev * F.pow(count("*"), -0.2))
    start = F.min("value") - bandwidth * GRID_MARGIN
    end = F.max("value") + bandwidth * GRID_MARGIN
    return (
        values.groupBy(*by)
        .agg(
            count("*").alias("size"),
            bandwidth.alias("bandwidth"),
            start.alias("start"),
            ((end - start) / (num_points - 1)).alias("step"),
        )
        .filter(col("bandwidth").isNotNull())
    )
