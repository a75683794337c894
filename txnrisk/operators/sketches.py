"""Approximate quantiles from KLL sketches (Karnin, Lang and Liberty, 2016)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from txnrisk.functions.expressions import large_literal

# A sketch of this size takes up to 400 kB and has a normalised rank error below 0.04% at 99%
# confidence.
SKETCH_SIZE = 8_192
MERGE_GROUPS = 512


def sketch_quantiles(
    df: DataFrame,
    value_cols: Sequence[Column],
    probabilities: Sequence[float],
    group_cols: Sequence[str] = (),
    merge_groups: int = MERGE_GROUPS,
) -> DataFrame:
    """Estimate quantiles of ``value_cols``, which must contain finite doubles or nulls.

    Returns one row per group and column index (``place``), with the exact ``value_count``, minimum
    (``low``) and maximum (``high``), and the ``quantiles`` at ``probabilities`` (null if there are
    no values). Each task sketches its own partition. The sketches are first merged into
    ``merge_groups`` groups so that no single reducer receives them all. KLL sketches are
    non-deterministic: materialize or collect the result before reusing it.
    """
    indices = range(len(value_cols))
    ranks = large_literal(list(probabilities), "array<double>")
    partial_aggs, final_aggs = [], []
    for i in indices:
        value_col = f"_value{i}"
        sketch_col = f"_sketch{i}"
        count = F.sum(f"_count{i}")
        partial_aggs += [
            F.count(value_col).alias(f"_count{i}"),
            F.min(value_col).alias(f"_low{i}"),
            F.max(value_col).alias(f"_high{i}"),
            kll_sketch_agg_double(value_col, SKETCH_SIZE).alias(sketch_col),
        ]
        merged = kll_merge_agg_double(sketch_col, SKETCH_SIZE)
        quantiles = kll_sketch_get_quantile_double(merged, ranks)
        final_aggs.append(
            struct(
                lit(i).alias("place"),
                zeroifnull(count).alias("value_count"),
                F.min(f"_low{i}").alias("low"),
                F.max(f"_high{i}").alias("high"),
                when(count > 0, quantiles).alias("quantiles"),
            )
        )
    merge_group_id = pmod(spark_partition_id(), lit(merge_groups)).alias("_tasks")
    return (
        df.select(
            *group_cols,
            *[col.alias(f"_value{i}") for i, col in zip(indices, value_cols)],
        )
        .select("*", merge_group_id)
        .groupBy(*group_cols, "_tasks")
        .agg(*partial_aggs)
        .groupBy(*group_cols)
        .agg(array(*final_aggs).alias("_sketched"))
        .select(*group_cols, inline("_sketched"))
    )
