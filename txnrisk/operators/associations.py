"""Pairwise association measures. Each column pair uses only rows where both values are present.

For each measure, all pairs share a single scan and are partially aggregated before the shuffle.
"""

from collections.abc import Callable, Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    covar_pop,
    expr,
    inline,
    ln,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from txnrisk.functions.expressions import large_literal
from txnrisk.functions.numbers import (
    clamp,
    exact_mean,
    exact_variance,
    finite,
    is_constant,
)
from txnrisk.sources.formats import create_small_table
from txnrisk.sources.workspace import materialize

Pairs = Sequence[tuple[str, str]]
ColumnReader = Callable[[str], Column]


def correlations(df: DataFrame, pairs: Pairs) -> DataFrame:
    """Compute the Pearson correlation of each pair, or null if either column is constant."""
    both_vary = ~is_constant("a") & ~is_constant("b")
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    metrics_df = (
        _explode_pairs(df, pairs, finite, finite)
        .groupBy("pair")
        .agg(
            count("*").alias("pair_count"),
            when(both_vary & pearson.isNotNull(), clamp(pearson, -1.0, 1.0)).alias(
                "correlation"
            ),
        )
    )
    return _with_pair_names(metrics_df, pairs, "column_a", "column_b")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every pair of distinct columns, in alphabetical order."""
    return correlations(df, list(combinations(sorted(columns), 2)))


def uncertainty_coefficients(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Theil's U: the fraction of a target column's entropy explained by another column."""
    pairs = list(combinations(columns, 2))
    contingency_df = (
        _explode_pairs(df, pairs, _as_category, _as_category)
        .groupBy("pair", "a", "b")
        .count()
    )
    marginals_df = (
        contingency_df.unpivot(["pair", "count"], ["a", "b"], "side", "category")
        .groupBy("pair", "side", "category")
        .agg(
            F.sum("count").alias("size"),
            F.sum(expr("count * ln(count)")).alias("cell_terms"),
        )
    )

    def sum_for_side(side: str, expression: str) -> Column:
        return expr(f"sum({expression}) FILTER (WHERE side = '{side}')")

    # The entropy of counts c that sum to n is ln(n) - sum(c * ln(c)) / n.
    n = sum_for_side("a", "size")
    entropy = {side: ln(n) - sum_for_side(side, "size * ln(size)") / n for side in "ab"}
    mutual_info = (
        entropy["a"] + entropy["b"] - (ln(n) - sum_for_side("a", "cell_terms") / n)
    )
    coefficients = [
        when(sum_for_side(side, "1") == 1, 1.0)
        .otherwise(clamp(try_divide(mutual_info, entropy[side]), 0.0, 1.0))
        .alias(f"of_{side}")
        for side in "ab"
    ]
    metrics_df = marginals_df.groupBy("pair").agg(n.alias("pair_count"), *coefficients)
    return _with_pair_names(metrics_df, pairs, "a", "b").selectExpr(
        """stack(2, a, b, pair_count, of_a, b, a, pair_count, of_b)
           AS (target_column, given_column, pair_count, uncertainty)"""
    )


def correlation_ratios(
    df: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> DataFrame:
    """Compute correlation ratios (eta): sqrt(between-category variance / total variance)."""
    pairs = list(product(categorical_cols, numeric_cols))
    group_stats_df = (
        _explode_pairs(df, pairs, _as_category, finite)
        .groupBy("pair", "a")
        .agg(
            count("*").alias("size"),
            exact_mean("b").alias("mean"),
            exact_variance("b").alias("variance"),
        )
    )
    # Materialize for two passes: the overall means are needed before deviations can be summed.
    group_stats_df = materialize(group_stats_df)
    size, mean = col("size"), col("mean")
    overall_mean = when(is_constant(mean), F.min(mean)).otherwise(
        F.sum(size * mean) / F.sum(size)
    )
    overall_means_df = group_stats_df.groupBy("pair").agg(overall_mean.alias("overall"))
    ss_between = F.sum(size * F.pow(mean - col("overall"), 2))
    ss_within = F.sum(size * col("variance"))
    metrics_df = (
        group_stats_df.join(broadcast(overall_means_df), "pair")
        .groupBy("pair")
        .agg(
            F.sum(size).alias("pair_count"),
            sqrt(try_divide(ss_between, ss_between + ss_within)).alias(
                "correlation_ratio"
            ),
        )
    )
    return _with_pair_names(metrics_df, pairs, "category_column", "numeric_column")


def _as_category(name: str) -> Column:
    return col(name).cast("string")


def _explode_pairs(
    df: DataFrame, pairs: Pairs, read_a: ColumnReader, read_b: ColumnReader
) -> DataFrame:
    """Explode each row into one row per column ``pair``, dropping any with a null ``a`` or ``b``."""
    a_cols, b_cols = (list(dict.fromkeys(names)) for names in zip(*pairs))
    pair_indices = [
        {"pair": pair_id, "first": a_cols.index(a), "second": b_cols.index(b)}
        for pair_id, (a, b) in enumerate(pairs)
    ]
    arrays_df = df.select(
        array(*map(read_a, a_cols)).alias("firsts"),
        array(*map(read_b, b_cols)).alias("seconds"),
    )
    pairs_literal = large_literal(
        pair_indices, "array<struct<pair int, first int, second int>>"
    )
    return (
        arrays_df.select("*", inline(pairs_literal))
        .selectExpr("pair", "firsts[first] AS a", "seconds[second] AS b")
        .filter("a IS NOT NULL AND b IS NOT NULL")
    )


def _with_pair_names(
    metrics_df: DataFrame, pairs: Pairs, first_col: str, second_col: str
) -> DataFrame:
    """Replace pair IDs with column names, including pairs that have no rows."""
    names_df = create_small_table(
        metrics_df.sparkSession,
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        f"pair int, {first_col} string, {second_col} string",
    )
    joined_df = names_df.join(broadcast(metrics_df), "pair", "left").drop("pair")
    return joined_df.withColumn("pair_count", zeroifnull("pair_count"))
