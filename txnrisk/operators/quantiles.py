"""Distributed exact percentiles that avoid collecting a whole column or group in one task.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module counts
each distinct value, computes cumulative counts slice by slice, and keeps only the target ranks.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    percentile_approx,
    posexplode,
    when,
)

from txnrisk.functions.expressions import large_literal
from txnrisk.functions.numbers import finite
from txnrisk.operators.skew import Slices, min_slice_rows, running_totals
from txnrisk.sources.workspace import materialize

# Percentiles of the sample have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000

# Maximum denominator when converting a probability that is not already a Fraction.
MAX_SHARE_DENOMINATOR = 100_000

# For large columns, candidate ranges are first estimated from a bounded sample, summarised in
# SAMPLE_STEPS equal quantile steps. Each range extends RANGE_STANDARD_ERRORS standard errors to
# either side of its target rank.
MAX_SAMPLE_ROWS = 4_000_000
SAMPLE_STEPS = 2_000
RANGE_STANDARD_ERRORS = 5

Range = tuple[float, float]
UNBOUNDED_RANGE = (-math.inf, math.inf)


def group_percentiles(
    counts: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute percentiles for any number of groups from the ``count`` of each distinct ``value``.

    Returns ``value_count`` and a column per entry ``p`` of ``probabilities``, interpolated linearly
    at the sorted position ``p * (value_count - 1)``.
    """
    fractions = [_to_fraction(p) for p in probabilities.values()]
    percentiles = []
    for index, (name, p) in enumerate(zip(probabilities, fractions)):
        below = col("below")[index]
        above = col("above")[index]
        remainder = (col("value_count") - 1) * p.numerator % p.denominator
        percentiles.append(
            (below + (above - below) * (remainder / p.denominator)).alias(name)
        )
    return _bracketing_values(counts, group_cols, fractions).select(
        *group_cols, "value_count", *percentiles
    )


def column_percentiles(
    df: DataFrame, names: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Return interpolated percentiles of each column's finite values; omit columns with none."""
    fractions = [_to_fraction(p) for p in probabilities]
    columns = {name: finite(name) for name in names}
    percentiles = {}
    for name, brackets in _column_bracketing_values(df, columns, fractions).items():
        weights = [float(p * (brackets.value_count - 1) % 1) for p in fractions]
        percentiles[name] = [
            below + (above - below) * weight if weight else below
            for weight, below, above in zip(weights, brackets.below, brackets.above)
        ]
    return percentiles


def split_points(
    df: DataFrame,
    columns: Mapping[str, Column],
    probabilities: Sequence[float],
    row_count: int | None = None,
) -> dict[str, list]:
    """For each probability p < 1, return the value at 0-based rank ``floor(p * n)`` of n values.

    The columns must be all doubles or all integers. Columns with no values are omitted.
    Pass ``row_count``, if known, to avoid a count.
    """
    fractions = [_to_fraction(p) for p in probabilities]
    splits = {}
    for name, brackets in _column_bracketing_values(
        df, columns, fractions, row_count
    ).items():
        count = brackets.value_count
        splits[name] = [
            below if math.floor(p * count) == math.floor(p * (count - 1)) else above
            for p, below, above in zip(fractions, brackets.below, brackets.above)
        ]
    return splits


def _to_fraction(share: float) -> Fraction:
    """Convert a probability to a Fraction so that ranks are computed with integer arithmetic."""
    if not 0 <= share <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {share}")
    return (
        share
        if isinstance(share, Fraction)
        else Fraction(share).limit_denominator(MAX_SHARE_DENOMINATOR)
    )


def _bracketing_values(
    counts: DataFrame,
    group_cols: Sequence[str],
    probabilities: Sequence[Fraction],
    slices: Slices | None = None,
) -> DataFrame:
    """Return the values at rank ``floor(p * (n - 1))`` and the next, per group and probability."""

    def multiply_sql(share: Fraction) -> str:
        # Use a decimal literal for a large numerator so its product with a count cannot overflow.
        suffix = "BD" if share.numerator > MAX_SHARE_DENOMINATOR else ""
        return f"* {share.numerator}{suffix} div {share.denominator}"

    def values_at(offset: int) -> Column:
        max_rank = "(count_total - 1)"
        ranks = [f"{max_rank} {multiply_sql(p)} + {offset}" for p in probabilities]
        values = [
            f"min(if(count_so_far > least({rank}, {max_rank}), value, NULL))"
            for rank in ranks
        ]
        return expr(f"array({', '.join(values)})")

    return (
        running_totals(counts, group_cols, ["value"], ["count"], slices)
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("value_count"),
            values_at(0).alias("below"),
            values_at(1).alias("above"),
        )
    )


def _column_bracketing_values(
    df: DataFrame,
    columns: Mapping[str, Column],
    probabilities: Sequence[Fraction],
    row_count: int | None = None,
) -> dict[str, Row]:
    """Compute ``_bracketing_values`` per column, shuffling only values near the target ranks.

    A sample gives a narrow candidate range for each rank (Floyd and Rivest, 1975). Values outside
    the ranges are clamped to a range boundary, so partial aggregation collapses them before the
    shuffle. Clamping preserves order, so a result strictly inside a range is exact. A result on a
    boundary means the sample was unrepresentative, and the column falls back to a full ranking.
    """
    row_count = df.count() if row_count is None else row_count

    def unpivot(df: DataFrame) -> DataFrame:
        values = posexplode(array(*columns.values())).alias("place", "value")
        return df.select(values).filter("value IS NOT NULL")

    def collect_brackets(
        values: DataFrame, unclamped_fraction: float
    ) -> dict[int, Row]:
        counts, slices = values.groupBy("place", "value").count(), Slices.none()
        if row_count * unclamped_fraction > min_slice_rows(df.sparkSession):
            counts, slices = materialize(counts), None
        return {
            r.place: r
            for r in _bracketing_values(
                counts, ["place"], probabilities, slices
            ).collect()
        }

    values = unpivot(df)
    if row_count <= min_slice_rows(df.sparkSession):
        brackets = collect_brackets(values, 1)
    else:
        sample_size = min(8 * row_count ** (2 / 3), MAX_SAMPLE_ROWS, row_count)
        ranges, max_in_range = _estimate_candidate_ranges(
            unpivot(df.sample(sample_size / row_count, 0)), probabilities
        )
        ranges = [
            ranges.get(col_idx, [UNBOUNDED_RANGE] * len(probabilities))
            for col_idx in range(len(columns))
        ]
        brackets = collect_brackets(
            _clamp_to_ranges(values, ranges), max_in_range / sample_size
        )
        fallback_indices = {
            col_idx
            for col_idx, row in brackets.items()
            for value in row.below + row.above
            if not any(low < value < high for low, high in ranges[col_idx])
        }
        if fallback_indices:
            brackets |= collect_brackets(
                values.filter(col("place").isin(fallback_indices)), 1
            )
    return {
        name: brackets[col_idx]
        for col_idx, name in enumerate(columns)
        if col_idx in brackets
    }


def _estimate_candidate_ranges(
    sample: DataFrame, probabilities: Sequence[Fraction]
) -> tuple[dict[int, list[Range]], float]:
    """Estimate each column's open ranges, ascending, and the largest in-range sample count."""
    grid = large_literal(
        [step / SAMPLE_STEPS for step in range(SAMPLE_STEPS + 1)], "array<double>"
    )
    sketch = percentile_approx(col("value").cast("double"), grid, SKETCH_ACCURACY)
    ranges, max_in_range = {}, 0.0
    for col_idx, size, quantiles in (
        sample.groupBy("place").agg(F.count("*"), sketch).collect()
    ):
        ranges[col_idx], in_range_count = [], 0.0
        for p in sorted(probabilities):
            margin = RANGE_STANDARD_ERRORS * (1 / size + math.sqrt(p * (1 - p) / size))
            low_idx = math.floor((p - margin) * SAMPLE_STEPS)
            high_idx = math.ceil((p + margin) * SAMPLE_STEPS)
            low = _nudge_bound(quantiles[low_idx], -1) if low_idx > 0 else -math.inf
            high = (
                _nudge_bound(quantiles[high_idx], 1)
                if high_idx < SAMPLE_STEPS
                else math.inf
            )
            ranges[col_idx].append((low, high))
            in_range_count += size * (high_idx - low_idx) / SAMPLE_STEPS
        max_in_range = max(max_in_range, in_range_count)
    return ranges, max_in_range


def _nudge_bound(value: float, direction: int) -> float:
    """Shift ``value`` by two ULPs, past any large integer that rounds to it."""
    return value + direction * 2 * math.ulp(value)


def _clamp_to_ranges(values: DataFrame, ranges: Sequence[Sequence[Range]]) -> DataFrame:
    """Clamp each value outside its column's ranges to the boundary of an adjacent range."""
    is_integral = dict(values.dtypes)["value"] != "double"

    def lookup_bound(bounds: Sequence[float], round_fn) -> Column:
        if is_integral:
            bounds = [
                round_fn(min(max(bound, -(2**63)), 2**63 - 1)) for bound in bounds
            ]
        return large_literal(
            list(bounds), f"array<{'bigint' if is_integral else 'double'}>"
        )[col("place")]

    value = col("value")
    clamped = lookup_bound([intervals[-1][1] for intervals in ranges], math.ceil)
    for intervals in reversed(list(zip(*ranges))):
        lows, highs = zip(*intervals)
        lower_clamped = greatest(value, lookup_bound(lows, math.floor))
        clamped = when(value < lookup_bound(highs, math.ceil), lower_clamped).otherwise(
            clamped
        )
    return values.withColumn("value", clamped)
