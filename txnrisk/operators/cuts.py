"""Fraud losses and savings per score threshold (cut), and threshold selection.

Cut ``i`` of ``bins`` has the threshold ``i * (1 / bins)``. Scores at or below the threshold are
accepted and higher scores are rejected; unscored rows count as neither. Each row is counted once,
in the bucket of the lowest cut that accepts it, and per-cut totals are cumulative sums over the
buckets. The per-row cost is therefore independent of the number of cuts, and no window here covers
more than ``bins + 1`` rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    inline_outer,
    lag,
    lead,
    lit,
    rint,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    year,
    zeroifnull,
)

from txnrisk.columns import LABEL, SCORE
from txnrisk.functions.labels import is_labelled
from txnrisk.functions.numbers import clamp, finite, ratio_or_zero, sum_where

DEFAULT_BINS = 20
FINE_BINS = 100
FRAUD_LIMIT = 0.012

MAX_FRAUD_RATE = "max_fraud_rate"
WITHIN_LIMIT = "within_limit"
POLICIES = (MAX_FRAUD_RATE, WITHIN_LIMIT)

MEASURES = (
    "acceptance_rate",
    "number_of_fraud_accepted",
    "number_of_fraud_rejected",
    "accepted_fraud_rate",
    "rejected_fraud_rate",
    "chargeback_rate",
    "amount_lossed",
    "amount_saved",
)
OUTCOME_COLUMNS = (
    "acceptance_rate",
    "chargeback_rate",
    "amount_lossed",
    "amount_saved",
)


def cut_ranges(
    scored: DataFrame,
    by: Sequence[str] = (),
    bins: int = DEFAULT_BINS,
    score: str = SCORE,
    label: str = LABEL,
    amount: str = "amount",
) -> DataFrame:
    """Return a compact cut table with one row per range of cuts that accept the same rows.

    Each range spans ``first_cut_no`` to ``cut_no``. Small groups have few ranges, so prefer this
    form for high-cardinality grouping keys. The output contains the measures, the group's
    ``row_count``, and the ``accepted`` and ``rejected`` counts.
    """
    finite_score = finite(score)
    is_fraud = col(label) == 1
    has_score = finite_score.isNotNull()
    buckets = scored.groupBy(
        *by, _first_accepting_cut(finite_score, bins).alias("bucket")
    ).agg(
        F.count("*").alias("rows"),
        F.count(finite_score).alias("scored"),
        count_if(has_score & is_labelled(label)).alias("labelled"),
        count_if(has_score & is_fraud).alias("frauds"),
        sum_where(has_score & is_fraud, amount).alias("money"),
    )
    window = Window.partitionBy(*by).orderBy("bucket")
    buckets = _add_missing_zero_buckets(buckets, by, window)

    def sum_accepted(name: str) -> Column:
        return F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def sum_rejected(name: str) -> Column:
        return zeroifnull(
            F.sum(name).over(window.rowsBetween(1, Window.unboundedFollowing))
        )

    row_count = sum_accepted("rows") + sum_rejected("rows")
    cut_no = lead("bucket", 1, bins).over(window) - 1
    columns = {
        "row_count": row_count,
        "first_cut_no": col("bucket"),
        "cut_no": cut_no,
        "cut": _cut_threshold(cut_no, bins),
        "accepted": sum_accepted("scored"),
        "rejected": sum_rejected("scored"),
        "acceptance_rate": sum_accepted("scored") / row_count * 100,
        "number_of_fraud_accepted": sum_accepted("frauds"),
        "number_of_fraud_rejected": sum_rejected("frauds"),
        "accepted_fraud_rate": ratio_or_zero(
            sum_accepted("frauds"), sum_accepted("scored")
        )
        * 100,
        "rejected_fraud_rate": ratio_or_zero(
            sum_rejected("frauds"), sum_rejected("scored")
        )
        * 100,
        "chargeback_rate": try_divide(sum_accepted("frauds"), sum_accepted("labelled")),
        "amount_lossed": sum_accepted("money"),
        "amount_saved": sum_rejected("money"),
    }
    ranges = buckets.select(
        *by, *[column.alias(name) for name, column in columns.items()]
    )
    return ranges.filter(col("first_cut_no") < bins)


def expand_cut_ranges(ranges: DataFrame, bins: int) -> DataFrame:
    """Expand ``cut_ranges`` to one row per cut."""
    expanded = ranges.withColumn("cut_no", explode(sequence("first_cut_no", "cut_no")))
    return expanded.withColumn("cut", _cut_threshold(col("cut_no"), bins))


def cut_table(
    scored: DataFrame,
    by: Sequence[str] = (),
    bins: int = DEFAULT_BINS,
    score: str = SCORE,
    label: str = LABEL,
    amount: str = "amount",
) -> DataFrame:
    """Compute the acceptance rate and the fraud counts, rates and amounts per group and cut.

    Rates are percentages, except ``chargeback_rate``: the fraction of frauds among the accepted
    rows that have a label. ``amount_lossed`` and ``amount_saved`` sum accepted and rejected frauds.
    """
    ranges = cut_ranges(scored, by, bins, score, label, amount)
    return expand_cut_ranges(ranges, bins).select(*by, "cut_no", "cut", *MEASURES)


def highest_cuts(cuts: DataFrame, by: Sequence[str] = (), count: int = 5) -> DataFrame:
    """Return the ``count`` highest cuts in each group."""
    rank = row_number().over(Window.partitionBy(*by).orderBy(desc("cut_no")))
    return cuts.withColumn("_place", rank).filter(col("_place") <= count).drop("_place")


def mark_chosen_cuts(
    cuts: DataFrame, by: Sequence[str] = (), fraud_limit: float = FRAUD_LIMIT
) -> DataFrame:
    """Add a boolean column per policy that flags its selected cut in each group, if any qualifies.

    ``is_within_limit`` flags the recommended cut: the highest one with a chargeback rate at or
    below ``fraud_limit``. ``is_max_fraud_rate`` flags the worst case: the cut with the highest
    ``accepted_fraud_rate``, provided that percentage is at least ``fraud_limit`` (compared without
    converting the limit to a percentage). Ties go to the highest cut.
    """
    window = Window.partitionBy(*by)
    cut_no = col("cut_no")
    rate = col("accepted_fraud_rate")
    worst_cut = F.max(when(rate >= fraud_limit, struct(rate, cut_no))).over(window)[
        "cut_no"
    ]
    within_limit_cut = F.max(when(col("chargeback_rate") <= fraud_limit, cut_no)).over(
        window
    )
    return cuts.withColumns(
        {
            f"is_{MAX_FRAUD_RATE}": cut_no.eqNullSafe(worst_cut),
            f"is_{WITHIN_LIMIT}": cut_no.eqNullSafe(within_limit_cut),
        }
    )


def chosen_cuts(marked_cuts: DataFrame) -> DataFrame:
    """Return one row per flagged cut and ``policy`` that selected it."""
    flags = [f"is_{policy}" for policy in POLICIES]
    policies = array(
        *[when(col(flag), policy) for flag, policy in zip(flags, POLICIES)]
    )
    return (
        marked_cuts.withColumn("policy", explode(policies))
        .dropna(subset="policy")
        .drop(*flags)
    )


def cut_within_limit(
    ranges: DataFrame, by: Sequence[str], fraud_limit: float = FRAUD_LIMIT
) -> DataFrame:
    """Return each group's highest cut within the limit, with null measures if none qualifies."""
    outcome = struct("cut_no", "cut", *OUTCOME_COLUMNS)
    highest = F.max(when(col("chargeback_rate") <= fraud_limit, outcome))
    chosen = ranges.groupBy(*by).agg(
        F.max("row_count").alias("row_count"), highest.alias("chosen")
    )
    return chosen.select(*by, "row_count", "chosen.*")


def backtest_cuts(
    ranges: DataFrame, by: Sequence[str], month: str, fraud_limit: float = FRAUD_LIMIT
) -> DataFrame:
    """Evaluate each month at the previous calendar month's highest cut within the limit.

    ``ranges`` is the output of ``cut_ranges`` per group and ``month``, a date column truncated to
    the first day of the month.
    """
    month_index = year(month) * 12 + F.month(month)
    prev_month = Window.partitionBy(*by).orderBy(month_index).rangeBetween(-1, -1)
    within_limit = col("chargeback_rate") <= fraud_limit
    planned = ranges.withColumn(
        "planned", F.max(when(within_limit, col("cut_no"))).over(prev_month)
    )
    outcome = struct(
        col("planned").alias("cut_no"),
        *OUTCOME_COLUMNS,
        within_limit.alias("limit_held"),
    )
    contains_planned_cut = col("planned").between(col("first_cut_no"), col("cut_no"))
    return (
        planned.groupBy(*by, month, "row_count")
        .agg(F.max(when(contains_planned_cut, outcome)).alias("outcome"))
        .select(*by, month, "row_count", "outcome.*")
    )


def _add_missing_zero_buckets(
    buckets: DataFrame, by: Sequence[str], window: WindowSpec
) -> DataFrame:
    """Add an empty bucket 0 to each group that lacks one, to cover cuts that accept no rows."""
    fields = [name for name in buckets.columns if name not in by]
    current = struct(*fields)
    empty = struct(*[lit(0).alias(name) for name in fields])
    needs_zero_bucket = lag("bucket").over(window).isNull() & (col("bucket") > 0)
    bucket_array = when(needs_zero_bucket, array(empty, current)).otherwise(
        array(current)
    )
    return buckets.select(*by, bucket_array.alias("_buckets")).select(
        *by, inline_outer("_buckets")
    )


def _cut_threshold(cut_no: Column, bins: int) -> Column:
    return cut_no * (1.0 / bins)


def _first_accepting_cut(score: Column, bins: int) -> Column:
    """Return the lowest accepting cut's index, or ``bins`` for a null or always-rejected score."""
    nearest = clamp(rint(score * bins), 0, bins - 1).cast("int")
    return when(score <= _cut_threshold(nearest, bins), nearest).otherwise(nearest + 1)
