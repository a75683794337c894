"""Accept/reject decisions on payments at a single score threshold, and their outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    sort_array,
    struct,
    try_divide,
)

from txnrisk.columns import LABEL, SCORE
from txnrisk.functions.labels import (
    DEFAULT_THRESHOLD,
    count_frauds,
    decision,
    is_labelled,
)
from txnrisk.functions.numbers import finite, sum_where
from txnrisk.operators.cuts import FRAUD_LIMIT


def with_decision(
    scored: DataFrame, cut: float = DEFAULT_THRESHOLD, score: str = SCORE
) -> DataFrame:
    """Add ``decision`` ('accept' or 'reject'). Non-finite scores and their decisions become null."""
    return scored.withColumn(score, finite(score)).withColumn(
        "decision", decision(score, cut)
    )


def decision_totals(
    scored: DataFrame,
    by: Sequence[str],
    cut: float = DEFAULT_THRESHOLD,
    fraud_limit: float = FRAUD_LIMIT,
    score: str = SCORE,
    label: str = LABEL,
    amount: str = "amount",
) -> DataFrame:
    """Aggregate decision counts, chargeback rate and fraud amounts per group at ``cut``.

    Supports both batch and streaming DataFrames.
    """
    is_accepted = finite(score) <= cut
    is_rejected = finite(score) > cut
    is_fraud = col(label) == 1
    has_label = is_labelled(label)
    chargeback_rate = try_divide(
        count_if(is_accepted & is_fraud), count_if(is_accepted & has_label)
    )
    return scored.groupBy(*by).agg(
        count("*").alias("row_count"),
        count_if(is_accepted).alias("accepted_count"),
        count_if(is_rejected).alias("rejected_count"),
        chargeback_rate.alias("chargeback_rate"),
        sum_where(is_accepted & is_fraud, amount).alias("amount_lossed"),
        sum_where(is_rejected & is_fraud, amount).alias("amount_saved"),
        (chargeback_rate > fraud_limit).eqNullSafe(True).alias("over_limit"),
    )


def swap_sets(
    scored: DataFrame,
    payment_key: str,
    model: str,
    cut: float = DEFAULT_THRESHOLD,
    score: str = SCORE,
    label: str = LABEL,
    amount: str = "amount",
) -> DataFrame:
    """Aggregate payment and fraud totals for each model pair and combination of decisions.

    If a model scored a payment more than once, its highest score is used. Payments are
    pre-aggregated by decision pattern, so model pairs are generated per pattern, not per payment.
    """
    decisions = (
        scored.filter(finite(score).isNotNull())
        .groupBy(payment_key, model)
        .agg(
            decision(F.max(score), cut).alias("decision"),
            (count_frauds(label) > 0).alias("fraud"),
            F.max(finite(amount)).alias("paid"),
        )
    )
    model_decision = struct(col(model).alias("model"), "decision")
    patterns = (
        decisions.groupBy(payment_key)
        .agg(
            sort_array(collect_list(model_decision)).alias("pattern"),
            F.max("fraud").alias("fraud"),
            F.max("paid").alias("paid"),
        )
        .groupBy("pattern")
        .agg(
            count("*").alias("payment_count"),
            count_if("fraud").alias("fraud_count"),
            sum_where(col("fraud"), "paid").alias("fraud_amount"),
        )
    )
    sum_columns = ["payment_count", "fraud_count", "fraud_amount"]
    return (
        patterns.selectExpr("*", "posexplode(pattern) AS (place, a)")
        .selectExpr("*", "explode(slice(pattern, place + 2, size(pattern))) AS b")
        .groupBy(
            col("a.model").alias("model_a"),
            col("b.model").alias("model_b"),
            col("a.decision").alias("decision_a"),
            col("b.decision").alias("decision_b"),
        )
        .agg(*[F.sum(name).alias(name) for name in sum_columns])
    )
