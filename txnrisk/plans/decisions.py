"""Accept/reject decisions and score thresholds for the production models in the score log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnrisk.functions.labels import DEFAULT_THRESHOLD
from txnrisk.functions.times import utc_month
from txnrisk.operators import cuts
from txnrisk.operators.decisions import with_decision, swap_sets
from txnrisk.sources.tables import MODEL_SCORES

MODEL_GROUP_KEYS = ["model_name"]


def accept_reject(
    spark: SparkSession, data_dir: str, cut: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the accept/reject decision for each scored payment at the threshold ``cut``."""
    scores_df = MODEL_SCORES.read(spark, data_dir).select(
        "payment_id", "model_name", "score"
    )
    return with_decision(scores_df, cut)


def cut_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute acceptance, fraud and amount metrics at 100 thresholds per model."""
    return cuts.cut_table(
        MODEL_SCORES.read(spark, data_dir), MODEL_GROUP_KEYS, cuts.FINE_BINS
    )


def top_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for each model's five highest thresholds.

    These show the savings from rejecting only the highest-risk payments.
    """
    return cuts.highest_cuts(cut_table(spark, data_dir), MODEL_GROUP_KEYS)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold selected for each model by each of the two policies."""
    best_df = cuts.chosen_cuts(
        cuts.mark_chosen_cuts(cut_table(spark, data_dir), MODEL_GROUP_KEYS)
    )
    return best_df.select(
        "model_name",
        "policy",
        "cut_no",
        "cut",
        "acceptance_rate",
        "accepted_fraud_rate",
        "chargeback_rate",
        "amount_lossed",
        "amount_saved",
    )


def tradeoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute acceptance, chargebacks and savings at 20 thresholds, flagging the selected ones."""
    metrics_df = cuts.cut_table(MODEL_SCORES.read(spark, data_dir), MODEL_GROUP_KEYS)
    return cuts.mark_chosen_cuts(metrics_df, MODEL_GROUP_KEYS).select(
        "model_name",
        "cut_no",
        "cut",
        "acceptance_rate",
        "chargeback_rate",
        "amount_saved",
        "is_max_fraud_rate",
        "is_within_limit",
    )


def best_threshold_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest threshold within the chargeback limit for each model and merchant."""
    group_by = ["model_name", "merchant"]
    scores_df = MODEL_SCORES.read(spark, data_dir).filter(col("merchant").isNotNull())
    return cuts.cut_within_limit(
        cuts.cut_ranges(scores_df, group_by, cuts.FINE_BINS), group_by
    )


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each month's selected threshold meets the chargeback limit the next month."""
    df = MODEL_SCORES.read(spark, data_dir).withColumn(
        "month_start", utc_month("scored_at")
    )
    ranges_df = cuts.cut_ranges(df, [*MODEL_GROUP_KEYS, "month_start"], cuts.FINE_BINS)
    return cuts.backtest_cuts(ranges_df, MODEL_GROUP_KEYS, "month_start")


def model_swap_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the payments and fraud whose decision changes if one model replaces another."""
    return swap_sets(MODEL_SCORES.read(spark, data_dir), "payment_id", "model_name")
