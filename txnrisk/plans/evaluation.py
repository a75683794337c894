"""Evaluate the production models in the score log on rows with a score and a confirmed label."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, try_divide, when

from txnrisk.columns import LABEL, SCORE
from txnrisk.functions.labels import DEFAULT_THRESHOLD
from txnrisk.functions.numbers import finite
from txnrisk.functions.times import utc_week
from txnrisk.operators.metrics import Evaluation, rank_models
from txnrisk.operators.own_metrics import Metric, rank_by_metrics
from txnrisk.sources.outputs import JobOutput
from txnrisk.sources.tables import MODEL_SCORES

FALSE_ALARM_COST = 5.0


def compare_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by exact ROC AUC, average precision, precision and recall."""
    return rank_models(
        _build_model_evaluation(spark, data_dir).ranking_metrics(), "model_name"
    )


def compare_own_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metrics: Mapping[str, Metric] | None = None,
) -> DataFrame:
    """Rank models by custom ``metrics`` (default: ``money_metrics``) and save the ranking."""
    ranked_df = rank_by_metrics(
        _build_model_evaluation(spark, data_dir), metrics or money_metrics()
    )
    with JobOutput(spark, "metric_comparison", output_dir) as output:
        return output.save("model_comparison", ranked_df)


def money_metrics(
    false_positive_cost: float = FALSE_ALARM_COST,
    label: str = LABEL,
    amount: str = "amount",
) -> dict[str, Metric]:
    """Return metrics for misclassification cost, amount-weighted recall and Brier score."""
    is_fraud = col(label) == 1
    is_rejected = col(SCORE) > DEFAULT_THRESHOLD
    fraud_amount = when(is_fraud, greatest(finite(amount), lit(0.0))).otherwise(0.0)
    cost = (
        when(~is_rejected, fraud_amount)
        .when(~is_fraud, false_positive_cost)
        .otherwise(0.0)
    )
    savings = when(is_rejected, fraud_amount).otherwise(0.0)
    return {
        "cost_per_payment": Metric(avg(cost), higher_is_better=False, uses=[amount]),
        "amount_recall": Metric(
            try_divide(F.sum(savings), F.sum(fraud_amount)), uses=[amount]
        ),
        "brier": Metric(
            avg((col(SCORE) - col(label)) ** 2), higher_is_better=False, uses=[]
        ),
    }


def ranking_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC, average precision and KS for logs too large to rank exactly."""
    return _build_model_evaluation(spark, data_dir).approximate_ranking_metrics()


def weekly_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics per UTC week to show when it needs retraining."""
    scores_df = MODEL_SCORES.read(spark, data_dir).withColumn(
        "week_start", utc_week("scored_at")
    )
    return (
        Evaluation(scores_df, ["model_name", "week_start"])
        .ranking_metrics()
        .selectExpr(
            "model_name",
            "week_start",
            "row_count",
            "fraud_count",
            "auc",
            "aucpr",
            "precision AS fraud_precision",
            "recall AS fraud_recall",
        )
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by true and predicted class."""
    return _build_model_evaluation(spark, data_dir).confusion_matrix()


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support for both classes."""
    return _build_model_evaluation(spark, data_dir).class_report()


def summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, F1, Cohen's kappa and the Matthews correlation coefficient."""
    metrics_df = _build_model_evaluation(spark, data_dir).decision_metrics()
    return metrics_df.select(
        "model_name", "row_count", "accuracy", "f1", "kappa", "mcc"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positive rates at every distinct score."""
    return _build_model_evaluation(spark, data_dir).roc_curve()


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every distinct score."""
    return _build_model_evaluation(spark, data_dir).pr_curve()


def gain_lift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gain, lift and Kolmogorov-Smirnov separation at every distinct score."""
    return _build_model_evaluation(spark, data_dir).gain_curve()


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and the fraction of payments flagged at 100 thresholds."""
    return _build_model_evaluation(spark, data_dir).threshold_sweep()


def calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean score with the observed fraud rate in ten score bins."""
    return _build_model_evaluation(spark, data_dir).calibration()


def _build_model_evaluation(spark: SparkSession, data_dir: str) -> Evaluation:
    return Evaluation(MODEL_SCORES.read(spark, data_dir), ["model_name"])
