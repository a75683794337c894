"""Fraud score evaluation: ranking metrics, curves, confusion counts and calibration."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    desc_nulls_last,
    expr,
    isnull,
    lit,
    rint,
    row_number,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from txnrisk.columns import LABEL, SCORE
from txnrisk.functions.labels import (
    DEFAULT_THRESHOLD,
    count_frauds,
    count_legits,
    is_labelled,
)
from txnrisk.functions.numbers import finite, ratio_or_zero
from txnrisk.operators.cuts import FINE_BINS, cut_ranges, expand_cut_ranges
from txnrisk.operators.sketches import sketch_quantiles
from txnrisk.operators.skew import (
    Slices,
    skew_safe_left_join,
    plan_slices,
    running_totals,
)
from txnrisk.sources.workspace import materialize

COMPARISON_METRICS = ("auc", "aucpr", "precision", "recall")
CALIBRATION_BINS = 10

# The approximate metrics split each group's fraud scores into this many quantile bins.
APPROXIMATE_STEPS = 1_000

# SQL expressions evaluated per threshold on the cumulative counts in ``Evaluation.ladder``.
_PREDICTED_POSITIVES = "(frauds_so_far + legits_so_far)"
_TRUE_POSITIVE_RATE = "try_divide(frauds_so_far, frauds_total)"
_FALSE_POSITIVE_RATE = "try_divide(legits_so_far, legits_total)"
_KS_GAP = f"abs({_TRUE_POSITIVE_RATE} - {_FALSE_POSITIVE_RATE})"


class Evaluation:
    """Classification metrics per ``by`` group, over rows with a finite score and a 0 or 1 label.

    A score above ``cut`` predicts fraud. Precision, recall, F1 and MCC are 0 when their denominator
    is 0; a ranking metric is null when a class it requires is absent.
    """

    def __init__(
        self,
        scored: DataFrame,
        by: Sequence[str] = (),
        score: str = SCORE,
        label: str = LABEL,
        cut: float = DEFAULT_THRESHOLD,
    ):
        self.by = list(by)
        self.label = label
        self.cut = cut
        self._scored = scored
        self.usable_rows = valid_df = scored.filter(
            is_labelled(label) & finite(score).isNotNull()
        )
        self._rows = valid_df.select(
            *by, col(label).cast("int"), finite(score).alias(SCORE)
        )

    @cached_property
    def ladder(self) -> DataFrame:
        """Exact cumulative class counts, with one row per group and distinct score (``threshold``).

        ``frauds`` and ``legits`` count rows with exactly that score. The ``_so_far`` columns count
        rows at or above it, and the ``_total`` columns count rows across the whole group.
        """
        with_sort_key = self._rows.withColumn("_depth", -col(SCORE))
        # An upper bound is sufficient, and counting the unfiltered table reads no columns.
        slices = plan_slices(
            with_sort_key, self.by, ["_depth"], row_count=self._scored.count()
        )
        return self._climb(with_sort_key, slices)

    def with_stored_ladder(self) -> "Evaluation":
        """Materialize the cumulative counts for reuse across multiple curves and metrics."""
        self.ladder = materialize(self.ladder)
        return self

    def ranking_metrics(self) -> DataFrame:
        """Compute ROC AUC, average precision (``aucpr``), ``ks`` and all ``decision_metrics``."""
        is_flagged = col("threshold") > self.cut
        confusion_aggs = {
            name: F.sum(when(condition, col(count_column)).otherwise(0))
            for name, condition, count_column in (
                ("tp", is_flagged, "frauds"),
                ("fp", is_flagged, "legits"),
                ("fn", ~is_flagged, "frauds"),
                ("tn", ~is_flagged, "legits"),
            )
        }
        ranking_aggs = _ranking_aggregates()
        totals = self.ladder.groupBy(*self.by).agg(
            *_alias_columns(confusion_aggs | ranking_aggs)
        )
        return totals.select(
            *self.by, *_alias_columns(_decision_metrics()), *ranking_aggs
        )

    def approximate_ranking_metrics(self, steps: int = APPROXIMATE_STEPS) -> DataFrame:
        """Approximate ``auc``, ``aucpr`` and ``ks`` in two scans with minimal shuffling.

        Scores are binned by the quantiles of their group's fraud scores, and scores equal to a bin
        edge get a separate bin. A bin with multiple distinct scores therefore holds about
        ``1 / steps`` of the group's frauds, which bounds the error in ``auc`` and ``ks``.
        """
        probabilities = [step / steps for step in range(steps + 1)]
        # Hash the grouping columns into a null-safe join key.
        group_hash = xxhash64(lit(0), *self.by, *map(isnull, self.by))
        df = self._rows.withColumn("_group", group_hash)
        frauds = df.filter(col(self.label) == 1)
        quantiles = sketch_quantiles(frauds, [col(SCORE)], probabilities, ["_group"])
        bin_edges = quantiles.selectExpr("_group", "quantiles AS _edges")
        df = skew_safe_left_join(df, bin_edges, ["_group"]).withColumn("_below", lit(0))
        # Unroll the binary search so that it stays within whole-stage codegen.
        for stride in (2**power for power in reversed(range((steps + 1).bit_length()))):
            increment = f"if(get(_edges, _below + {stride - 1}) < {SCORE}, {stride}, 0)"
            df = df.withColumn("_below", expr(f"_below + {increment}"))
        bin_no = expr(f"2 * _below + int(get(_edges, _below) <=> {SCORE})")
        cumulative_counts = self._climb(df.withColumn("_depth", -bin_no), Slices.none())
        count_aggs = {
            "row_count": expr("sum(frauds + legits)"),
            "fraud_count": F.sum("frauds"),
        }
        return cumulative_counts.groupBy(*self.by).agg(
            *_alias_columns(count_aggs | _ranking_aggregates())
        )

    def roc_curve(self) -> DataFrame:
        return self.ladder.selectExpr(
            *self.by,
            "threshold",
            "frauds_so_far AS true_positives",
            "legits_so_far AS false_positives",
            f"{_TRUE_POSITIVE_RATE} AS true_positive_rate",
            f"{_FALSE_POSITIVE_RATE} AS false_positive_rate",
        )

    def pr_curve(self) -> DataFrame:
        return self.ladder.selectExpr(
            *self.by,
            "threshold",
            f"{_PREDICTED_POSITIVES} AS flagged_count",
            f"frauds_so_far / {_PREDICTED_POSITIVES} AS fraud_precision",
            f"coalesce({_TRUE_POSITIVE_RATE}, 0) AS fraud_recall",
        )

    def gain_curve(self) -> DataFrame:
        """Compute cumulative gain, lift, the Kolmogorov-Smirnov gap and its maximum per group."""
        flagged_share = f"({_PREDICTED_POSITIVES} / (frauds_total + legits_total))"
        curve = self.ladder.selectExpr(
            *self.by,
            "threshold",
            f"{flagged_share} AS flagged_share",
            f"{_TRUE_POSITIVE_RATE} AS gain",
            f"{_TRUE_POSITIVE_RATE} / {flagged_share} AS lift",
            f"{_KS_GAP} AS ks_gap",
        )
        curve = materialize(curve)
        ks_statistics = curve.groupBy(*self.by).agg(F.max("ks_gap").alias("ks"))
        if not self.by:
            return curve.withColumn("ks", ks_statistics.scalar())
        return skew_safe_left_join(curve, ks_statistics, self.by)

    def decision_metrics(self) -> DataFrame:
        """Compute counts, accuracy, precision, recall, F1, Cohen's kappa and Matthews correlation."""
        return self.confusion_counts().select(
            *self.by, *_alias_columns(_decision_metrics())
        )

    def confusion_counts(self) -> DataFrame:
        """Count true and false positives and negatives as ``tp``, ``fp``, ``fn`` and ``tn``."""
        is_flagged = col(SCORE) > self.cut
        is_fraud = col(self.label) == 1
        return self._rows.groupBy(*self.by).agg(
            count_if(is_flagged & is_fraud).alias("tp"),
            count_if(is_flagged & ~is_fraud).alias("fp"),
            count_if(~is_flagged & is_fraud).alias("fn"),
            count_if(~is_flagged & ~is_fraud).alias("tn"),
        )

    def confusion_matrix(self) -> DataFrame:
        return self.confusion_counts().selectExpr(
            *self.by,
            f"""stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp)
                AS (`{self.label}`, prediction, row_count)""",
        )

    def class_report(self) -> DataFrame:
        """Compute precision, recall, F1 and support, treating each class in turn as positive."""
        class_counts = self.confusion_counts().selectExpr(
            *self.by,
            f"stack(2, 0, tn, fn, fp, 1, tp, fp, fn) AS (`{self.label}`, hits, mistaken, missed)",
        )
        tp = col("hits")
        fp = col("mistaken")
        fn = col("missed")
        precision, recall, f1 = _precision_recall_f1(tp, fp, fn)
        return class_counts.select(
            *self.by,
            self.label,
            (tp + fn).alias("support"),
            precision.alias("class_precision"),
            recall.alias("class_recall"),
            f1.alias("f1"),
        )

    def threshold_sweep(self, bins: int = FINE_BINS) -> DataFrame:
        """Compute precision, recall, F1 and flagged share when flagging scores above each cut."""
        df = self._rows.withColumn("_no_amount", lit(0.0))
        ranges = cut_ranges(df, self.by, bins, label=self.label, amount="_no_amount")
        flagged_count = col("rejected")
        tp = col("number_of_fraud_rejected")
        precision, recall, f1 = _precision_recall_f1(
            tp, flagged_count - tp, col("number_of_fraud_accepted")
        )
        return expand_cut_ranges(ranges, bins).select(
            *self.by,
            "cut_no",
            "cut",
            flagged_count.alias("flagged_count"),
            (flagged_count / col("row_count")).alias("flagged_share"),
            precision.alias("fraud_precision"),
            recall.alias("fraud_recall"),
            f1.alias("f1"),
        )

    def calibration(self, bins: int = CALIBRATION_BINS) -> DataFrame:
        """Compute the mean score and fraud rate in equal-width, right-closed bins over [0, 1]."""
        score = col(SCORE)
        nearest = rint(score * bins).cast("int")
        bin_no = when((score > nearest / bins) | (nearest == 0), nearest).otherwise(
            nearest - 1
        )
        return (
            self._rows.filter(score.between(0, 1))
            .groupBy(*self.by, bin_no.alias("bin_no"))
            .agg(
                count("*").alias("row_count"),
                avg(score).alias("mean_score"),
                avg(self.label).alias("fraud_rate"),
            )
        )

    def _climb(self, df: DataFrame, slices: Slices) -> DataFrame:
        """Compute cumulative class counts by ``_depth`` (the negated score), highest score first."""
        class_counts = df.groupBy(*self.by, "_depth").agg(
            count_frauds(self.label).alias("frauds"),
            count_legits(self.label).alias("legits"),
        )
        cumulative = running_totals(
            class_counts, self.by, ["_depth"], ["frauds", "legits"], slices
        )
        return cumulative.withColumn("threshold", 0.0 - col("_depth")).drop("_depth")


def rank_models(
    metrics: DataFrame,
    model: str,
    metric_names: Sequence[str] = COMPARISON_METRICS,
    tie_order: Sequence[str] | None = None,
) -> DataFrame:
    """Unpivot per-model metrics and rank the models on each metric, best first and nulls last.

    Ties are broken by ``tie_order`` if given, otherwise by model name.
    """
    values = metrics.unpivot(model, list(metric_names), "metric", "metric_value")
    return rank_within_metrics(values, model, tie_order)


def rank_within_metrics(
    values: DataFrame,
    model: str,
    tie_order: Sequence[str] | None = None,
    lower_is_better: Sequence[str] = (),
) -> DataFrame:
    """Add ``metric_rank``, ranking models by ``metric_value`` within each ``metric``."""
    tiebreaker = (
        array_position(lit(list(tie_order)), col(model)) if tie_order else col(model)
    )
    sign = when(col("metric").isin(list(lower_is_better)), -1).otherwise(1)
    sort_order = desc_nulls_last(sign * col("metric_value"))
    rank = row_number().over(
        Window.partitionBy("metric").orderBy(sort_order, tiebreaker)
    )
    return values.select("metric", model, "metric_value", rank.alias("metric_rank"))


def _ranking_aggregates() -> dict[str, Column]:
    """Build the ``auc``, ``aucpr`` and ``ks`` aggregate expressions over the cumulative counts.

    For AUC, a fraud/legitimate pair counts as 1 if the fraud scores higher and as 0.5 if they tie.
    """
    concordant_pairs = "sum(legits * (frauds_so_far - frauds / 2))"
    precision_sum = f"sum(frauds * (frauds_so_far / {_PREDICTED_POSITIVES}))"
    return {
        "auc": expr(
            f"try_divide({concordant_pairs}, double(sum(frauds)) * sum(legits))"
        ),
        "aucpr": expr(f"try_divide({precision_sum}, sum(frauds))"),
        "ks": expr(f"max({_KS_GAP})"),
    }


def _decision_metrics() -> dict[str, Column]:
    # Cast to double because products of counts can overflow 64-bit integers.
    tp, fp, fn, tn = (col(name).cast("double") for name in ("tp", "fp", "fn", "tn"))
    precision, recall, f1 = _precision_recall_f1(tp, fp, fn)
    determinant = tp * tn - fp * fn
    return {
        "row_count": expr("tp + fp + fn + tn"),
        "fraud_count": expr("tp + fn"),
        "accuracy": try_divide(tp + tn, tp + fp + fn + tn),
        "precision": precision,
        "recall": recall,
        "f1": f1,
        "kappa": try_divide(
            determinant * 2, (tp + fp) * (fp + tn) + (tp + fn) * (fn + tn)
        ),
        "mcc": ratio_or_zero(
            determinant, sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
        ),
    }


def _precision_recall_f1(tp: Column, fp: Column, fn: Column) -> tuple[Column, ...]:
    return (
        ratio_or_zero(tp, tp + fp),
        ratio_or_zero(tp, tp + fn),
        ratio_or_zero(tp * 2, tp * 2 + fp + fn),
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
