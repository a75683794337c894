"""Fit logistic regressions along an L2 regularization path in a few shared scans.

The optima for different penalties are close to each other and to the optimum on a sample, so
Newton's method converges in a few steps from any one of them. Each scan sums the loss and its
derivatives for all penalties at once.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txnrisk.functions.workers import freeze_worker_gc
from txnrisk.models.fitted import LinearModel
from txnrisk.models.preparation import Standardizer
from txnrisk.models.training import TrainingSet

# Convergence is quadratic: the error after a step is about the square of the step size.
STEP_TOLERANCE = 1e-5
MAX_SCANS = 30
SAMPLED_ROWS = 200_000


def fit_regularization_path(
    train: TrainingSet, start: LinearModel, penalties: Sequence[float]
) -> dict[float, LinearModel]:
    """Fit one model per penalty, omitting any that do not converge in ``MAX_SCANS`` iterations."""
    return _optima(train.unscaled, start, penalties)


def fit_warm_start(train: TrainingSet, penalty: float) -> LinearModel:
    """Fit an initial model on a sample. It speeds up convergence without changing the optimum."""
    fraction = min(1.0, SAMPLED_ROWS / train.size)
    zero_model = LinearModel(
        train.preparation, (0.0,) * len(train.preparation.features), 0.0
    )
    sample_df = train.unscaled.sample(fraction, train.seed).repartition(1).persist()
    try:
        return _optima(sample_df, zero_model, [penalty]).get(penalty, zero_model)
    finally:
        sample_df.unpersist()


def _optima(
    rows: DataFrame, start: LinearModel, penalties: Sequence[float]
) -> dict[float, LinearModel]:
    weight_mask = np.append(np.ones(len(start.weights)), 0)
    pending = dict.fromkeys(penalties, np.append(start.weights, start.intercept))
    best, converged = {}, {}
    for _ in range(MAX_SCANS):
        if not pending:
            break
        sums = _sum_loss_and_derivatives(
            rows, start.preparation.standardizer(), np.array(list(pending.values()))
        )
        for (penalty, coefs), (loss, gradient, hessian) in zip(
            list(pending.items()), sums
        ):
            loss += penalty / 2 * np.sum(weight_mask * coefs**2)
            best_loss, best_coefs = best.get(penalty, (np.inf, coefs))
            if not loss <= best_loss * (1 + 1e-12):
                pending[penalty] = (best_coefs + coefs) / 2
                continue
            l2_diag = penalty * weight_mask
            step = np.linalg.lstsq(
                hessian + np.diag(l2_diag), gradient + l2_diag * coefs, rcond=None
            )[0]
            best[penalty], pending[penalty] = (loss, coefs), coefs - step
            if np.abs(step).max() <= STEP_TOLERANCE:
                *weights, intercept = pending.pop(penalty).tolist()
                converged[penalty] = LinearModel(
                    start.preparation, tuple(weights), intercept
                )
    return converged


def _sum_loss_and_derivatives(
    rows: DataFrame, standardize: Standardizer, coef_matrix: np.ndarray
) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """Return the total logistic loss, gradient and Hessian for each row of ``coef_matrix``.

    Each row of ``coef_matrix`` holds the weights followed by the intercept. ``rows`` has the
    feature columns followed by the label.
    """
    num_models, num_coefs = coef_matrix.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_worker_gc()
        sums = np.zeros((num_models, 1 + num_coefs + num_coefs**2))
        for batch in batches:
            feature_columns = batch.columns[:-1]
            labels = batch.columns[-1].to_numpy()
            x = np.array([*standardize(feature_columns), np.ones(len(labels))])
            for total, margins in zip(sums, coef_matrix @ x):
                softplus = np.maximum(margins, 0) + np.log1p(np.exp(-np.abs(margins)))
                scores = np.exp(margins - softplus)
                hessian = x * (scores * (1 - scores)) @ x.T
                loss = np.sum(softplus - labels * margins)
                total += np.hstack([loss, x @ (scores - labels), hessian.ravel()])
        yield pa.record_batch(
            [np.arange(sums.size), sums.ravel()], names=["place", "value"]
        )

    sums_df = rows.mapInArrow(sum_partition, "place bigint, value double")
    totals = [
        total for _, total in sorted(sums_df.groupBy("place").sum("value").collect())
    ]
    return [
        (
            sums[0],
            sums[1 : 1 + num_coefs],
            sums[1 + num_coefs :].reshape(num_coefs, num_coefs),
        )
        for sums in np.reshape(totals, (num_models, -1))
    ]
