"""Test helpers for comparing results and running SQL against a data directory."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from txnrisk.columns import MODEL_FEATURES

Result = DataFrame | pa.Table


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(conn.sql(sql))


def assert_same_rows(actual: Result, expected: Result, tolerance: float = 1e-8) -> None:
    """Assert that columns, types and rows match, ignoring row order. Null and NaN are distinct."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert _schema_signature(actual) == _schema_signature(expected)
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual),
        _to_sorted_pandas(expected),
        rtol=tolerance,
        atol=tolerance,
    )


def column(df: DataFrame, name: str, order_by: str) -> list:
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def pairwise_auc(scored: pd.DataFrame) -> float:
    """Compute ROC AUC by comparing every fraud-legitimate score pair. Ties count as half."""
    fraud_scores, legit_scores = (
        scored.score[scored.is_fraud == label].to_numpy() for label in (1, 0)
    )
    return float(
        np.mean(np.sign(np.subtract.outer(fraud_scores, legit_scores)) + 1) / 2
    )


def standardize_features(
    pdf: pd.DataFrame, impute_strategy: str = "mean", fitted_on=None
) -> np.ndarray:
    """Impute and z-score the model features with statistics from ``fitted_on`` (default: ``pdf``)."""

    def select_features(frame: pd.DataFrame) -> pd.DataFrame:
        return (
            frame[list(MODEL_FEATURES)].astype(float).replace([np.inf, -np.inf], np.nan)
        )

    train = select_features(pdf if fitted_on is None else fitted_on)
    fill_values = train.mean().fillna(0) if impute_strategy == "mean" else 0
    mean = train.fillna(fill_values).mean()
    std = train.fillna(fill_values).std(ddof=0)
    z = (select_features(pdf).fillna(fill_values) - mean) / std.where(std > 1e-12)
    return z.fillna(0).to_numpy()


def fit_reference_logistic(z: np.ndarray, labels: pd.Series) -> np.ndarray:
    """Fit a logistic regression with L2 penalty 1 and return the weights, then the intercept."""
    x = np.column_stack([z, np.ones(len(z))])
    penalty = np.diag([1.0] * z.shape[1] + [0.0])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - labels.to_numpy(float)) + penalty @ weights
        weights -= np.linalg.solve(x.T * (p * (1 - p)) @ x + penalty, gradient)
    return weights


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in table.column_names if name not in float_cols]
    table = table.sort_by([(name, "ascending") for name in exact_cols + float_cols])
    # Cast to string so that integers are compared exactly, without the floating-point tolerance.
    columns = {name: table[name].cast(pa.string()) for name in exact_cols}
    columns |= {name: table[name] for name in float_cols}
    columns |= {f"{name} is null": table[name].is_null() for name in float_cols}
    return pa.table(columns).to_pandas()
