"""Exact-size dataset splits: train/test, holdout, cross-validation folds and batches.

Each split computes its boundary values first, then assigns rows with a column expression on the
key, so the rows themselves are neither sorted nor shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from txnrisk.columns import LABEL
from txnrisk.functions.draws import DEFAULT_SEED, random_long
from txnrisk.functions.labels import is_labelled
from txnrisk.operators.quantiles import split_points

SPLIT = "split_name"
SUBSET = "subset"
FOLD = "fold_no"

TEST_SHARE = 0.2
HOLDOUT_SHARE = 0.3


def split_name(
    df: DataFrame,
    key: str,
    test_share: float = TEST_SHARE,
    row_count: int | None = None,
) -> Column:
    """Return 'test' for the ``ceil(test_share * n)`` highest keys of n rows, else 'train'."""
    _check_share(test_share)
    bounds = split_points(df, {key: col(key)}, [1 - test_share], row_count)
    min_test_key = bounds.get(key, [None])[0]
    return when(col(key) < min_test_key, "train").otherwise("test")


def ordered_split(df: DataFrame, key: str, test_share: float = TEST_SHARE) -> DataFrame:
    """Add a ``split_name`` column that assigns the highest keys to the test set."""
    return df.withColumn(SPLIT, split_name(df, key, test_share))


def get_train_rows(df: DataFrame) -> DataFrame:
    return df.filter(col(SPLIT) == "train").drop(SPLIT)


def get_test_rows(df: DataFrame) -> DataFrame:
    return df.filter(col(SPLIT) == "test").drop(SPLIT)


def ordered_batches(df: DataFrame, key: str, n_batches: int) -> list[DataFrame]:
    """Split ``df`` by ascending key range into at most ``n_batches`` equal-sized batches."""
    if n_batches < 2:
        return [df]
    quantiles = [i / n_batches for i in range(1, n_batches)]
    bounds = sorted(set(split_points(df, {key: col(key)}, quantiles).get(key, [])))
    batches = []
    for bound in bounds:
        batches.append(df.filter(col(key) < bound))
        df = df.filter(col(key) >= bound)
    return [*batches, df]


def stratified_holdout(
    df: DataFrame,
    key: str,
    label: str = LABEL,
    holdout_share: float = HOLDOUT_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return labelled rows with ``subset``: 'holdout' for a stratified sample, else 'fit'."""
    _check_share(holdout_share)
    split_index = _stratified_split_index(
        df, random_long(key, seed, "holdout"), label, [1 - holdout_share]
    )
    subset = when(split_index == 0, "fit").otherwise("holdout")
    return df.filter(is_labelled(label)).withColumn(SUBSET, subset)


def get_fit_rows(df: DataFrame) -> DataFrame:
    return df.filter(col(SUBSET) == "fit").drop(SUBSET)


def get_holdout_rows(df: DataFrame) -> DataFrame:
    return df.filter(col(SUBSET) == "holdout").drop(SUBSET)


def stratified_folds(
    df: DataFrame, key: str, n_folds: int, label: str = LABEL, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return labelled rows with a random ``fold_no``. Per class, fold sizes differ by at most 1."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {n_folds}")
    quantiles = [fold / n_folds for fold in range(1, n_folds)]
    fold_index = _stratified_split_index(
        df, random_long(key, seed, "folds"), label, quantiles
    )
    return df.filter(is_labelled(label)).withColumn(FOLD, fold_index)


def _stratified_split_index(
    df: DataFrame, sort_key: Column, label: str, quantiles: Sequence[float]
) -> Column:
    """Return each row's split index, using per-class ``quantiles`` of ``sort_key`` as bounds."""
    class_filters = {"legit": col(label) == 0, "fraud": col(label) == 1}
    keys_by_class = {
        name: when(condition, sort_key) for name, condition in class_filters.items()
    }
    split_index = lit(len(quantiles))
    for name, bounds in split_points(df, keys_by_class, quantiles).items():
        for i, bound in reversed(list(enumerate(bounds))):
            split_index = when(class_filters[name] & (sort_key < bound), i).otherwise(
                split_index
            )
    return split_index


def _check_share(share: float) -> None:
    if not 0 < share < 1:
        raise ValueError(
            f"The share to set aside must lie strictly between 0 and 1, not {share}"
        )
