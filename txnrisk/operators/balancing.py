"""Class balancing for binary training sets."""

from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, xxhash64

from txnrisk.columns import LABEL
from txnrisk.functions.draws import DEFAULT_SEED, random_long
from txnrisk.functions.labels import is_labelled
from txnrisk.operators.oversampling import (
    append_synthetic_rows,
    class_sizes,
    sample_minority_copies,
    generate_synthetic_rows,
)
from txnrisk.operators.quantiles import split_points

BALANCING_METHODS = ("none", "smote", "oversample", "undersample")
ROW_HASH_COLUMN = "_place"


class BalancedSet(NamedTuple):
    """A balanced DataFrame (key, label, features and row hash ``_place``) and its row count.

    Rows added by balancing have a null key.
    """

    rows: DataFrame
    size: int


def check_balancing(method: str) -> None:
    if method not in BALANCING_METHODS:
        raise ValueError(
            f"Unknown balancing method {method!r}: use one of {BALANCING_METHODS}"
        )


def balance(
    df: DataFrame,
    method: str,
    features: Sequence[str],
    key: str,
    label: str = LABEL,
    seed: int = DEFAULT_SEED,
    sizes: tuple[int, int] | None = None,
    exact_neighbours: bool = False,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> BalancedSet:
    """Balance the labelled rows using one of the ``BALANCING_METHODS``.

    'smote' interpolates between neighbouring minority rows and requires features without missing
    values, 'oversample' duplicates random minority rows, and 'undersample' drops random majority
    rows. Sampling depends only on the seed and the unique ``key``. Pass a ``store`` function to
    materialize the added rows so they are not recomputed each time the result is read.
    """
    check_balancing(method)
    columns = [key, label, *features]
    hash_cols = [key]
    df = df.filter(is_labelled(label)).select(*columns)
    sizes = sizes or class_sizes(df, label)
    row_count = sum(sizes)
    if method == "undersample":
        df = _undersample_majority(df, key, label, seed, sizes)
        row_count = 2 * min(sizes)
    elif method == "oversample":
        added_df = sample_minority_copies(df, features, key, label, seed, sizes)
        df = append_synthetic_rows(df, store(added_df) if store else added_df, label)
        hash_cols = [key, "_copy_no"]
        row_count = 2 * max(sizes)
    elif method == "smote":
        sampling_options = {"seed": seed, "sizes": sizes, "exact": exact_neighbours}
        added_df = generate_synthetic_rows(
            df, features, key, label, prefix="_", store=store, **sampling_options
        )
        df = append_synthetic_rows(df, added_df, label)
        hash_cols = [key, "_step"]
        row_count = 2 * max(sizes)
    return BalancedSet(
        df.select(*columns, xxhash64(*hash_cols).alias(ROW_HASH_COLUMN)), row_count
    )


def _undersample_majority(
    df: DataFrame, key: str, label: str, seed: int, sizes: tuple[int, int]
) -> DataFrame:
    """Keep the majority rows with the lowest random values. Finding the cutoff shuffles few rows."""
    if min(sizes) == max(sizes):
        return df
    random_value = when(
        col(label) == sizes.index(max(sizes)), random_long(key, seed, "undersample")
    )
    fraction = Fraction(min(sizes), max(sizes))
    (cutoff,) = split_points(df, {"draw": random_value}, [fraction], sum(sizes))["draw"]
    return df.filter(random_value.isNull() | (random_value < cutoff))
