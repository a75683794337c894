"""Build training sets from labelled rows: imputation, class balancing and standardisation."""

import copy
import math
from collections.abc import Sequence
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass
from threading import Lock

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, NumericType

from txnrisk.columns import LABEL, MODEL_FEATURES
from txnrisk.functions.draws import DEFAULT_SEED
from txnrisk.functions.labels import is_labelled
from txnrisk.models.binned_rows import BinnedRows, bin_rows, count_scan_tasks
from txnrisk.models.preparation import Preparation
from txnrisk.operators.balancing import ROW_HASH_COLUMN, balance, check_balancing
from txnrisk.operators.oversampling import class_sizes
from txnrisk.session import MAX_PARTITION_ROWS, MIN_PARTITION_ROWS
from txnrisk.sources.formats import require_columns
from txnrisk.sources.workspace import ScratchTable, scratch_scope

# Tree learners use up to this many small partitions before the partition size increases.
SMALL_PARTITIONS = 64


@dataclass(frozen=True)
class Recipe:
    """Column selection and preprocessing configuration for training.

    ``key`` is a unique integer column used for deterministic sampling; it is never a feature.
    ``balancing`` and ``exact_neighbours`` are passed to ``operators.balancing.balance``.
    """

    key: str
    features: tuple[str, ...] = MODEL_FEATURES
    label: str = LABEL
    fill: str = "mean"
    balancing: str = "smote"
    seed: int = DEFAULT_SEED
    exact_neighbours: bool = False

    def __post_init__(self):
        check_balancing(self.balancing)


class TrainingSet(AbstractContextManager):
    """The labelled rows of ``df``, preprocessed according to a recipe and reusable across fits.

    Only rows added by balancing are materialized, and they are released when the context exits.
    ``df`` is not copied, so all folds can read the same table; materialize it first if it is
    expensive to compute. ``fits_at_once`` is a partitioning hint for the number of concurrent fits
    and does not affect results.
    """

    @scratch_scope()
    def __init__(self, df: DataFrame, recipe: Recipe):
        key = recipe.key
        label = recipe.label
        features = recipe.features
        required_cols = [key, label, *features]
        labelled_df = (
            require_columns(df, required_cols)
            .filter(is_labelled(label))
            .select(*required_cols)
        )
        sizes = count_training_classes(labelled_df, label)
        self.spark = df.sparkSession
        self.seed = recipe.seed
        self._label = label
        self.fits_at_once = 1
        self._layouts: dict[Preparation, DataFrame] = {}
        self._binned: dict[tuple[Preparation, int], BinnedRows] = {}
        self._layout_lock = Lock()

        imputer = None
        if recipe.balancing != "none":
            imputer = Preparation.filling(labelled_df, features, recipe.fill)
            labelled_df = imputer.fill(labelled_df)
        sampling_options = {
            "seed": recipe.seed,
            "sizes": sizes,
            "exact_neighbours": recipe.exact_neighbours,
        }
        self._stored = ExitStack()
        self._rows, self.size = balance(
            labelled_df,
            recipe.balancing,
            features,
            key,
            label,
            store=self._store,
            **sampling_options,
        )
        if imputer:
            self.preparation = imputer.rescaled_to(self._rows)
        else:
            self.preparation = Preparation.fit(self._rows, features, recipe.fill)

    def __exit__(self, *exc_info) -> None:
        self.release_layout()
        self._stored.close()

    @property
    def unscaled(self) -> DataFrame:
        """The features followed by the label, as doubles for the preparation's ``standardizer``."""
        return self._rows.select(*self._doubles())

    @property
    def examples(self) -> DataFrame:
        """The training examples as Spark ML ``features`` and ``label`` columns."""
        return self._rows.select(*self._example())

    @property
    def examples_in_fixed_order(self) -> DataFrame:
        """Deterministically ordered examples for learners that sample by position, such as trees.

        Each fit scans them several times, so they are shuffled, sorted and vectorized once, then
        cached until ``release_layout`` is called or the context exits.
        """
        with self._layout_lock:
            if self.preparation not in self._layouts:
                examples_df = in_fixed_order(self._rows, self.size).select(
                    *self._example()
                )
                self._layouts[self.preparation] = examples_df.persist()
                examples_df.count()
            return self._layouts[self.preparation]

    def binned(self, max_bins: int) -> BinnedRows:
        """Return binned z-scores. They are small, so they stay cached until the context exits."""
        with self._layout_lock:
            if (cache_key := (self.preparation, max_bins)) not in self._binned:
                ordered_df = in_fixed_order(self._rows, self.size).select(
                    *self._doubles()
                )
                num_tasks = count_scan_tasks(self.spark, self.size, self.fits_at_once)
                standardizer = self.preparation.standardizer()
                self._binned[cache_key] = bin_rows(
                    ordered_df, standardizer, self.size, max_bins, self.seed, num_tasks
                )
                self._stored.callback(self._binned[cache_key].blocks.unpersist)
            return self._binned[cache_key]

    def release_layout(self) -> None:
        """Unpersist ``examples_in_fixed_order``. It is recomputed on the next access."""
        with self._layout_lock:
            for examples_df in self._layouts.values():
                examples_df.unpersist()
            self._layouts.clear()

    def class_sizes(self) -> tuple[int, int]:
        """Return the legitimate and fraudulent row counts after balancing."""
        return class_sizes(self._rows, self._label)

    def with_features(self, features: Sequence[str]) -> "TrainingSet":
        """Return a shallow copy restricted to the given features."""
        subset = copy.copy(self)
        scales = (scale for scale in self.preparation.scales if scale.name in features)
        subset.preparation = Preparation(tuple(scales))
        return subset

    def _store(self, df: DataFrame) -> DataFrame:
        return self._stored.enter_context(ScratchTable(df, compression="zstd"))

    def _doubles(self) -> list[Column]:
        return [
            col(name).cast("double")
            for name in (*self.preparation.features, self._label)
        ]

    def _example(self) -> list[Column]:
        features = array_to_vector(self.preparation.z_vector())
        return [
            features.alias("features"),
            col(self._label).cast("double").alias("label"),
        ]


def count_training_classes(df: DataFrame, label: str = LABEL) -> tuple[int, int]:
    """Count the rows labelled 0 and 1, raising ``ValueError`` if either class is empty."""
    sizes = class_sizes(df, label)
    if min(sizes) == 0:
        raise ValueError("Training needs both frauds and legitimate rows")
    return sizes


def in_fixed_order(balanced: DataFrame, size: int) -> DataFrame:
    """Repartition and sort by row hash, independently of input order and cluster configuration."""
    num_small_partitions = min(size // MIN_PARTITION_ROWS, SMALL_PARTITIONS)
    num_partitions = max(num_small_partitions, math.ceil(size / MAX_PARTITION_ROWS))
    return balanced.repartition(num_partitions, ROW_HASH_COLUMN).sortWithinPartitions(
        ROW_HASH_COLUMN
    )


def feature_columns(df: DataFrame, dropped: Sequence[str]) -> tuple[str, ...]:
    """Return the columns not in ``dropped``, in schema order. Each must be numeric or boolean."""
    fields = [
        field
        for field in require_columns(df, dropped).schema
        if field.name not in dropped
    ]
    unsupported_cols = [
        f.name for f in fields if not isinstance(f.dataType, (NumericType, BooleanType))
    ]
    if unsupported_cols:
        raise ValueError(
            f"Drop or encode the columns that are not numbers: {', '.join(unsupported_cols)}"
        )
    return tuple(field.name for field in fields)
