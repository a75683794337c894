"""Minority-class oversampling by random duplication or SMOTE (Chawla et al., 2002)."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    explode_outer,
    expr,
    lit,
    sort_array,
    struct,
)

from txnrisk.columns import LABEL
from txnrisk.functions.draws import DEFAULT_SEED, random_fraction, random_index
from txnrisk.functions.labels import count_frauds, count_legits, is_labelled
from txnrisk.operators.neighbours import NEIGHBOURS, nearest_neighbours
from txnrisk.operators.skew import fits_broadcast, plan_slices, running_totals
from txnrisk.session import partitions_for
from txnrisk.sources.workspace import materialize

# Approximate cap on the draw ids stored in one row, regardless of the class imbalance.
DRAWS_PER_ROW = 256


def class_sizes(df: DataFrame, label: str = LABEL) -> tuple[int, int]:
    """Return the row counts for labels 0 and 1."""
    return tuple(df.agg(count_legits(label), count_frauds(label)).first())


def generate_synthetic_rows(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    label: str = LABEL,
    k: int = NEIGHBOURS,
    seed: int = DEFAULT_SEED,
    sizes: tuple[int, int] | None = None,
    prefix: str = "",
    exact: bool = False,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Generate enough SMOTE rows to balance the classes. Features must have no missing values.

    Each row is interpolated a fraction ``step`` of the way from a random minority row, ``base_id``,
    to one of its ``k`` nearest neighbours, ``neighbour_id``; ``prefix`` is prepended to these three
    column names. Unless ``exact`` is set, the neighbour search stops once its measured recall is at
    least 95%. Pass the result of ``class_sizes`` as ``sizes`` if it is already known.

    If the result is read repeatedly, pass a ``store`` function that materializes a DataFrame. It
    receives each minority row with its neighbours and draw ids, from which the synthetic rows are
    derived without a shuffle.
    """
    spark = df.sparkSession
    sizes = sizes or class_sizes(df, label)
    minority_label = int(sizes[1] <= sizes[0])
    minority_count = min(sizes)
    deficit = max(sizes) - min(sizes)
    if minority_count <= k:
        raise ValueError(
            f"Oversampling needs over {k} rows of each class, but got {minority_count}"
        )

    minority_df = df.filter(col(label) == minority_label)
    points = materialize(
        _index_feature_vectors(minority_df, features, key, label, minority_count)
    )
    # Each base-to-neighbour segment holds two vectors, so the total size is known up front.
    can_broadcast = fits_broadcast(spark, minority_count * k * 16 * (len(features) + 4))
    join_hint = "broadcast" if can_broadcast else "merge"

    endpoints = points.selectExpr("id AS neighbour_id", "key", "vector").hint(join_hint)
    ranked_neighbours = sort_array(
        collect_list(struct("neighbour_rank", "key", "vector"))
    )
    # Co-partition segments and draws so that joining them needs no extra shuffle. Spark would
    # repartition them if they had fewer partitions than spark.sql.shuffle.partitions.
    num_partitions = partitions_for(spark, deficit)
    pairs = nearest_neighbours(points, k, point_count=minority_count, exact=exact)
    pairs = pairs.join(endpoints, "neighbour_id")
    bases = points
    if not can_broadcast:
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = max(
            shuffle_partitions, partitions_for(spark, deficit + minority_count * k)
        )
        pairs = pairs.repartition(num_partitions, "id")
        bases = points.repartition(num_partitions, "id")
    segments = (
        pairs.groupBy("id")
        .agg(ranked_neighbours.alias("ends"))
        .join(bases.hint(join_hint), "id")
    )

    segment_id = random_index("draw", minority_count * k, seed, "line")
    base_id = call_function("div", segment_id, lit(k))
    chunk_id = expr(f"draw div {minority_count * DRAWS_PER_ROW}")
    chunk_keys = [chunk_id] if deficit > minority_count * DRAWS_PER_ROW else []
    # A draw is fully determined by its id, so only the id is shuffled or stored.
    draws = (
        spark.range(0, deficit, 1, partitions_for(spark, deficit))
        .toDF("draw")
        .repartition(num_partitions, base_id, *chunk_keys)
        .groupBy(base_id.alias("id"), *chunk_keys)
        .agg(sort_array(collect_list("draw")).alias("draws"))
    )
    joined = draws.select("id", "draws").join(segments.hint(join_hint), "id").drop("id")
    exploded = (store(joined) if store else joined).withColumn(
        "draw", explode_outer("draws")
    )
    neighbour = col("ends")[(segment_id % k).cast("int")]
    interpolation_inputs = exploded.select(
        col("key").alias("base_key"),
        col("vector").alias("base"),
        neighbour.alias("neighbour"),
        random_fraction("draw", seed, "step").alias("step"),
    )
    return interpolation_inputs.selectExpr(
        f"base_key AS {prefix}base_id",
        f"neighbour.key AS {prefix}neighbour_id",
        f"step AS {prefix}step",
        *[
            f"base[{i}] + step * (neighbour.vector[{i}] - base[{i}]) AS `{name}`"
            for i, name in enumerate(features)
        ],
        f"{minority_label} AS `{label}`",
    )


def sample_minority_copies(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    label: str = LABEL,
    seed: int = DEFAULT_SEED,
    sizes: tuple[int, int] | None = None,
) -> DataFrame:
    """Sample minority rows with replacement to balance the classes, each with a ``_copy_no``."""
    spark = df.sparkSession
    sizes = sizes or class_sizes(df, label)
    minority_label = int(sizes[1] <= sizes[0])
    minority_count = min(sizes)
    deficit = max(sizes) - min(sizes)
    if not minority_count:
        raise ValueError("Oversampling needs rows of each class")

    points = _index_feature_vectors(
        df.filter(col(label) == minority_label), features, key, label, minority_count
    )
    join_hint = (
        "broadcast"
        if fits_broadcast(spark, minority_count * 8 * (len(features) + 6))
        else "merge"
    )
    draws = spark.range(0, deficit, 1, partitions_for(spark, deficit)).select(
        random_index("id", minority_count, seed, "copy").alias("id"),
        col("id").alias("copy_no"),
    )
    return draws.join(points.hint(join_hint), "id").selectExpr(
        "string(copy_no) AS _copy_no",
        *[f"vector[{i}] AS `{name}`" for i, name in enumerate(features)],
        f"{minority_label} AS `{label}`",
    )


def append_synthetic_rows(
    df: DataFrame, synthetic_df: DataFrame, label: str = LABEL
) -> DataFrame:
    """Union the labelled rows with the synthetic rows, filling missing columns with nulls."""
    return df.filter(is_labelled(label)).unionByName(
        synthetic_df, allowMissingColumns=True
    )


def _index_feature_vectors(
    class_df: DataFrame, features: Sequence[str], key: str, label: str, row_count: int
) -> DataFrame:
    """Return one class's feature vectors, with a 0-based ``id`` in key order for sampling."""
    points = class_df.select(
        col(label).alias("label"),
        col(key).alias("key"),
        array(*features).cast("array<double>").alias("vector"),
        lit(1).alias("rows"),
    )
    slices = plan_slices(points, ["label"], ["key"], row_count)
    numbered = running_totals(points, ["label"], ["key"], ["rows"], slices)
    return numbered.selectExpr("rows_so_far - 1 AS id", "key", "vector")
