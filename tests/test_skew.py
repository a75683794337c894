from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_rows, get_physical_plan
from txnrisk.operators.skew import (
    DEFAULT_MIN_SLICE_ROWS,
    skew_safe_left_join,
    plan_slices,
    running_totals,
)
from txnrisk.session import map_concurrently
from txnrisk.sources.files import Location
from txnrisk.sources.formats import create_small_table
from txnrisk.sources.workspace import materialize, scratch_scope

# Skewed data: half of the rows share one hot key, and a quarter have a null key.
ROWS = [
    (["hot", None, "hot", f"k{n % 40}"][n % 4], n * 7 % 400, n % 5) for n in range(400)
]
SCHEMA = "key string, place long, n long"


def test_running_totals_match_python_reference(spark, at_any_size):
    totals = Counter()
    running_sums = Counter()
    expected = set()
    for key, _, n in ROWS:
        totals[key] += n
    for key, position, n in sorted(ROWS, key=lambda row: row[1]):
        running_sums[key] += n
        expected.add((key, position, n, running_sums[key], totals[key]))
    totals_df = running_totals(
        create_small_table(spark, ROWS, SCHEMA), ["key"], ["place"], ["n"]
    )
    assert Counter(map(tuple, totals_df.collect())) == Counter(expected)


def test_slices_preserve_sort_order_beyond_double_precision(spark, as_if_huge):
    columns = [
        f"{2**62} + id div 2 AS nanos",
        "decimal(id % 2 - id div 2) AS tie",
        "1 AS n",
        "id",
    ]
    totals_df = running_totals(
        spark.range(100).selectExpr(*columns), [], ["nanos", "tie"], ["n"]
    )
    assert sorted(totals_df.select("id", "n_so_far").collect()) == [
        (n, n + 1) for n in range(100)
    ]


def test_only_oversized_groups_are_split_and_slices_are_balanced(spark):
    # The hot key's sort values are skewed, so equal-width ranges would give unbalanced slices.
    columns = ["if(id % 3 = 0, -1, id % 100) AS key", "pow(id, 8) AS place"]
    df = spark.range(900_000).selectExpr(*columns)
    slices = plan_slices(df, ["key"], ["place"])
    sizes_df = df.groupBy("key", slices.number.alias("slice")).count()
    assert len(slices.cuts) == 1
    assert sizes_df.agg(F.max("count")).first()[0] < 1.6 * DEFAULT_MIN_SLICE_ROWS


def test_skew_safe_left_join_matches_standard_left_join(spark, at_any_size):
    df = create_small_table(spark, ROWS, SCHEMA)
    lookup_df = create_small_table(
        spark, [("hot", 1), ("k3", 2), ("unused", 3)], "key string, found int"
    )
    assert_same_rows(
        skew_safe_left_join(df, lookup_df, ["key"]), df.join(lookup_df, "key", "left")
    )


def test_lookup_over_size_limit_is_salted_instead_of_broadcast(spark, as_if_huge):
    df = create_small_table(spark, ROWS, SCHEMA)
    plan = get_physical_plan(
        skew_safe_left_join(df, df.groupBy("key").count(), ["key"])
    )
    assert "Broadcast" not in plan and "_salt" in plan


def test_join_spreads_duplicate_hot_key_rows_across_partitions(spark, as_if_huge):
    df = spark.range(0, 4_000, 1, 20).selectExpr("least(id, 0) AS key")
    lookup_df = create_small_table(spark, [(0, 1)], "key long, found int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = (
            skew_safe_left_join(df, lookup_df, ["key"])
            .groupBy(spark_partition_id())
            .sum("found")
            .collect()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert (
        sum(size for _, size in sizes) == 4_000
        and max(size for _, size in sizes) <= 2_000
    )


def test_scratch_scope_drops_intermediate_tables_from_all_its_threads(spark):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_dfs = map_concurrently(
            spark, materialize, [spark.range(2), spark.range(3)]
        )
        files = [file for df in scoped_dfs for file in df.inputFiles()]
    assert (
        not any(Location(spark, file).exists() for file in files)
        and unscoped_df.count() == 1
    )
