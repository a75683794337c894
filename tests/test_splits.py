import math

import pytest

from tests.support import assert_same_rows, column, get_physical_plan
from txnrisk.operators import splits
from txnrisk.plans.preparation import stratified_holdout


@pytest.mark.parametrize("count", [0, 1, 4, 15, 16])
def test_ordered_split_assigns_last_twenty_percent_to_test_set(spark, count):
    df = spark.range(count).selectExpr("5 - id * id AS key")
    test_count = math.ceil(count / 5)
    split_names = column(splits.ordered_split(df, "key"), splits.SPLIT, "key")
    assert split_names == ["train"] * (count - test_count) + ["test"] * test_count


def test_splitting_does_not_trigger_shuffle(odd_population):
    split_df = splits.stratified_folds(
        splits.ordered_split(odd_population, "row_id"), "row_id", 5
    )
    assert "Exchange" not in get_physical_plan(split_df)


def test_batches_are_consecutive_and_complete(spark):
    batches = splits.ordered_batches(spark.range(10), "id", 3)
    assert [column(batch, "id", "id") for batch in batches] == [
        [0, 1, 2],
        [3, 4, 5],
        [6, 7, 8, 9],
    ]


def test_holdout_samples_thirty_percent_of_each_class_uniformly(spark, sample_dir):
    pdf = stratified_holdout(spark, sample_dir).toPandas().sort_values("row_id")
    is_holdout = pdf.subset == "holdout"
    assert set(pdf.is_fraud) == {0, 1}
    for _, group in is_holdout.groupby(pdf.is_fraud):
        assert abs(group.sum() - 0.3 * len(group)) < 1
    assert 0.27 < is_holdout.iloc[: len(is_holdout) // 2].mean() < 0.33


def test_folds_are_balanced_and_depend_on_seed_but_not_row_order(odd_population):
    def assign_folds(df, seed=123):
        return splits.stratified_folds(
            df.select("row_id", "is_fraud"), "row_id", 10, seed=seed
        )

    folds_df = assign_folds(odd_population)
    sizes = folds_df.toPandas().groupby(["is_fraud", splits.FOLD]).size().unstack()
    assert sizes.shape == (2, 10) and (sizes.max(axis=1) - sizes.min(axis=1) <= 1).all()
    assert_same_rows(assign_folds(odd_population.repartition(5)), folds_df)
    assert set(assign_folds(odd_population, seed=1).collect()) != set(
        folds_df.collect()
    )


def test_invalid_split_parameters_raise_value_error(odd_population):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.ordered_split(odd_population, "row_id", test_share=1)
    with pytest.raises(ValueError, match="at least 2 folds"):
        splits.stratified_folds(odd_population, "row_id", 1)
