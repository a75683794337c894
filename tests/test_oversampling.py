import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests.support import assert_same_rows, run_sql
from txnrisk.columns import MODEL_FEATURES
from txnrisk.operators.oversampling import generate_synthetic_rows
from txnrisk.plans.preparation import smote
from txnrisk.plans.preparation_sql import MINORITY_NEIGHBOURS
from txnrisk.sources.outputs import read_output


def make_labelled_df(spark, fraud_count, legit_count):
    df = spark.range(fraud_count + legit_count)
    return df.selectExpr("id", "sin(id) AS x", f"int(id < {fraud_count}) AS is_fraud")


def test_smote_balances_classes_and_interpolates_between_neighbours(
    spark, odd_dir, tmp_path
):
    synthetic = smote(spark, odd_dir, tmp_path).toPandas()
    balanced = read_output(spark, tmp_path, "balanced_set").toPandas()
    assert balanced.is_fraud.mean() == 0.5 and set(synthetic.is_fraud) == {1}

    neighbours = run_sql(MINORITY_NEIGHBOURS, odd_dir).to_pandas()
    sampled_pairs = set(zip(synthetic.base_id, synthetic.neighbour_id))
    assert sampled_pairs <= set(zip(neighbours.row_id, neighbours.neighbour_id))

    features = list(MODEL_FEATURES)
    real = balanced.dropna(subset="row_id").set_index("row_id")[features]
    base, neighbour = (
        real.loc[synthetic[key]].to_numpy() for key in ("base_id", "neighbour_id")
    )
    step = synthetic[["step"]].to_numpy()
    assert np.array_equal(synthetic[features], base + step * (neighbour - base))


def test_bases_neighbours_and_steps_are_sampled_uniformly(spark):
    synthetic = generate_synthetic_rows(
        make_labelled_df(spark, 10, 20_010), ["x"], "id"
    ).toPandas()
    pair_counts = synthetic.groupby(["base_id", "neighbour_id"]).size()
    assert (
        len(synthetic) == 20_000
        and len(pair_counts) == 50
        and pair_counts.between(320, 480).all()
    )
    assert np.histogram(synthetic.step, 10, (0, 1))[0] == pytest.approx(2_000, rel=0.1)


def test_sampling_is_independent_of_row_order_and_table_size(spark, request):
    df = make_labelled_df(spark, 60, 200)
    expected = generate_synthetic_rows(df, ["x"], "id").toArrow()
    request.getfixturevalue("as_if_huge")
    shuffled_df = df.orderBy(desc("x")).repartition(3)
    assert_same_rows(
        generate_synthetic_rows(shuffled_df, ["x"], "id"), expected, tolerance=0
    )


@pytest.mark.parametrize(
    ("frauds", "legits", "labels"), [(9, 6, [0, 0, 0]), (6, 6, [])]
)
def test_oversamples_minority_class_regardless_of_label(spark, frauds, legits, labels):
    synthetic_df = generate_synthetic_rows(
        make_labelled_df(spark, frauds, legits), ["x"], "id"
    )
    assert [row.is_fraud for row in synthetic_df.collect()] == labels


def test_requires_more_than_five_minority_rows(spark):
    with pytest.raises(ValueError, match="over 5 rows"):
        generate_synthetic_rows(make_labelled_df(spark, 5, 50), ["x"], "id")
