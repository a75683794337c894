import pytest

from tests.support import assert_same_rows
from txnrisk.models import training
from txnrisk.models.training import Recipe, TrainingSet
from txnrisk.operators.oversampling import DRAWS_PER_ROW, generate_synthetic_rows
from txnrisk.sources.workspace import ScratchTable, materialize


def make_labelled_df(spark, num_fraud, num_legit):
    df = spark.range(num_fraud + num_legit)
    return df.selectExpr("id", "sin(id) AS x", f"int(id < {num_fraud}) AS is_fraud")


@pytest.mark.parametrize(
    ("balancing", "frauds", "stored_rows"), [("smote", 2_000, 20), ("none", 20, 0)]
)
def test_training_set_materializes_at_most_minority_rows(
    spark, monkeypatch, balancing, frauds, stored_rows
):
    row_counts = []

    def scratch_table_spy(df, **options):
        table = ScratchTable(df, **options)
        row_counts.append(table.rows.count())
        return table

    monkeypatch.setattr(training, "ScratchTable", scratch_table_spy)
    with TrainingSet(
        make_labelled_df(spark, 20, 2_000), Recipe("id", ("x",), balancing=balancing)
    ) as train:
        assert train.class_sizes() == (2_000, frauds)
    assert sum(row_counts) == stored_rows


def test_draw_arrays_stay_bounded_under_extreme_class_imbalance(spark, at_any_size):
    labelled_df = make_labelled_df(spark, 6, 20_006)
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    synthetic_df = generate_synthetic_rows(
        labelled_df, ["x"], "id", store=materialize_spy
    )
    assert_same_rows(
        synthetic_df, generate_synthetic_rows(labelled_df, ["x"], "id"), tolerance=0
    )
    lengths = [len(row.draws) for row in materialized_dfs[0].collect()]
    assert sum(lengths) == 20_000 and max(lengths) < 2 * DRAWS_PER_ROW
