import pytest

from txnrisk.models.preparation import FeatureScale, Preparation


def test_feature_statistics_are_computed_in_one_query_without_explode(
    spark, monkeypatch
):
    columns = [f"id * {factor} AS x{factor}" for factor in range(20)]
    df = spark.range(2).selectExpr(*columns, "double('nan') AS unknown")
    original_collect, plans = type(df).collect, []

    def spy_collect(query_df):
        plans.append(query_df._jdf.queryExecution().optimizedPlan().toString())
        return original_collect(query_df)

    monkeypatch.setattr(type(df), "collect", spy_collect)
    *scales, unknown_scale = Preparation.fit(df, df.columns).scales
    expected = pytest.approx([factor / 2 for factor in range(20)])
    assert (
        [scale.centre for scale in scales]
        == expected
        == [scale.spread for scale in scales]
    )
    assert unknown_scale == FeatureScale("unknown")
    assert len(plans) == 1 and "Generate" not in plans[0]
    assert Preparation.fit(df.limit(0), ["x1"]).scales == (FeatureScale("x1"),)
