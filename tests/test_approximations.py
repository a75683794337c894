"""Check that approximate jobs stay within their stated error bounds of the exact results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.support import get_physical_plan, run_sql
from txnrisk.operators.distributions import density_curves
from txnrisk.operators.metrics import Evaluation
from txnrisk.operators.sketches import sketch_quantiles
from txnrisk.plans import distributions, evaluation, profiles
from txnrisk.plans.distributions_sql import CLASS_DENSITY
from txnrisk.sources.tables import MODEL_INPUTS, MODEL_SCORES, TRANSACTIONS


def read_finite_values(table, data_dir):
    pdf = run_sql(f"FROM {table.name}", data_dir).to_pandas(integer_object_nulls=True)
    return pdf.mask(pdf.isin([np.inf, -np.inf]))


def assert_near_rank(values, estimate, probability):
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def assert_curves_close(approximate, exact, group_cols):
    joined = exact.merge(
        approximate, on=[*group_cols, "point_no"], suffixes=("", "_found")
    )
    assert len(joined) == len(exact) == len(approximate)
    assert list(joined.grid_value_found) == pytest.approx(list(joined.grid_value))
    peak = joined.groupby(group_cols).density.transform("max")
    assert ((joined.density_found - joined.density).abs() <= 0.01 * peak).all()


def assert_metrics_close(approximate, exact):
    actual, exact = (df.orderBy("model_name").toPandas() for df in (approximate, exact))
    tolerances = {
        "row_count": 0,
        "fraud_count": 0,
        "auc": 0.002,
        "aucpr": 0.01,
        "ks": 0.01,
    }
    for name, tolerance in tolerances.items():
        pd.testing.assert_series_equal(
            actual[name], exact[name], rtol=0, atol=tolerance
        )


def test_distinct_counts(spark, data_dir):
    pdf = read_finite_values(TRANSACTIONS, data_dir)
    actual = profiles.profile_distinct_approx(spark, data_dir).collect()
    assert [row.column_name for row in actual] == list(pdf.columns)
    for name, non_null_count, estimate in actual:
        assert estimate <= non_null_count == pdf[name].count()
        assert estimate == pytest.approx(pdf[name].nunique(), rel=0.05)


def test_percentiles(spark, data_dir):
    pdf = read_finite_values(TRANSACTIONS, data_dir)
    actual = profiles.profile_quantiles_approx(spark, data_dir).collect()
    assert len(actual) == 30
    for name, percent, count, estimate in actual:
        assert count == pdf[name].count()
        assert_near_rank(pdf[name].dropna(), estimate, percent / 100)


def test_class_shares_are_exact_for_approximate_bin_edges(spark, data_dir):
    pdf = read_finite_values(MODEL_INPUTS, data_dir).astype(float)
    actual = distributions.bivariate_shares_approx(spark, data_dir).collect()
    assert (
        len(actual) == 5 * pdf.drop(columns=["row_id", "is_fraud"]).notna().any().sum()
    )
    for row in actual:
        values = pdf[row.feature_name]
        assert_near_rank(values.dropna(), row.upper_edge, (row.bin_no + 1) / 5)
        in_bin = values.between(
            row.lower_edge, row.upper_edge, "right" if row.bin_no else "both"
        )
        assert row.no_fraud_users == in_bin[pdf.is_fraud == 0].sum()
        assert row.fraud_percent == pytest.approx(
            100 * in_bin[pdf.is_fraud == 1].mean()
        )


def test_density_curves(spark, odd_dir):
    actual = distributions.class_density_approx(spark, odd_dir).toPandas()
    exact = run_sql(CLASS_DENSITY, odd_dir).to_pandas()
    assert_curves_close(actual, exact, list(distributions.VIOLIN_GROUP))


def test_density_curves_with_grid_much_coarser_than_bandwidth(spark):
    outlier_expr = "CASE id WHEN 0 THEN -500 WHEN 1 THEN 777 ELSE sin(id) END AS value"
    df = spark.range(100_000).selectExpr("'a' AS name", outlier_expr)
    actual = density_curves(df, ["name"], approximate=True).toPandas()
    assert_curves_close(actual, density_curves(df, ["name"]).toPandas(), ["name"])


def test_ranking_metrics(spark, data_dir):
    exact = Evaluation(
        MODEL_SCORES.read(spark, data_dir), ["model_name"]
    ).ranking_metrics()
    assert_metrics_close(evaluation.ranking_metrics_approx(spark, data_dir), exact)


def test_ranking_metrics_are_independent_of_other_models(spark, at_any_size):
    scores = spark.range(60_000).selectExpr(
        "nullif(id % 150, 1) AS model_name",
        "int(id % 7 < 3) AS is_fraud",
        "sin(id) + is_fraud AS score",
    )

    def estimate(df):
        return (
            Evaluation(df, ["model_name"])
            .approximate_ranking_metrics(steps=20)
            .collect()
        )

    grouped = estimate(scores)
    single = estimate(scores.where("model_name IS NULL"))
    assert len(grouped) == 150 and {row.row_count for row in grouped} == {400}
    assert [row[1:] for row in grouped if row.model_name is None] == [
        pytest.approx(single[0][1:])
    ]


def test_ranking_metrics_with_clustered_or_tied_scores(spark):
    scores = spark.range(200_000).selectExpr(
        "id % 2 AS model_name",
        "int(id % 7 = 0) AS is_fraud",
        "sin(id) + is_fraud AS risk",
        "if(model_name = 0, 0.5 + 1e-9 * risk, greatest(risk, 0.9)) AS score",
    )
    evaluator = Evaluation(scores, ["model_name"])
    assert_metrics_close(
        evaluator.approximate_ranking_metrics(), evaluator.ranking_metrics()
    )


def test_two_level_sketch_merge_stays_within_error_bound(spark):
    row_count = 3_000_000
    probabilities = [0.001, 0.25, 0.5, 0.95]
    df = spark.range(row_count, numPartitions=16)
    value_cols = [col("id").cast("double"), lit(None).cast("double")]
    quantiles_df = sketch_quantiles(df, value_cols, probabilities, merge_groups=4)
    plan = get_physical_plan(quantiles_df)
    assert plan.index("Exchange SinglePartition") < plan.index(
        "Exchange hashpartitioning(_tasks"
    )

    id_stats, null_stats = sorted(quantiles_df.collect())
    assert id_stats[1:4] == (row_count, 0, row_count - 1) and null_stats[1:] == (
        0,
        None,
        None,
        None,
    )
    assert np.array(id_stats.quantiles) / row_count == pytest.approx(
        probabilities, abs=0.001
    )
