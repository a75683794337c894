"""Tests for saved job outputs, including reruns that overwrite the same output directory."""

from tests.support import assert_same_rows, column, run_sql
from txnrisk.operators.woe import load_woe
from txnrisk.plans import features, features_sql, profiles, profiles_sql
from txnrisk.sources.outputs import read_output

REPORT_TABLES = {
    "profile_table": profiles_sql.PROFILE_TABLE,
    "profile_columns": profiles_sql.PROFILE_COLUMNS,
    "profile_numeric": profiles_sql.PROFILE_NUMERIC,
    "profile_histogram": profiles_sql.PROFILE_HISTOGRAM,
    "profile_top_values": profiles_sql.PROFILE_TOP_VALUES,
    "assoc_pearson": profiles_sql.PEARSON_CORRELATIONS,
    "assoc_uncertainty": profiles_sql.UNCERTAINTY_COEFFICIENTS,
    "assoc_correlation_ratio": profiles_sql.CORRELATION_RATIOS,
}


def test_rerun_overwrites_all_report_tables(spark, sample_dir, odd_dir, tmp_path):
    for data_dir in (sample_dir, odd_dir):
        profiles.raw_data_report(spark, data_dir, tmp_path, name="monthly")
    for name, sql in REPORT_TABLES.items():
        assert_same_rows(
            read_output(spark, tmp_path / "monthly", name), run_sql(sql, odd_dir)
        )


def test_rerun_overwrites_feature_sets_and_woe_encoding(
    spark, sample_dir, odd_dir, tmp_path
):
    for data_dir in (sample_dir, odd_dir):
        features.build_feature_sets(spark, data_dir, tmp_path)
    for split_name in ("train", "test"):
        saved_df = spark.read.parquet(
            f"{tmp_path}/feature_sets.parquet/split_name={split_name}"
        )
        sql = f"""SELECT * EXCLUDE (split_name) FROM ({features_sql.FEATURE_SETS})
                  WHERE split_name = '{split_name}'"""
        assert_same_rows(saved_df, run_sql(sql, odd_dir))
    encoding_df = load_woe(spark, tmp_path / "merchant_woe.json", "merchant")
    assert_same_rows(encoding_df, run_sql(features_sql.WOE_FIT, odd_dir))
