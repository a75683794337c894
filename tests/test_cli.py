import pyarrow.parquet as pq
import pytest

from tests import odd_tables
from tests.support import assert_same_rows
from txnrisk.cli import build_parser
from txnrisk.models.store import load_model
from txnrisk.sources.outputs import read_output
from txnrisk.sources.tables import SCORE_REQUESTS, TRANSACTIONS


def run(spark, *argv):
    args = build_parser().parse_args([str(arg) for arg in argv])
    return args.command(spark, args)


def test_trains_and_serves_model_from_csv_with_custom_columns_and_no_key(
    spark, odd_dir, tmp_path
):
    payments = odd_tables.to_arrow_table(
        TRANSACTIONS, sorted(odd_tables.transactions(300))
    ).to_pandas()
    renames = {"is_fraud": "Class", "amount": "Amount", "txn_time": "timestamp"}
    payments.drop(columns="txn_id").rename(columns=renames).to_csv(
        tmp_path / "raw.csv", index=False
    )
    study_dir = tmp_path / "study"
    model_dir = tmp_path / "study" / "final_model"
    options = """--file-order --label Class --amount Amount --time timestamp --balancing none
                 --dropped credit_card_number timestamp merchant latitude longitude signal_b
                 --classifiers logistic --folds 2 --trials 1"""
    run(spark, "study", tmp_path / "raw.csv", study_dir, *options.split())
    assert load_model(spark, model_dir).features[:4] == [
        "Amount",
        "is_online",
        "signal_a",
        "time_between_transactions",
    ]
    test_set = (
        read_output(spark, study_dir, "scored_test_set")
        .toPandas()
        .sort_values("txn_id")
    )
    assert list(test_set.Class.fillna(9)) == list(payments.is_fraud.fillna(9).tail(60))

    input_path = study_dir / "scored_test_set.parquet"
    scored = run(spark, "score", input_path, tmp_path / "scored", "--model", model_dir)
    assert sorted(scored.toPandas().score) == sorted(test_set.score)

    bands = run(
        spark, "explain", input_path, tmp_path / "why", "--model", model_dir
    ).toPandas()
    assert set(bands.groupby("feature_name").row_count.sum()) == {60}
    options = ["--model", model_dir, "--label", "Class", "--amount", "Amount"]
    chosen_cuts = run(spark, "cuts", input_path, tmp_path / "cuts", *options)
    assert_same_rows(chosen_cuts, read_output(spark, study_dir, "chosen_cuts"))

    requests_path = SCORE_REQUESTS.path(odd_dir)
    responses = run(
        spark, "serve", requests_path, tmp_path / "answers", "--model", model_dir
    )
    assert responses.count() == len(pq.read_table(requests_path)["request_id"].unique())


def test_features_without_look_ahead_exclude_future_payments(spark, odd_dir, tmp_path):
    features_df = run(
        spark, "features", TRANSACTIONS.path(odd_dir), tmp_path, "--no-look-ahead"
    )
    pdf = (
        features_df.dropna(subset="credit_card_number").toPandas().sort_values("txn_id")
    )
    prior_counts = pdf.groupby("credit_card_number").cumcount()
    assert list(pdf.num_transactions_by_cc) == list(prior_counts + 1)


def test_report_infers_column_roles_for_arbitrary_table(spark, tmp_path):
    path = tmp_path / "table.parquet"
    spark.range(50).selectExpr("id * 2 AS size", "int(id > 39) AS bad").write.parquet(
        str(path)
    )
    overview = run(spark, "report", path, tmp_path / "report", "--label", "bad")
    assert overview.where("column_name = 'size'").first().fraud_mean == 89
    histogram = read_output(spark, tmp_path / "report", "profile_histogram")
    assert (
        histogram.select("column_name", "value_count").collect() == [("size", 5)] * 10
    )


def test_runs_builtin_job_by_name_and_saves_result(spark, odd_dir, tmp_path):
    result = run(
        spark, "run", "decisions.top_cuts", odd_dir, "--save", tmp_path / "cuts.csv"
    )
    assert {row.cut_no for row in result.collect()} == {95, 96, 97, 98, 99}
    with pytest.raises(SystemExit):
        run(spark, "run", "decisions.nothing", odd_dir)
