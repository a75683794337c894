import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows, run_sql
from txnrisk.columns import HISTORY_FEATURES
from txnrisk.jobs import feature_table
from txnrisk.jobs.feature_table import FeatureTable
from txnrisk.operators.upsert import count_distinct_keys
from txnrisk.plans.features_sql import HISTORY_FEATURE_TABLE
from txnrisk.sources.formats import create_small_table


def stop(*_, **__):
    raise InterruptedError


def test_incremental_load_handles_interruptions_and_duplicate_batches(
    spark, odd_dir, odd_transactions, as_if_huge, tmp_path, monkeypatch
):
    def open_table():
        return FeatureTable(spark, tmp_path, look_ahead=True)

    first_batch = odd_transactions.where("txn_id < 300")
    second_batch = odd_transactions.where("txn_id BETWEEN 300 AND 700")
    open_table().add(first_batch)
    snapshot = open_table().read().toArrow()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(feature_table, "history_features", stop)
        open_table().add(odd_transactions.where("txn_id BETWEEN 300 AND 900"))
    assert_same_rows(open_table().read(), snapshot)

    open_table().add(second_batch.union(second_batch))
    open_table().add(first_batch)
    monkeypatch.setattr(feature_table, "MAX_NAMED_CARDS", 0)
    open_table().add(odd_transactions.where("txn_id > 500"))

    stored = open_table().read().select("txn_id", *HISTORY_FEATURES)
    assert_same_rows(stored, run_sql(HISTORY_FEATURE_TABLE, odd_dir))


def test_bitmap_distinct_key_count_is_exact(spark):
    keys = [*range(-130, 130), 2**63 - 1, -(2**63), 2**40]
    df = create_small_table(
        spark, [(key,) for key in [*keys, *keys[::3], None]], "id bigint"
    )
    assert count_distinct_keys(df, "id") == len(keys)
    assert count_distinct_keys(df.limit(0), "id") == 0


def test_rejects_late_arriving_row(spark, odd_transactions, tmp_path):
    table = FeatureTable(spark, tmp_path)
    table.add(odd_transactions.where("txn_id != 20"))
    with pytest.raises(ValueError, match="txn_id 20 arrived after"):
        table.add(odd_transactions)


def test_small_batch_writes_incrementally_and_updates_card_totals(
    spark, odd_transactions, tmp_path
):
    table = FeatureTable(spark, tmp_path, look_ahead=True)
    table.add(odd_transactions)
    mtimes_before = {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")
    }

    card = odd_transactions.dropna().first().credit_card_number
    card_df = odd_transactions.where(col("credit_card_number") == card)
    table.add(
        card_df.orderBy("txn_id").limit(2).withColumn("txn_id", col("txn_id") + 10**6)
    )
    new_files = set(tmp_path.rglob("*.parquet")) - set(mtimes_before)
    assert all(
        file.stat().st_mtime_ns == mtime for file, mtime in mtimes_before.items()
    )
    assert sum(pq.read_metadata(file).num_rows for file in new_files) <= 2 + 2 + 1

    stored = table.read().dropna(subset="credit_card_number").toPandas()
    totals = stored.groupby("credit_card_number").txn_id.transform("size")
    assert list(stored.num_transactions_by_cc) == list(totals)
    assert (stored.credit_card_number == card).sum() == card_df.count() + 2


@pytest.mark.parametrize("look_ahead", [False, True])
def test_empty_first_batch_creates_empty_table(
    spark, odd_transactions, tmp_path, look_ahead
):
    table = FeatureTable(spark, tmp_path, look_ahead=look_ahead)
    table.add(odd_transactions.limit(0))
    assert table.read().select(*HISTORY_FEATURES).isEmpty()
