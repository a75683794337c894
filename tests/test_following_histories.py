import pytest

from tests.support import assert_same_rows
from txnrisk.operators import card_history
from txnrisk.operators.card_history import CardHistory
from txnrisk.operators.features import history_features
from txnrisk.operators.skew import MIN_SLICE_ROWS
from txnrisk.streaming import card_features

HOT_CARD = 0


@pytest.fixture
def payments(spark):
    """Yield skewed synthetic payments: half on the hot card, the rest across 29 other cards."""
    cols = card_history.DEFAULT_COLUMNS
    spark.conf.set(MIN_SLICE_ROWS, "32")
    yield spark.range(400).selectExpr(
        f"id AS {cols.key}",
        f"if(id % 2 = 0, {HOT_CARD}, 1 + id % 29) AS {cols.card}",
        f"id * 60 AS {cols.time}",
        f"if(id % 11 = 0, NULL, 'shop' || id % 3) AS {cols.merchant}",
        f"if(id % 7 = 0, NULL, 50 + 40 * sin(id)) AS {cols.amount}",
        f"60 * sin(3 * id) AS {cols.latitude}",
        f"90 * cos(5 * id) AS {cols.longitude}",
    )
    spark.conf.unset(MIN_SLICE_ROWS)


def test_batch_summarises_only_sliced_cards(spark, payments, tmp_path, monkeypatch):
    summarised_cards = set()
    original_summarise = CardHistory._summarise

    def spy_summarise(history, transactions):
        summarised_cards.update(
            card for (card,) in transactions.select("_card").collect()
        )
        return original_summarise(history, transactions)

    monkeypatch.setattr(CardHistory, "_summarise", spy_summarise)
    card_features.get_or_init_state_key_count(spark, tmp_path, 400)
    stream_df = card_features.backfill(
        payments, tmp_path, card_features.start_card_features, batches=2
    )
    assert summarised_cards == {HOT_CARD}
    batch_df = history_features(CardHistory.of(payments), look_ahead=False)
    assert_same_rows(stream_df, batch_df.select(*stream_df.columns))
