import pytest


@pytest.fixture
def many_levels(monkeypatch):
    """Lower the bucket fan-in so words from only a few chunks pass through multiple levels."""
    monkeypatch.setattr("txnrisk.llm.word_chunks.SENDERS_PER_BUCKET", 2)
