import os
from pathlib import Path

import pytest

from tests import odd_tables
from txnrisk.operators.skew import MAX_BROADCAST_BYTES, MIN_SLICE_ROWS
from txnrisk.session import get_session
from txnrisk.sources.tables import MODEL_INPUTS, TRANSACTIONS

EDGE_CASE_ROW_COUNT = 400


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sf0.01 tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, sample_dir) -> str:
    return odd_tables.write_data_folder(
        tmp_path_factory.mktemp("odd"), EDGE_CASE_ROW_COUNT, sample_dir
    )


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd_transactions(spark, odd_dir):
    return TRANSACTIONS.read(spark, odd_dir)


@pytest.fixture(scope="session")
def odd_population(spark, odd_dir):
    return MODEL_INPUTS.read(spark, odd_dir)


@pytest.fixture
def as_if_huge(spark):
    """Force the large-table code paths on small inputs: sliced groups and no broadcast lookups."""
    settings = {MIN_SLICE_ROWS: "16", MAX_BROADCAST_BYTES: "0"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["small", "huge"])
def at_any_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
