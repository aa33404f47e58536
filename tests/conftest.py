import os

import pytest

from shelfline.operators.slicing import HOT_KEY_ROWS_CONFIG_KEY
from shelfline.session import build_session, configured
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so use one with daylight saving time and a half-hour offset.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Small Arrow batches make every key cross batch boundaries.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    session = build_session("shelfline tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def sliced(spark):
    """Treat every key with a disproportionate share of the rows as a hot key, regardless of table size."""
    with configured(spark, {HOT_KEY_ROWS_CONFIG_KEY: "1"}):
        yield


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def output(spark, tmp_path):
    """Yield an output directory path, then stop any streaming queries left running by a failed test."""
    yield str(tmp_path / "output")
    for query in spark.streams.active:
        query.stop()


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_data():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    made_up.write_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session", params=["small_data", "odd_data"])
def any_data(request):
    return request.getfixturevalue(request.param)
