"""Shared fixtures for the Spark session and test datasets."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ledgerfold.functions.periods import TODAY_VARIABLE
from ledgerfold.session import build_session
from tests import awkward_data, event_log
from tests.support import RUN_DATE, sample_folder


@pytest.fixture(scope="session", autouse=True)
def pinned_today() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(TODAY_VARIABLE, RUN_DATE.isoformat())
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    (tmp_dir / "events").mkdir()
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.eventLog.dir": str(tmp_dir / "events"),
            **event_log.SETTINGS,
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    tmp_dir = tmp_path_factory.mktemp("awkward")
    awkward_data.write_tables(tmp_dir, awkward_data.make_tables())
    return str(tmp_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a dataset in which every table except ``job_specs`` is empty."""
    tmp_dir = tmp_path_factory.mktemp("empty")
    awkward_data.write_tables(
        tmp_dir, {"job_specs": awkward_data.make_tables()["job_specs"]}
    )
    return str(tmp_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
