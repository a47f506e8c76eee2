import os
from pathlib import Path

import pytest

from tailgauge.session import build_session, scoped_settings
from tests.building import add_rows, generate_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def odd_time_zone(spark):
    """Run all tests with a fractional-hour UTC offset, since results must not depend on the session time zone."""
    with scoped_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Edge-case dataset whose deduplicated closes contain no implausible moves."""
    return add_rows(
        tmp_path_factory.mktemp("awkward"),
        **generate_edge_case_tables(seed=1, wild=False)
    )


@pytest.fixture(scope="session")
def wild_data(tmp_path_factory) -> str:
    """Edge-case dataset whose deduplicated closes include zero, negative and implausible values."""
    return add_rows(
        tmp_path_factory.mktemp("wild"), **generate_edge_case_tables(seed=2, wild=True)
    )


@pytest.fixture
def warehouse(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def every_group_is_hot(spark):
    """Use many small shuffle partitions without AQE coalescing, so that even small groups span partitions."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 23,
    }
    with scoped_settings(spark, settings):
        yield
