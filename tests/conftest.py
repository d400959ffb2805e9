import os
from pathlib import Path

import pytest

from lanewise.session import get_session
from tests.odd_data import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a daylight saving time zone to expose time zone dependencies."""
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Chicago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_values = {}

    def override_conf(key: str, value) -> None:
        original_values.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory, which has about 80,000 readings."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(root) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Create a data directory with nulls, duplicates, extreme values and malformed files."""
    return write_tables(spark, tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Create a data directory of empty tables."""
    return write_tables(spark, tmp_path_factory.mktemp("empty"), {})
