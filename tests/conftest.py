"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from forecourt.session import get_session
from tests import datasets
from tests.helpers import LARGE_SCALE_CONF, settings


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1.", False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "forecourt tests",
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            # Use a zone with daylight saving to expose time-zone-dependent arithmetic.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Realistic tables of about 2,000 customers."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Realistic tables of about 20,000 customers, enough to evaluate models and sketches."""
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small tables of edge cases: ties, boundary values, nulls and duplicates."""
    return datasets.write_tables(
        tmp_path_factory.mktemp("awkward"), datasets.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Empty versions of all raw tables."""
    return datasets.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_huge(spark):
    """Force large-scale code paths by lowering the hot key threshold and disabling auto-broadcast."""
    with settings(spark, LARGE_SCALE_CONF):
        yield
