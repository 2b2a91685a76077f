import os
from pathlib import Path
from shutil import copytree

import pytest

from hemicycle.jobs.refresh import full_refresh
from hemicycle.session import build_session
from tests import corpus, odd_data
from tests.support import LARGE_DATA_CONF, settings, write_tables, write_tree


@pytest.fixture(scope="session")
def spark():
    """A SparkSession in a time zone with daylight saving time, which must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to a realistic sample download and database."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return odd_data.build(seed=7)


@pytest.fixture(scope="session")
def odd(tmp_path_factory, odd_rows) -> str:
    """Path to a small download and database covering edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def first_run(spark, tmp_path_factory) -> Path:
    """Path to the tables loaded from the test corpus in the sibling ``tree`` directory."""
    base_dir = tmp_path_factory.mktemp("first_run")
    download_dir = write_tree(base_dir / "tree", corpus.files())
    full_refresh(spark, download_dir, str(base_dir / "tables"), run_id="monday")
    return base_dir / "tables"


@pytest.fixture
def location(first_run, tmp_path) -> str:
    """Path to a per-test copy of the ``first_run`` tables that is safe to modify."""
    return str(copytree(first_run, tmp_path / "tables"))
