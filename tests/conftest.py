"""Fixtures shared by all tests."""

import pytest

from reelmill.session import build_session
from reelmill.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.building import write_tables
from tests.comparing import LARGE_DATA_SETTINGS, make_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            # A large UTC offset and daylight saving time expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_as_if_large(spark):
    """Return a separate session that forces large-data code paths on small tables."""
    return make_session(spark, LARGE_DATA_SETTINGS)


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    """Write small input tables covering edge cases and return their folder."""
    folder = tmp_path_factory.mktemp("awkward")
    write_tables(folder, **generate_edge_case_tables())
    return str(folder)


@pytest.fixture
def inputs(tmp_path):
    """Create an empty folder for input tables."""
    folder = tmp_path / "inputs"
    folder.mkdir()
    return folder


@pytest.fixture
def warehouse(spark, tmp_path, inputs):
    """Create a warehouse initialized from the tables in ``inputs``."""
    return Warehouse(spark, str(tmp_path / "warehouse"), start_from=str(inputs))
