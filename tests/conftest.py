import os
from pathlib import Path

import pytest

from footfall.session import local_session
from footfall.sources.landing import LandingFolder
from footfall.sources.warehouse import Warehouse
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    """A session in a time zone far from UTC, to catch results that depend on the time zone."""
    session = local_session(
        4,
        {
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample snapshots sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample snapshots", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory) -> str:
    """A small snapshot of edge cases: ties, duplicates, boundary values and unusual strings."""
    return made_up.write_snapshot(
        tmp_path_factory.mktemp("tangled"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def wandering_dir(tmp_path_factory) -> str:
    """A snapshot of long journeys that span the time buckets used to partition a visitor's hits."""
    snapshot_dir = tmp_path_factory.mktemp("wandering")
    return made_up.write_snapshot(snapshot_dir, silver_hits=made_up.make_journey_hits())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A snapshot whose tables have no rows."""
    return made_up.write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def landing(spark, tmp_path) -> LandingFolder:
    (tmp_path / "landing").mkdir()
    return LandingFolder(spark, tmp_path / "landing")
