"""Shared fixtures: one Spark session for all tests, plus their input and output directories."""

from __future__ import annotations

import os

import pytest

from stopclock.plans.warehouse import Warehouse
from stopclock.session import get_local_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Neither UTC nor the transit network's time zone, to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_local_session(settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return made_up.awkward_tables()


@pytest.fixture(scope="session")
def awkward_tables(awkward_rows, tmp_path_factory) -> str:
    """Write the edge-case rows as input tables of three files each and return their directory."""
    input_dir = tmp_path_factory.mktemp("awkward")
    for file_index in range(3):
        made_up.deliver(
            input_dir,
            **{name: rows[file_index::3] for name, rows in awkward_rows.items()},
        )
    return str(input_dir)


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
