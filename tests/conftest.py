"""Shared pytest fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from quayside.operators.hot_keys import ROWS_PER_SAMPLE_SETTING
from quayside.operators.joins import BROADCAST_BYTES_SETTING
from quayside.session import build_session, defaults
from tests.awkward import write_edge_case_folder, write_empty_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session that retries failed tasks once and uses a non-UTC zone to expose time zone bugs."""
    settings = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[4, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Force large-input code paths: disable size-based broadcasts and treat common keys as hot."""
    settings = {
        BROADCAST_BYTES_SETTING: -1,
        ROWS_PER_SAMPLE_SETTING: 2,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with defaults(spark, settings):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test once with default settings and once with ``as_if_large``."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_folder(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    write_empty_folder(folder)
    return str(folder)
