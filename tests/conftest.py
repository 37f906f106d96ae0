"""Shared fixtures: one local Spark session, the test-data folders, DuckDB comparisons."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from ledgerlift.session import local_session

HERE = Path(__file__).resolve().parent


@pytest.fixture(scope="session")
def spark():
    # Python workers import the package and the test helpers (test transports) from here.
    os.environ["PYTHONPATH"] = os.pathsep.join(
        [str(HERE.parent), str(HERE)] + ([os.environ["PYTHONPATH"]] if os.environ.get("PYTHONPATH") else []))
    session = local_session(cores=8, shuffle_partitions=8, app="ledgerlift-tests")
    yield session
    session.stop()
