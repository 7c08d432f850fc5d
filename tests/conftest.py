"""Shared fixtures: one local Spark session and the folders of the test tables.

`TEST_DATA_DIR` names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os

import pytest

from telemetra.session import build_session

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
# Python workers started by the session import the package from here.
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in (ROOT, os.environ.get("PYTHONPATH", "")) if p)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[8]", shuffle_partitions=8, app_name="telemetra-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)
