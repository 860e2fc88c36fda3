"""Shared fixtures: one local Spark session per test run and the folders of
the test tables (sf0.001, sf0.01, sf0.1 below $TEST_DATA_DIR)."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from sextant.session import local_session

    scratch = tempfile.mkdtemp(prefix="sextant-test-")
    session = local_session(cores=8, app="sextant-tests", scratch=scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture()
def scratch_dir(tmp_path) -> str:
    return str(tmp_path)
