"""Shared fixtures: one Spark session and the data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from basketlens.session import build_session

DATA_ROOT = os.environ.get("TEST_DATA_DIR")


def data_dir(name: str) -> str:
    """A sample folder below the folder named by TEST_DATA_DIR (which must be set)."""
    if not DATA_ROOT:
        raise RuntimeError("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01, sf0.1 and odd")
    path = os.path.join(DATA_ROOT, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="session")
def data_root():
    data_dir("sf0.01")
    return DATA_ROOT


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", 8, extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="ckpt-")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
