"""Shared fixtures: one local Spark session with its own scratch folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from pedalflow.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "local[4]",
        spark__sql__shuffle__partitions="8",
        spark__sql__warehouse__dir=os.path.join(scratch, "warehouse"),
        spark__checkpoint__dir=os.path.join(scratch, "checkpoints"),
        spark__driver__memory="4g",
        spark__ui__showConsoleProgress="false",
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
