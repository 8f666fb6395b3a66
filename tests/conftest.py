"""Shared fixtures: one local Spark session and the folders of the sample extracts.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
environment variable ``TEST_DATA_DIR``; tests that read extracts fail when it is unset.
"""

from __future__ import annotations

import os

import pytest

from procura.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[8]", shuffle_partitions=8, app_name="procura-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1 and odd")
    return root


@pytest.fixture(scope="session")
def small(data_root) -> str:
    """The smallest sample delivery."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """A small delivery with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")
