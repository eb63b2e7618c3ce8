"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
# Python workers import the package from the same checkout.
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in [REPO, os.environ.get("PYTHONPATH", "")] if p)


def data_dir(name: str) -> str:
    """A folder of the test data set named by TEST_DATA_DIR (sf0.001, sf0.01, odd...)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    from roadlens.session import build_session
    scratch = tempfile.mkdtemp(prefix="roadlens-tests-")
    session = build_session(
        "roadlens-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.sql.session.timeZone": "UTC",
              "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
              "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="roadlens-run-")
