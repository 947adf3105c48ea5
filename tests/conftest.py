"""Shared test fixtures: one local session and the landed test tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="portfel-tests-")
    session = (SparkSession.builder.master("local[4]").appName("portfel-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


def tables_dir(scale: str) -> str:
    """Folder of the landed test tables at one scale ('sf0.001', 'sf0.01', 'sf0.1', 'odd')."""
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{scale}"


@pytest.fixture(scope="session")
def small_tables() -> str:
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    return tables_dir("odd")
