"""Shared fixtures: one local Spark session and the test tables.

``TEST_DATA_DIR`` names the folder holding the sf0.001, sf0.01 and sf0.1 table folders and the
``odd`` folder with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from lanecast.session import DEFAULT_CONF


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{scale}")


def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lanecast-tests-")
    builder = SparkSession.builder.master("local[*]").appName("lanecast-tests")
    for k, v in {**DEFAULT_CONF, "spark.sql.shuffle.partitions": "8",
                 "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                 "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
                 "spark.driver.memory": "4g"}.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()
