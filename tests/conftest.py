"""Shared fixtures: one Spark session, landing directories and an empty warehouse per test."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gridlens.session import build_session
from gridlens.sinks.warehouse import Warehouse
from tests.awkward_landing import write_edge_case_landing


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("default-database")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return a landing directory with 10 zones and 10 sites."""
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_folder() -> str:
    """Return a landing directory with 100 zones, for accuracy tests where 10 zones give too few samples."""
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_edge_case_landing(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case landing directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def learnable(folder: str, sample_folder: str) -> bool:
    """Return whether accuracy assertions apply; the edge-case measurements are pure noise."""
    return folder == sample_folder


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
