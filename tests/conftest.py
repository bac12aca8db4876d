"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from flowsieve.deployment import Deployment
from flowsieve.model.forest import ThreatModel, fit
from flowsieve.schemas import FLOW
from flowsieve.session import CHECKPOINT_DIR, build_session
from tests import builders
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Daylight saving time starts in this zone on 9 March 2025, which exposes time-zone-dependent results.
        "spark.sql.session.timeZone": "America/New_York",
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
    }
    session = SparkSession.getActiveSession() or build_session(
        "flowsieve-tests", settings
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def site(spark, tmp_path) -> Deployment:
    return Deployment.at(spark, tmp_path / "site")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return builders.write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return builders.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def model(spark) -> ThreatModel:
    """Train a small random forest that perfectly classifies flows from ``builders.make_separable_flow``."""
    return fit(
        builders.create_dataframe(spark, builders.make_training_flows(), FLOW),
        builders.SMALL_FOREST,
    )
