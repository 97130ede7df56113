from __future__ import annotations

import os
import time
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shoptrail import Database, FolderStore, build_session
from tests.awkward_shop import generate_edge_case_tables
from tests.support import LandingZone, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Collected timestamps are converted to the time zone of the Python process.
    os.environ["TZ"] = "UTC"
    time.tzset()
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "shoptrail-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> FolderStore:
    return FolderStore(spark, str(tmp_path / "results"))


@pytest.fixture
def database() -> Database:
    """Return an in-memory Derby database embedded in the test JVM."""
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture
def inbox(tmp_path: Path) -> LandingZone:
    return LandingZone(tmp_path / "inbox")


@pytest.fixture
def namespace(spark: SparkSession) -> str:
    """Create an empty namespace in the session's in-memory catalog."""
    name = f"shop_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name
