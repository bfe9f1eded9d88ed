"""Shared fixtures for the Spark session and temporary storage."""

import os
import uuid
from pathlib import Path

import pytest

from tests import odd_tables
from tests.helpers import SHORT_LIVED_JVM, FileStreamSource, CrashInjector
from tidehouse.session import build_session
from tidehouse.streaming.runs import Run
from tidehouse.warehouse.catalog import create_database
from tidehouse.warehouse.folders import Folder
from tidehouse.warehouse.table import Table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{SHORT_LIVED_JVM} -Dderby.system.home={temp_dir}",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tidehouse-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return the directories of exported tables for the generated, edge-case and empty datasets."""
    return {
        "generated": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "odd": odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.ROWS),
        "empty": odd_tables.write(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(params=["generated", "odd", "empty"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def new_table(spark, folder):
    """Return a factory for handles to tables that do not exist yet, in a per-test database."""
    database = f"test_{uuid.uuid4().hex}"
    create_database(spark, database, (folder / "warehouse").path)
    return lambda: Table(spark, f"{database}.table_{uuid.uuid4().hex[:8]}")


@pytest.fixture
def run(folder):
    return Run(folder / "checkpoint")


@pytest.fixture
def new_inbox(spark, tmp_path):
    return lambda schema: FileStreamSource(
        spark, tmp_path / f"inbox-{uuid.uuid4().hex[:8]}", schema
    )


@pytest.fixture
def stops(monkeypatch):
    return CrashInjector(monkeypatch)
