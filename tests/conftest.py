"""Shared Spark session and input table fixtures."""

import contextlib
import os
from pathlib import Path

import pytest

from tests.plain.corpora import Corpora
from tests.plain.crawl import Crawl
from tests.support.awkward import build_edge_case_rows
from tests.support.tables import Tables
from wokflow.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "ERROR",
    }
    # Simulate a cluster: workers cannot import the package from their working directory, and failed tasks are retried.
    with contextlib.chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*, 2]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(spark, tmp_path_factory) -> Tables:
    """Return the sample tables selected by TEST_TABLES (default sf0.01), with edge-case rows added to each."""
    sample_tables = Tables(
        Path(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_TABLES", "sf0.01"))
    )
    augmented_tables = Tables(tmp_path_factory.mktemp("tables"))
    for name, rows in build_edge_case_rows().items():
        augmented_tables.copy_from(sample_tables, name).add(name, rows)
    return augmented_tables


@pytest.fixture
def scratch(spark, tmp_path) -> Tables:
    """Provide an empty directory for test-specific input tables."""
    return Tables(tmp_path / "inputs")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "outputs")


@pytest.fixture(scope="session")
def corpora(tables) -> Corpora:
    return Corpora(tables)


@pytest.fixture(scope="session")
def crawled(tables) -> Crawl:
    return Crawl(tables.rows("crawl_pages"))
