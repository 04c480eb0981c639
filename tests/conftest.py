"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stallbook.plans.load.schema import run_full_load
from stallbook.session import build_session, clone_session
from stallbook.sources.feeds import Feeds
from stallbook.sources.warehouse import Warehouse
from tests.made_up import make_edge_case_tables, write_export

# The tests run thousands of tiny jobs, for which the optimising JIT compiler costs more time than it saves.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the session time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def cluster_like(spark: SparkSession) -> SparkSession:
    """Return a session that plans small tables like large ones, with auto-broadcast off and a low skew threshold."""
    session = clone_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    return session


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return an empty warehouse in the test's temporary directory."""
    return Warehouse(spark, str(tmp_path))


@pytest.fixture(scope="session")
def data_dir() -> Callable[[str], str]:
    """Return a function that maps a scale factor such as ``"sf0.01"`` to its supplied data directory."""
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def supplied_dir(data_dir: Callable[[str], str]) -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def loaded_warehouse(spark: SparkSession, awkward_dir: str) -> Warehouse:
    """Return a shared warehouse loaded from the edge-case export. Tests must not modify its star schema."""
    shared_warehouse = Warehouse(spark)
    run_full_load(Feeds(spark, awkward_dir), shared_warehouse)
    return shared_warehouse


@pytest.fixture(params=["supplied", "awkward", "empty"])
def feed_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the supplied, synthetic edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def export(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a function that writes an export from rows keyed by table name, leaving other tables empty."""
    return lambda **tables: write_export(tmp_path_factory.mktemp("export"), **tables)
