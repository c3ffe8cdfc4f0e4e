from __future__ import annotations

import os
from dataclasses import dataclass

import pytest
from pyspark.sql import SparkSession

from tests.brute_force import Data
from tests.odd_tables import build_edge_case_tables

pytest.register_assert_rewrite("tests.accuracy", "tests.compare")

# On tiny tables the JVM's optimizing JIT compiler costs more time than it saves.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@dataclass(frozen=True)
class InputDataset:
    """Input tables on disk and as Python objects, plus the load ID for each test case."""

    folder: str
    data: Data
    load_ids: dict[str, int]


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to expose jobs that depend on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and AQE so queries are planned as for large tables."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> InputDataset:
    tables, load_ids = build_edge_case_tables()
    data_dir = tables.write(tmp_path_factory.mktemp("odd"))
    return InputDataset(data_dir, Data(data_dir), load_ids)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to the smallest generated sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
