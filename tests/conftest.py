"""Fixtures for the shared Spark session, the supplied datasets and synthetic edge-case tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tests import concurrency, conditions, made_up
from tests.brute_force import BruteForce
from tieout import Reconciliation, build_session
from tieout.plans import inputs
from tieout.sources.tables import read_table


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="folder under TEST_DATA_DIR on which queries are checked",
    )
    parser.addoption(
        "--at-once",
        type=int,
        default=6,
        help="how many concurrent tests run at the same time",
    )


def pytest_configure(config: pytest.Config) -> None:
    config.addinivalue_line(
        "markers", "concurrent: may run at the same time as other such tests"
    )
    config.pluginmanager.register(concurrency)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs run faster without the optimizing JIT compiler competing for CPU.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    with conditions.stoppable_commits():
        yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request: pytest.FixtureRequest) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--scale")
    )


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    """Return the path of a dataset large enough to evaluate trained models and approximate algorithms."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def odd_truth(odd_dir: str) -> BruteForce:
    return BruteForce(odd_dir)


@pytest.fixture(scope="session")
def odd_run(spark: SparkSession, odd_dir: str) -> Reconciliation:
    return inputs.reconciliation(spark, odd_dir)
