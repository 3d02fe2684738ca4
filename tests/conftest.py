import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from linewatch.session import build_session
from linewatch.sources.files import FileSystemClient
from tests.network import Network, arrow_table
from tests.odd_network import make_edge_case_network

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # The test data spans a DST transition in this zone, which exposes any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    # Code generation takes far longer than interpreting a plan over a few rows.
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}
WITH_CODE_GENERATION = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.factoryMode": "FALLBACK",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    session = build_session("local[*]", TEST_SETTINGS | checkpoint_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_source() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    return make_edge_case_network(seed=1).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return Network().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def pool() -> Iterator[ThreadPoolExecutor]:
    """Provide a thread pool for running independent jobs concurrently, since one small job leaves most cores idle."""
    with ThreadPoolExecutor(6) as executor:
        yield executor
        executor.shutdown(cancel_futures=True)


@pytest.fixture
def source(tmp_path) -> str:
    return str(tmp_path / "source")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Build a DataFrame from a schema and tuples."""
    return lambda schema, rows: spark.createDataFrame(arrow_table(schema, rows), schema)


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def stop_before_publishing(monkeypatch) -> Callable[[Callable], None]:
    """Run a job and simulate a crash after its data is written but before it is published."""

    def raise_interrupted(*_):
        raise InterruptedError("stopped by the test")

    def run_interrupted(job: Callable) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(FileSystemClient, "create_text", raise_interrupted)
            job()

    return run_interrupted
