from __future__ import annotations

import threading
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cardscreen.operators.skew import BLOCK_ROWS_SETTING
from cardscreen.session import build_session
from cardscreen.sources.replay import MIN_BATCHES_SETTING
from tests import odd_tables
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.log.level": "OFF",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.sql.maxPlanStringLength": "20000",
        "spark.driver.memory": "3g",
        # Test inputs are too small to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[8]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def harsh(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-input code paths on small data, in a time zone with a half-hour offset."""
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, 40)
    session.conf.set(MIN_BATCHES_SETTING, 3)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables of edge-case rows and return their directory."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(params=["sample", "odd"])
def any_folder(request: pytest.FixtureRequest, odd_folder: str) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return data_folder("sf0.01") if request.param == "sample" else odd_folder


@pytest.fixture
def losses(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss twice a second by dropping the only executor's shuffle outputs and cached blocks."""
    java_context = spark.sparkContext._jsc
    stop_event = threading.Event()

    def simulate_executor_loss() -> None:
        spark_env = java_context.sc().env()
        while not stop_event.wait(0.5):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in java_context.getPersistentRDDs().keySet():
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    thread = threading.Thread(target=simulate_executor_loss)
    thread.start()
    yield
    assert thread.is_alive()
    stop_event.set()
    thread.join()
