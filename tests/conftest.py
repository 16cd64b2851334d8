"""Shared test fixtures."""

import threading
from contextlib import closing

import pytest

from foliomill.session import build_session
from tests import odd_tables
from tests.building import LARGE_DATA_CONF, settings_applied, write_tables
from tests.running import QueryRunner

MOST_LOSSES = 20


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a non-UTC zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.driver.memory": "4g",
            # Thousands of tiny jobs spend most of their time compiling and loading classes.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="module")
def runner(spark):
    with pytest.MonkeyPatch.context() as patch, closing(
        QueryRunner(spark, patch)
    ) as query_runner:
        yield query_runner


@pytest.fixture
def as_if_large(spark):
    with settings_applied(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test on both the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def losing_shuffle_output(spark):
    """Simulate executor loss by periodically unregistering the executor's shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def simulate_executor_loss():
        for _ in range(MOST_LOSSES):
            if stop_event.wait(0.3):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=simulate_executor_loss)
    thread.start()
    yield
    stop_event.set()
    thread.join()
