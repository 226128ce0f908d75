"""Shared pytest fixtures for Spark sessions and test data folders."""

from __future__ import annotations

import os
from pathlib import Path
from threading import Event, Thread

import pytest

from ordermart.session import build_session
from tests.awkward import write_edge_case_folder


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": 4,
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Allow enough stage retries for the tests that simulate shuffle output loss.
        "spark.stage.maxConsecutiveAttempts": 100,
        # Use a time zone with daylight saving time to expose unintended timestamp conversions.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def many_partitions(spark):
    """Return a session that spreads small inputs over many tasks, with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 7)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def get_data_dir_for_scale(scale: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(root) / scale)


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return get_data_dir_for_scale("sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_data_dir_for_scale("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return get_data_dir_for_scale("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def losing_shuffles(spark):
    """Simulate executor failures by repeatedly unregistering all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def drop_shuffle_output() -> None:
        # Back off exponentially so every stage eventually completes, even on a slow machine.
        delay_seconds = 0.4
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay_seconds *= 1.15

    thread = Thread(target=drop_shuffle_output)
    thread.start()
    yield
    stop_event.set()
    thread.join()
