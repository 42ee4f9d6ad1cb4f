"""Shared Spark session, opt-in configuration overrides and test data fixtures."""

from concurrent.futures import ThreadPoolExecutor
from itertools import count
from threading import Event

import pytest

from hearthlog.operators.skew import MIN_SLICE_ROWS_SETTING
from hearthlog.session import build_session
from hearthlog.sources.scratch import CHECKPOINT_DIR_KEY
from tests.awkward_tables import generate_edge_case_tables
from tests.support import settings, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("checkpoints")),
        }
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture
def as_if_huge(spark):
    """Simulate large inputs: disable auto-broadcast joins and split groups of a few dozen rows."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        MIN_SLICE_ROWS_SETTING: "20",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that shuffles produce several partitions, some empty."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def losing_executors(spark):
    """Simulate executor loss by repeatedly dropping all shuffle output.

    The interval backs off exponentially so that every job eventually completes.
    """
    spark_env = spark.sparkContext._jsc.env()
    stop_event = Event()

    def drop_shuffle_output():
        delays = (0.3 * 1.2**n for n in count())
        while not stop_event.wait(next(delays)):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        yield
        stop_event.set()
        future.result()


@pytest.fixture
def far_from_utc(spark):
    """Use a session time zone with daylight saving time and a half-hour offset."""
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        yield


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))
