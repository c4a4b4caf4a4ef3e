"""Shared Spark session and test data fixtures."""

import itertools
import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from stationflow.session import get_session
from stationflow.sources.tables import Workspace
from tests import builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # A time zone with DST exposes unintended timestamp conversions.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def uncoalesced(spark: SparkSession) -> SparkSession:
    """A session with AQE partition coalescing disabled, to mimic partitioning on large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """The path to the smallest sample dataset."""
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A data directory in which every input table exists but is empty."""
    return builders.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def workspace(spark: SparkSession, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "output"))


@pytest.fixture
def stop_at(monkeypatch: pytest.MonkeyPatch):
    """A context manager that injects a failure into ``owner.name`` and expects the block to raise.

    The first ``after_calls`` calls run normally. Later calls raise before running the original
    function, or after it returns if ``when_done`` is set.
    """

    @contextmanager
    def inject_failure(owner, name: str, after_calls: int = 0, when_done: bool = False):
        original = getattr(owner, name)
        call_counter = itertools.count()

        def failing_wrapper(*args, **kwargs):
            if next(call_counter) < after_calls:
                return original(*args, **kwargs)
            if when_done:
                original(*args, **kwargs)
            raise RuntimeError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(owner, name, failing_wrapper)
            yield

    return inject_failure
