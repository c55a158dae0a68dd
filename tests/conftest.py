"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from stayframe.operators import graphs, joins
from stayframe.session import build_session, default_settings
from stayframe.storage.folders import VersionedFolder
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic sample tables with a few thousand rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1.",
            returncode=4,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case tables with nulls, ties, duplicates, hot keys and malformed text."""
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty tables with the same schemas as the edge-case tables."""
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force small tables through the large-scale code paths: skew handling, many partitions and no broadcasts."""
    monkeypatch.setattr(joins, "ROWS_FOR_ONE_TASK", 10)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "TINY_BYTES", 0)
    monkeypatch.setattr(graphs, "EDGES_PER_CHUNK", 20)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, settings):
        yield


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize over all data directories. The edge-case tables use the large-scale code paths."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def crash_before_publishing(monkeypatch):
    """Context manager that fails the nth write after its files are written but before they are published.

    The enclosed block must raise the injected error.
    """

    @contextmanager
    def inject_crash(fatal_write):
        original_publish = VersionedFolder.publish
        write_counter = count(1)

        @contextmanager
        def failing_publish(folder, **options):
            with original_publish(folder, **options) as path:
                yield path
                if next(write_counter) == fatal_write:
                    raise RuntimeError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up crash"
        ):
            patch.setattr(VersionedFolder, "publish", failing_publish)
            yield

    return inject_crash
