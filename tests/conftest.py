import os
from pathlib import Path

import pytest

from tests import awkward
from tests.helpers import write_tables
from trailcast.session import (
    BLOCK_ARCS,
    CONTRACTED_EDGES,
    HEAVY_KEY_ROWS,
    TILE_VIEWS,
    build_session,
)
from trailcast.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a non-UTC zone to catch jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("trailcast tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_scale_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_scale_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_scale_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, small_dir) -> str:
    """Create a data directory with the edge-case tables and the standard model weights."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), small_dir, **awkward.make_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir) -> str:
    tables = {name: [] for name in SCHEMAS if name != "model_weights"}
    return write_tables(tmp_path_factory.mktemp("empty"), small_dir, **tables)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def set_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def act_large(configure):
    """Return a function that forces small tables through the code paths for large, skewed data."""
    thresholds = {
        HEAVY_KEY_ROWS.key: 6,
        BLOCK_ARCS.key: 24,
        CONTRACTED_EDGES.key: 3,
        TILE_VIEWS.key: 5,
    }
    planner_settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 3,
    }
    return lambda: configure(thresholds | planner_settings)


@pytest.fixture(params=["ordinary", "awkward"])
def data_dir(request, act_large) -> str:
    """Provide the standard tables on the default code paths, then the edge-case tables on the large-data paths."""
    if request.param == "ordinary":
        return request.getfixturevalue("medium_dir")
    act_large()
    return request.getfixturevalue("awkward_dir")
