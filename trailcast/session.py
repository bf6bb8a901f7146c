"""Spark session setup for the CLI, and library-specific configuration."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Joins on a hot key rely on adaptive query execution to split the skewed partition.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries accept arbitrarily late rows, so their state is unbounded and must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


@dataclass(frozen=True)
class Setting:
    """An integer limit on per-task work that can be overridden in the Spark session configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Keys with more rows than this are treated as skewed, and are sorted and numbered across multiple tasks.
HEAVY_KEY_ROWS = Setting("spark.trailcast.heavyKeyRows", 200_000)
# Number of friendship edges each task holds when applying a graph layer.
BLOCK_ARCS = Setting("spark.trailcast.blockArcs", 32_768)
# The connected components algorithm contracts the graph until at most this many edges remain.
CONTRACTED_EDGES = Setting("spark.trailcast.contractedEdges", 100_000)
# Batches with more views than this use tiled pairwise comparison.
TILE_VIEWS = Setting("spark.trailcast.tileViews", 4_096)


def build_session(
    app_name: str, master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so straggler tasks do not leave cores idle; return results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
