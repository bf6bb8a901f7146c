"""A live ranking report over a stream of exported model scores."""

from pyspark.sql import DataFrame

from trailcast.operators.ranking import (
    EPOCH_KEYS,
    compute_ranking_metrics,
    with_true_rank,
)
from trailcast.sources.keyed_table import KeyedTable
from trailcast.streaming.live_table import LiveTable

_REPORT_SCHEMA = "experiment string, try_no int, epoch_no int, metric string, k int, row_count bigint, metric_value double"


def build_live_ranking_report(scores: DataFrame, path: str) -> LiveTable:
    """Build a live table of all ranking metrics per experiment, try and epoch.

    The state store holds one row of running sums per group.
    """
    table = KeyedTable(
        scores.sparkSession, path, _REPORT_SCHEMA, (*EPOCH_KEYS, "metric", "k")
    )
    return LiveTable(compute_ranking_metrics(with_true_rank(scores), EPOCH_KEYS), table)
