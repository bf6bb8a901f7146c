"""Training and metric logs, written in the formats that the statistics jobs read."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.operators.ranking import TRY_KEYS, compute_ranking_metrics
from trailcast.sources.logs import (
    format_metric_log_lines,
    write_metric_log_files,
    write_training_log,
)
from trailcast.training.fitting import Run
from trailcast.workspace import write_and_reload


def write_epoch_logs(spark: SparkSession, runs: Mapping[str, Run], folder: str) -> None:
    """Write one ``<name>.txt`` per run with a line for each epoch."""
    for name, run in runs.items():
        write_training_log(spark, run.history, f"{folder}/{name}.txt")


def compute_user_ranks(
    examples: DataFrame, ranking: Column, *extra_cols: str
) -> DataFrame:
    """Apply ``ranking`` to each test input and return ``user_id``, ``true_cell``, ``true_rank`` and ``top_cells``."""
    ranked_df = examples.withColumns(
        {"true_cell": F.col("test_label"), "ranking": ranking}
    )
    return ranked_df.select(
        "user_id", *extra_cols, "true_cell", "ranking.true_rank", "ranking.top_cells"
    )


def report_ranks(
    ranks: DataFrame,
    experiment: Column,
    folder: str,
    metric_filter: Column | None = None,
) -> DataFrame:
    """Save and return ``ranks``, and write a metric log per experiment for rows matching ``metric_filter``, if set."""
    saved_df = write_and_reload(ranks, f"{folder}/ranks")
    eval_df = saved_df if metric_filter is None else saved_df.filter(metric_filter)
    metrics_df = compute_ranking_metrics(
        eval_df.withColumns({"experiment": experiment, "try_no": F.lit(0)}), TRY_KEYS
    )
    write_metric_log_files(format_metric_log_lines(metrics_df), f"{folder}/metrics")
    return saved_df
