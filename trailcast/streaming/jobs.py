"""Streaming jobs that process the available Parquet files in an ``inbox`` directory and return the updated table.

Rerun a job with the same ``output_dir`` to process newly arrived files.
"""

from pyspark.sql import DataFrame, SparkSession

from trailcast.plans.serving import load_recommender
from trailcast.sources.grids import load_grid
from trailcast.sources.tables import stream_table
from trailcast.sources.weights import load_saved_model
from trailcast.streaming.checkins import build_live_daily_counts, build_live_histories
from trailcast.streaming.requests import build_live_answers, build_live_predictions
from trailcast.streaming.scores import build_live_ranking_report

__all__ = [
    "stream_daily_counts",
    "stream_user_histories",
    "stream_ranking_report",
    "answer_request_stream",
    "upsert_latest_predictions",
]


def stream_daily_counts(spark: SparkSession, inbox: str, output_dir: str) -> DataFrame:
    """Update daily check-in and active-user counts as check-ins arrive."""
    return build_live_daily_counts(
        stream_table(spark, inbox, "checkins"), output_dir
    ).catch_up()


def stream_user_histories(
    spark: SparkSession, inbox: str, grid_path: str, output_dir: str
) -> DataFrame:
    """Update each user's model input sequence using a saved grid. Check-ins may arrive out of order."""
    return build_live_histories(
        stream_table(spark, inbox, "checkins"), load_grid(spark, grid_path), output_dir
    ).catch_up()


def stream_ranking_report(
    spark: SparkSession, inbox: str, output_dir: str
) -> DataFrame:
    """Update the ranking metrics of running experiments as their score files arrive."""
    return build_live_ranking_report(
        stream_table(spark, inbox, "cell_scores"), output_dir
    ).catch_up()


def answer_request_stream(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    output_dir: str,
    seed: int = 0,
    model_path: str | None = None,
    places_path: str | None = None,
) -> DataFrame:
    """Answer each incoming request exactly once using a saved model and places, by default from ``data_dir``."""
    recommender = load_recommender(spark, data_dir, seed, model_path, places_path)
    return build_live_answers(
        stream_table(spark, inbox, "requests"), recommender, output_dir
    ).catch_up()


def upsert_latest_predictions(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    output_dir: str,
    model_path: str | None = None,
) -> DataFrame:
    """Upsert the predicted cell for each user's latest request, using a saved model."""
    model = load_saved_model(spark, data_dir, "rec", path=model_path)
    return build_live_predictions(
        stream_table(spark, inbox, "requests"), model, output_dir
    ).catch_up()
