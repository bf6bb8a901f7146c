"""Place recommendation jobs: predict a user's next grid cell, then sample places from it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.operators.cleaning import filter_complete_checkins
from trailcast.operators.cohort import filter_active_users, compute_user_activity
from trailcast.operators.examples import (
    leave_last_out,
    get_split_input,
    get_split_label,
)
from trailcast.operators.grid import GRID_BINS, Grid, fit_grid, visited_places
from trailcast.operators.numbering import assign_dense_ids
from trailcast.operators.places import PlaceSampler
from trailcast.operators.profiling import get_value_range
from trailcast.operators.recommender import Recommender
from trailcast.operators.scoring import rank_cells_for_history, predict_best_cell
from trailcast.operators.sequences import (
    MAX_EVENTS,
    collect_earliest_events,
    time_bins,
    filter_by_min_length,
)
from trailcast.plans.training import train_baseline_model
from trailcast.session import run_concurrently
from trailcast.sources import files
from trailcast.sources.grids import load_grid, save_grid
from trailcast.sources.logs import write_training_log
from trailcast.sources.messages import write_requests, write_responses
from trailcast.sources.tables import SCHEMAS, read_table
from trailcast.sources.weights import load_model, load_saved_model, save_model
from trailcast.training.next_cell import NEXT_CELL_SCHEDULE, NextCellTask, fit_next_cell
from trailcast.workspace import (
    materialize,
    resolve_output_folder,
    repartition_if_small,
    write_and_reload,
)

__all__ = [
    "build_user_requests",
    "recommend_from_checkins",
    "answer_requests",
    "train_and_answer_requests",
    "train_and_recommend",
]


def _build_model_inputs(checkins: DataFrame, grid: Grid) -> DataFrame:
    return filter_by_min_length(
        collect_earliest_events(grid.with_cells(checkins), MAX_EVENTS)
    )


def _recommend(
    predictions: DataFrame, places: DataFrame, cell_count: int, folder: str, seed: int
) -> DataFrame:
    """Sample places from each user's ``best_cell``, save the recommendations and write them as JSON responses."""
    materialized_predictions, sampler = run_concurrently(
        places.sparkSession,
        lambda: materialize(predictions),
        lambda: PlaceSampler.build(places, cell_count),
    )
    recommendations = write_and_reload(
        sampler.recommend(materialized_predictions, "user_id", seed=seed),
        f"{folder}/recommendations",
    )
    write_responses(recommendations, f"{folder}/responses")
    return recommendations


def build_user_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one request per active user from raw check-ins, and write the ``requests`` as JSON lines."""
    checkins = filter_complete_checkins(read_table(spark, data_dir, "checkins"))
    places, activity = run_concurrently(
        spark, lambda: visited_places(checkins), lambda: compute_user_activity(checkins)
    )
    active_users = filter_active_users(activity)
    grid, user_map, time_range = run_concurrently(
        spark,
        lambda: fit_grid(places),
        lambda: assign_dense_ids(active_users).rows,
        lambda: get_value_range(active_users, "first_time", "last_time"),
    )
    histories = user_map.join(_build_model_inputs(checkins, grid), "user_id")
    derived_cols = {"time_bins": time_bins(time_range), "seq_len": F.size("cells")}
    requests = materialize(histories.withColumns(derived_cols).drop("times"))
    write_requests(
        requests, f"{resolve_output_folder(spark, output_dir, 'requests')}/requests"
    )
    return requests


def recommend_from_checkins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Recommend ten places per active user from raw check-ins with the saved model, and write the ``responses``."""
    checkins = filter_complete_checkins(read_table(spark, data_dir, "checkins"))
    places, model = run_concurrently(
        spark,
        lambda: visited_places(checkins),
        lambda: load_saved_model(spark, data_dir, "rec"),
    )
    grid = fit_grid(places)
    best_cell = predict_best_cell(model, "cells", len(grid.cells))
    predictions = repartition_if_small(_build_model_inputs(checkins, grid)).select(
        "user_id", best_cell.alias("best_cell")
    )
    folder = resolve_output_folder(spark, output_dir, "recommendations")
    return _recommend(
        predictions, grid.with_cells(places), len(grid.cells), folder, seed
    )


def load_recommender(
    spark: SparkSession,
    data_dir: str,
    seed: int = 0,
    model_path: str | None = None,
    places_path: str | None = None,
) -> Recommender:
    """Load a recommender from a saved ``model`` and ``place_index``, defaulting to the tables in ``data_dir``."""
    visits = (
        spark.read.parquet(places_path)
        if places_path
        else read_table(spark, data_dir, "sector_places")
    )
    return Recommender.build(
        load_saved_model(spark, data_dir, "rec", path=model_path), visits, seed
    )


def answer_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 0,
    model_path: str | None = None,
    places_path: str | None = None,
) -> DataFrame:
    """Deduplicate and answer JSON requests, rejecting invalid ones, and write the ``responses`` as JSON lines."""
    folder = resolve_output_folder(spark, output_dir, "answers")
    requests = (
        read_table(spark, data_dir, "requests").select("request_id", "body").distinct()
    )
    recommender = load_recommender(spark, data_dir, seed, model_path, places_path)
    answers = write_and_reload(recommender.answer(requests), f"{folder}/answers")
    answers.filter(F.col("status") == "ok").select("response").write.mode(
        "overwrite"
    ).text(f"{folder}/responses")
    return answers


def train_and_answer_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 0,
    epochs: int | None = None,
    learning_rate: float | None = None,
) -> DataFrame:
    """Train and save the history-only model, evaluate the saved model on held-out users and serve requests with it."""
    folder = resolve_output_folder(spark, output_dir, "own-model")
    train_baseline_model(spark, data_dir, folder, seed, epochs, learning_rate)
    return answer_requests(spark, data_dir, folder, seed, model_path=f"{folder}/model")


def train_and_recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bins: int = GRID_BINS,
    seed: int = 0,
    epochs: int | None = None,
    learning_rate: float | None = None,
) -> DataFrame:
    """Run the full pipeline on raw check-ins: fit the grid, train a model and recommend ten places per user.

    Stages exchange data only through outputs saved in ``output_dir``. A rerun with the same directory
    skips completed stages.
    """
    folder = resolve_output_folder(spark, output_dir, "train-and-recommend")

    def run_once(stage: Callable[[], None]) -> None:
        marker_path = f"{folder}/_{stage.__name__}_done"
        if not files.exists(spark, marker_path):
            stage()
            files.write_text(spark, marker_path)

    def prepare() -> None:
        checkins = filter_complete_checkins(read_table(spark, data_dir, "checkins"))
        places = visited_places(checkins)
        grid = fit_grid(places, bins)
        save_grid(spark, grid, f"{folder}/grid")
        _build_model_inputs(checkins, grid).write.parquet(
            f"{folder}/sequences", mode="overwrite"
        )
        place_index = grid.with_cells(places).select("cell", *places.columns)
        place_index.write.parquet(f"{folder}/place_index", mode="overwrite")

    def train() -> None:
        tasks = {"model": NextCellTask(seed=seed)}
        schedule = NEXT_CELL_SCHEDULE.using(epochs, learning_rate)
        run = fit_next_cell(leave_last_out(sequences), tasks, cell_count, schedule)[
            "model"
        ]
        write_training_log(spark, run.history, f"{folder}/training.txt")
        save_model(spark, run.weights, f"{folder}/model")

    run_once(prepare)
    sequences = spark.read.schema(SCHEMAS["user_sequences"]).parquet(
        f"{folder}/sequences"
    )
    cell_count = len(load_grid(spark, f"{folder}/grid").cells)
    run_once(train)

    model = load_model(spark, f"{folder}/model")
    true_cell = get_split_label("cells", "test")
    predictions = repartition_if_small(sequences).select(
        "user_id",
        true_cell.alias("true_cell"),
        rank_cells_for_history(
            model, get_split_input("cells", "test"), true_cell, count=1
        ).true_rank.alias("true_rank"),
        predict_best_cell(model, "cells").alias("best_cell"),
    )
    return _recommend(
        predictions,
        spark.read.parquet(f"{folder}/place_index"),
        cell_count,
        folder,
        seed,
    )
