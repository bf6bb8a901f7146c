"""Jobs that evaluate models from stored scores, stored view embeddings, or inference with a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.functions.ranking import top_cells
from trailcast.operators.contrastive import (
    BATCH_KEYS,
    HARD_NEGATIVES,
    MARGIN,
    RECALL_NEIGHBOURS,
    nearest_views,
)
from trailcast.operators.examples import leave_last_out
from trailcast.operators.ranking import (
    EPOCH_KEYS,
    compute_batched_ranking_metrics,
    filter_final_epochs,
    filter_finite_scores,
    summarize_epochs,
    compute_mean_average_precision,
    compute_ranking_metrics,
    with_true_rank,
)
from trailcast.operators.scoring import TOP_CELLS, rank_cells_for_history
from trailcast.operators.sequences import MAX_EVENTS
from trailcast.sources.logs import format_metric_log_lines, write_metric_log_files
from trailcast.sources.tables import read_table
from trailcast.sources.weights import load_saved_model
from trailcast.workspace import materialize, resolve_output_folder, repartition_if_small

__all__ = [
    "evaluate_saved_model",
    "top_ranked_cells",
    "ranking_report",
    "epoch_summary",
    "average_precision",
    "write_metric_logs",
    "hard_negatives",
    "contrastive_loss",
    "view_recall",
]


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "cell_scores"))


def evaluate_saved_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score every user's held-out last event with a saved next-cell model, and report all ranking metrics."""
    examples = repartition_if_small(
        leave_last_out(read_table(spark, data_dir, "user_sequences"), MAX_EVENTS)
    )
    model = load_saved_model(spark, data_dir, "rec", path=model_path)
    ranking = rank_cells_for_history(model, "test_cells", "test_label", count=1)
    metrics = compute_ranking_metrics(
        examples.select(ranking.true_rank.alias("true_rank"))
    )
    return metrics.withColumnRenamed("row_count", "user_count")


def top_ranked_cells(
    spark: SparkSession, data_dir: str, count: int = TOP_CELLS
) -> DataFrame:
    """Return the predicted cell and the top ``count`` cells for each row with finite scores."""
    ranked = filter_finite_scores(_read_scores(spark, data_dir)).withColumn(
        "top_cells", top_cells("scores", count)
    )
    best_cell = F.col("top_cells")[0]
    return ranked.select(
        *EPOCH_KEYS,
        "user_id",
        best_cell.alias("best_cell"),
        F.get("scores", best_cell).alias("best_score"),
        "top_cells",
    )


def ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hits, MAP and NDCG per experiment, trial and epoch, averaged over rows and over batches."""
    return compute_batched_ranking_metrics(
        with_true_rank(_read_scores(spark, data_dir)), EPOCH_KEYS, "batch_id"
    )


def epoch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute learning curves from stored scores: cross-entropy, hits@1 and running loss per epoch."""
    return summarize_epochs(_read_scores(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean average precision from stored scores, treating every cell a user has visited as relevant."""
    sequences = read_table(spark, data_dir, "user_sequences")
    relevant_cells = sequences.select(
        "user_id", F.array_distinct("cells").alias("relevant")
    )
    return compute_mean_average_precision(
        _read_scores(spark, data_dir), relevant_cells, EPOCH_KEYS
    )


def write_metric_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each trial's final metrics in the seven-line format read by the statistics jobs; return the lines."""
    metrics = materialize(
        compute_ranking_metrics(
            with_true_rank(_read_scores(spark, data_dir)), EPOCH_KEYS
        )
    )
    lines = format_metric_log_lines(filter_final_epochs(metrics))
    write_metric_log_files(
        lines, f"{resolve_output_folder(spark, output_dir, 'metric-logs')}/metrics"
    )
    return lines


def hard_negatives(
    spark: SparkSession, data_dir: str, count: int = HARD_NEGATIVES
) -> DataFrame:
    """Mine hard negatives for each view: the nearest views of other users in the same batch."""
    views = nearest_views(
        read_table(spark, data_dir, "view_vectors"), count, strangers_only=True
    )
    return views.select("view_id", F.posexplode("nearest")).selectExpr(
        "view_id",
        "pos + 1 AS rank_no",
        "col.view_id AS negative_view_id",
        "col.distance",
    )


def contrastive_loss(
    spark: SparkSession, data_dir: str, margin: float = MARGIN
) -> DataFrame:
    """Compute the loss per batch: squared distances for same-user pairs plus squared hinge loss for hard negatives."""
    views = nearest_views(
        read_table(spark, data_dir, "view_vectors"), HARD_NEGATIVES, strangers_only=True
    )
    negative_loss = F.aggregate(
        "nearest.distance",
        F.lit(0.0),
        lambda acc, distance: acc + F.greatest(margin - distance, F.lit(0.0)) ** 2,
    )
    # Each positive pair is counted twice, once per view, so halve the positive totals.
    batch_losses = views.groupBy(*BATCH_KEYS).agg(
        F.expr("sum(sibling_count) div 2").alias("positive_count"),
        (F.sum("sibling_squares") / 2).alias("positive_loss"),
        F.sum(F.size("nearest")).alias("negative_count"),
        F.sum(negative_loss).alias("negative_loss"),
    )
    return batch_losses.withColumn(
        "total_loss", F.col("positive_loss") + F.col("negative_loss")
    )


def view_recall(
    spark: SparkSession, data_dir: str, count: int = RECALL_NEIGHBOURS
) -> DataFrame:
    """Compute contrastive recall per epoch: the fraction of each view's nearest neighbors from the same user."""
    views = nearest_views(
        read_table(spark, data_dir, "view_vectors"), count, strangers_only=False
    )
    matches = F.size(
        F.filter(
            "nearest.user_id",
            lambda neighbor_user_id: neighbor_user_id == F.col("user_id"),
        )
    )
    epoch_counts = views.groupBy("epoch_no").agg(
        F.count("*").alias("view_count"), F.sum(matches).alias("match_count")
    )
    return epoch_counts.withColumn(
        "recall", F.col("match_count") / (count * F.col("view_count"))
    )
