"""Ranking metrics and learning curves. ``true_rank`` is computed once per row and then aggregated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailcast.functions.ranking import (
    CUTOFFS,
    METRICS,
    all_finite,
    average_precision_at,
    best_cell,
    cross_entropy,
    hit_ranks,
    cell_rank,
    top_cells,
)
from trailcast.operators.skew import materialize_lookup

TRY_KEYS = ("experiment", "try_no")
EPOCH_KEYS = (*TRY_KEYS, "epoch_no")

_REPORTED_METRICS = [(metric, k) for metric in METRICS for k in CUTOFFS]


def filter_finite_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(all_finite("scores"))


def filter_labelled_scores(scores: DataFrame) -> DataFrame:
    """Keep rows whose ``scores`` are finite and whose ``true_cell`` is a valid index into them."""
    return filter_finite_scores(
        scores.filter(F.col("true_cell").between(0, F.size("scores") - 1))
    )


def with_true_rank(scores: DataFrame) -> DataFrame:
    return filter_labelled_scores(scores).withColumn(
        "true_rank", cell_rank("scores", "true_cell")
    )


def compute_ranking_metrics(
    ranked_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` and mean ``metric_value`` for each group, ``metric`` and ``k``."""
    mean_exprs = [
        f"avg(if(true_rank <= {k}, {METRICS[metric]}, 0D)) AS {metric}_{k}"
        for metric, k in _REPORTED_METRICS
    ]
    wide_df = ranked_df.groupBy(*keys).agg(
        F.count("*").alias("row_count"), *map(F.expr, mean_exprs)
    )
    stack_args = ", ".join(
        f"'{metric}', {k}, row_count, {metric}_{k}" for metric, k in _REPORTED_METRICS
    )
    return wide_df.selectExpr(
        *keys,
        f"stack({len(_REPORTED_METRICS)}, {stack_args}) AS (metric, k, row_count, metric_value)",
    )


def compute_batched_ranking_metrics(
    ranked_df: DataFrame, keys: Sequence[str], batch_col: str
) -> DataFrame:
    """Average each metric over rows (``row_mean``) and over equally weighted batches (``batch_mean``)."""
    batch_metrics = compute_ranking_metrics(ranked_df, [*keys, batch_col])
    return batch_metrics.groupBy(*keys, "metric", "k").agg(
        F.sum("row_count").alias("row_count"),
        (F.sum(F.col("metric_value") * F.col("row_count")) / F.sum("row_count")).alias(
            "row_mean"
        ),
        F.avg("metric_value").alias("batch_mean"),
    )


def filter_final_epochs(df: DataFrame) -> DataFrame:
    """Keep rows with the highest ``epoch_no`` for each experiment and try. ``df`` is read twice."""
    final_epochs = df.groupBy(*TRY_KEYS).agg(F.max("epoch_no").alias("epoch_no"))
    return df.join(materialize_lookup(final_epochs), list(EPOCH_KEYS), "left_semi")


def summarize_epochs(scores: DataFrame) -> DataFrame:
    """Return each epoch's unweighted batch means of loss and hits@1, and the running mean of batch losses."""
    is_hit = best_cell("scores") == F.col("true_cell")
    batch_metrics = (
        filter_labelled_scores(scores)
        .groupBy(*EPOCH_KEYS, "batch_id")
        .agg(
            F.avg(cross_entropy("scores", "true_cell")).alias("loss"),
            F.avg(is_hit.cast("int")).alias("hits"),
        )
    )
    epoch_metrics = batch_metrics.groupBy(*EPOCH_KEYS).agg(
        F.count("*").alias("batch_count"),
        F.avg("loss").alias("mean_loss"),
        F.avg("hits").alias("hits_at_1"),
    )
    window = Window.partitionBy(*TRY_KEYS).orderBy("epoch_no")
    cumulative_loss = F.sum(F.col("mean_loss") * F.col("batch_count")).over(window)
    return epoch_metrics.withColumn(
        "running_loss", cumulative_loss / F.sum("batch_count").over(window)
    )


def compute_mean_average_precision(
    scores: DataFrame, relevant_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute MAP@k as ``mean_precision`` per group, against each user's distinct ``relevant`` cells, if any."""
    ranked_df = filter_finite_scores(scores).select(
        *keys, "user_id", top_cells("scores", max(CUTOFFS)).alias("ranked")
    )
    hits = ranked_df.join(relevant_df, "user_id", "left").select(
        *keys,
        hit_ranks("ranked", "relevant").alias("hits"),
        F.size("relevant").alias("relevant_count"),
    )
    mean_precision = F.avg(average_precision_at("hits", "relevant_count", "k"))
    hits_by_cutoff = hits.withColumn("k", F.explode(F.lit(list(CUTOFFS))))
    return hits_by_cutoff.groupBy(*keys, "k").agg(
        F.count("*").alias("row_count"), mean_precision.alias("mean_precision")
    )
