"""Jobs that apply saved graph layers and link prediction heads to stored user vectors over the full graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.functions.numbers import sigmoid
from trailcast.functions.vectors import dot, map_vectors
from trailcast.models import layers
from trailcast.models.graph_layers import narrow_attention_layers, scoring_layers
from trailcast.operators.examples import SPLITS, unpivot_splits
from trailcast.operators.graph.links import (
    link_quality,
    shifted_pairs,
    with_end_vectors,
    with_friend_vectors,
)
from trailcast.operators.graph.propagation import BlockedGraph, GraphLayer
from trailcast.operators.graph.structure import FRIEND_COLUMNS
from trailcast.operators.normalization import compute_column_moments
from trailcast.operators.numbering import pair_with_next_user, remap_ids
from trailcast.operators.scoring import score_vector_pair
from trailcast.plans.graph import read_friend_graph
from trailcast.session import run_concurrently
from trailcast.sources.tables import read_table
from trailcast.sources.weights import load_saved_model
from trailcast.workspace import checkpoint, materialize

__all__ = [
    "encode_graph_by_mean",
    "encode_graph_by_attention",
    "infomax_loss",
    "score_friend_links",
    "evaluate_link_scores",
]

# Epsilon added to scores to avoid log(0).
_LOG_FLOOR = 1e-15


def _read_train_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_vectors").select(
        "user_id", F.col("train_vec").alias("vec")
    )


def _encode(spark: SparkSession, data_dir: str, encoder: list[GraphLayer]) -> DataFrame:
    vectors = _read_train_vectors(spark, data_dir)
    return BlockedGraph(read_friend_graph(spark, data_dir, vectors)).encode(
        vectors, {"vec": encoder}
    )


def encode_graph_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute node embeddings from the train vectors with the three saved GraphSAGE mean aggregation layers."""
    return _encode(
        spark,
        data_dir,
        scoring_layers(load_saved_model(spark, data_dir, "sage"), "sage"),
    )


def encode_graph_by_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute node embeddings from the train vectors with the three saved graph attention (GAT) layers."""
    return _encode(
        spark,
        data_dir,
        narrow_attention_layers(load_saved_model(spark, data_dir, "gat")),
    )


def infomax_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Deep Graph Infomax loss of the saved encoder and discriminator on real and corrupted nodes.

    The corrupted graph has the same edges, but each node is assigned the vector of the next user in ID order.
    """
    model = load_saved_model(spark, data_dir, "gat", "infomax")
    vectors = _read_train_vectors(spark, data_dir)
    vector_cols = ("real", "corrupt")
    graph, next_user_map = run_concurrently(
        spark,
        lambda: BlockedGraph(read_friend_graph(spark, data_dir, vectors)),
        lambda: pair_with_next_user(vectors),
    )
    features = remap_ids(next_user_map, vectors, corrupt="next_user", real="user_id")
    embeddings = checkpoint(
        graph.encode(features, dict.fromkeys(vector_cols, scoring_layers(model, "gat")))
    )

    projected_summary = model["infomax.w"] @ layers.sigmoid(
        compute_column_moments(embeddings, ["real"])["real"].mean
    )
    logits = [
        map_vectors(name, lambda matrix: matrix @ projected_summary[:, None])[0]
        for name in vector_cols
    ]
    scores = embeddings.select("user_id", *map(sigmoid, logits)).toDF(
        "user_id", "real_score", "corrupt_score"
    )
    loss = -F.log(F.col("real_score") + _LOG_FLOOR) - F.log(
        1 - F.col("corrupt_score") + _LOG_FLOOR
    )
    losses = materialize(scores.withColumn("node_loss", loss))
    return losses.withColumn("graph_loss", losses.select(F.avg("node_loss")).scalar())


def score_friend_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each friendship from its users' train vectors, using both the dot product and the saved link head."""
    model = load_saved_model(spark, data_dir, "link")
    pairs = read_table(spark, data_dir, "friendships").dropna().distinct()
    pair_vectors = with_friend_vectors(pairs, _read_train_vectors(spark, data_dir))
    scores = pair_vectors.select(
        *FRIEND_COLUMNS, score_vector_pair(model, "src_vec", "dst_vec").alias("scores")
    )
    return scores.select(*FRIEND_COLUMNS, "scores.*")


def evaluate_link_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss and accuracy per split for dot-product link prediction on the stored vectors."""
    vectors = read_table(spark, data_dir, "user_vectors")
    pairs = with_end_vectors(
        shifted_pairs(read_friend_graph(spark, data_dir, vectors)),
        vectors,
        by_range=True,
    )
    logits = pairs.select(
        "link_label",
        *[dot(f"src_{split}_vec", f"dst_{split}_vec").alias(split) for split in SPLITS],
    )
    metrics = logits.agg(
        *[
            F.struct(*link_quality(F.col(split))).alias(f"{split}_quality")
            for split in SPLITS
        ]
    )
    return unpivot_splits(metrics, [], quality="quality").select(
        "split_name", "quality.*"
    )
