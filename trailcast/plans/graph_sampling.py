"""Friend graph corruption and sampling jobs for pre-training. Results are deterministic for a given seed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.functions.draws import DeterministicRandom
from trailcast.operators.graph.links import (
    corrupted_pairs,
    is_supervision,
    link_batches,
)
from trailcast.operators.graph.neighborhoods import batch_subgraphs, neighborhood_picks
from trailcast.operators.graph.structure import (
    DROP_PROBABILITY,
    EDGE_COLUMNS,
    filter_edges_by_users,
    build_induced_arcs,
    build_undirected_edges,
    with_friend_lists,
)
from trailcast.operators.graph.walks import WALK_NODES, induced_edges, random_walks
from trailcast.operators.numbering import assign_dense_ids, remap_ids
from trailcast.operators.sampling import assign_random_donors
from trailcast.plans.graph import read_friend_graph
from trailcast.session import run_concurrently
from trailcast.sources.tables import read_table
from trailcast.workspace import (
    resolve_output_folder,
    repartition_if_small,
    write_and_reload,
)

__all__ = [
    "shuffle_node_features",
    "node_dropout",
    "edge_dropout",
    "self_avoiding_walks",
    "negative_link_pairs",
    "split_links",
    "batch_link_pairs",
    "sample_neighborhoods",
]

# Nearby sampled rows repeat the same IDs, which Zstandard compresses well unless dictionary encoding bit-packs them.
_SAMPLE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "9",
    "parquet.enable.dictionary": "false",
}


def shuffle_node_features(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Corrupt the graph by permuting the train vectors across all users. Only IDs are sorted, not vectors."""
    vectors = read_table(spark, data_dir, "user_vectors").select("user_id", "train_vec")
    permutation = assign_random_donors(
        vectors, DeterministicRandom("feature donors", seed)
    )
    return remap_ids(permutation, vectors, vec="donor_id").select(
        "user_id", "donor_id", "vec"
    )


def node_dropout(
    spark: SparkSession,
    data_dir: str,
    probability: float = DROP_PROBABILITY,
    seed: int = 0,
) -> DataFrame:
    """Corrupt the graph by randomly dropping nodes, and assign dense IDs to the remaining subgraph."""
    graph = read_friend_graph(spark, data_dir)
    nodes = graph.degrees.withColumn(
        "kept",
        DeterministicRandom("node dropout", seed).uniform("user_id") >= probability,
    )
    id_map = assign_dense_ids(nodes.filter("kept"), "new_id").rows
    subgraph = with_friend_lists(
        id_map, build_induced_arcs(graph.arcs, id_map), "neighbors", graph.degrees
    )
    return nodes.join(subgraph, "user_id", "left")


def edge_dropout(
    spark: SparkSession,
    data_dir: str,
    probability: float = DROP_PROBABILITY,
    seed: int = 0,
) -> DataFrame:
    """Corrupt the graph with a random edge dropout mask, ``kept``, shared by both directions of each edge."""
    users, friendships = (
        read_table(spark, data_dir, name) for name in ("user_sequences", "friendships")
    )
    edges = filter_edges_by_users(build_undirected_edges(friendships), users)
    return edges.withColumn(
        "kept",
        DeterministicRandom("edge dropout", seed).uniform(*EDGE_COLUMNS) >= probability,
    )


def self_avoiding_walks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_nodes: int = WALK_NODES,
    seed: int = 0,
) -> DataFrame:
    """Sample a small subgraph with a self-avoiding walk from each user, and save its ``induced_edges``."""
    graph = read_friend_graph(spark, data_dir)
    walks = random_walks(graph, seed, max_nodes)
    folder = resolve_output_folder(spark, output_dir, "walks")
    subgraph_edges = write_and_reload(
        induced_edges(graph, repartition_if_small(walks)), f"{folder}/induced_edges"
    )
    walks_with_counts = walks.join(
        subgraph_edges.groupBy("start_user").count(), "start_user", "left"
    )
    return walks_with_counts.select(
        "start_user",
        "walk",
        F.zeroifnull("count").cast("int").alias("induced_edge_count"),
    )


def negative_link_pairs(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Build link prediction examples: each edge plus one negative with a randomly replaced endpoint."""
    return corrupted_pairs(read_friend_graph(spark, data_dir), seed)


def split_links(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Split the edges 80/20 into supervision and message-passing edges for link prediction."""
    graph = read_friend_graph(spark, data_dir)
    return graph.edges.withColumn(
        "edge_role",
        F.when(is_supervision(graph, seed), "supervision").otherwise("message"),
    )


def batch_link_pairs(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly group the edges into batches of 128, adding one random negative pair per two edges."""
    return link_batches(read_friend_graph(spark, data_dir), seed)


def sample_neighborhoods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write each user's sampled three-hop neighborhood to ``picks`` and the link batches to ``batch_pairs``.

    ``read_link_batches`` reconstructs each batch's subgraph from the two tables. They are stored separately
    to avoid duplicating a high-degree node's neighborhood across many batches.
    """
    graph = read_friend_graph(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "neighborhoods")
    sampled_neighbors, _ = run_concurrently(
        spark,
        lambda: write_and_reload(
            neighborhood_picks(graph, seed), f"{folder}/picks", _SAMPLE_WRITE_OPTIONS
        ),
        lambda: link_batches(graph, seed).write.parquet(
            f"{folder}/batch_pairs", mode="overwrite"
        ),
    )
    return sampled_neighbors


def read_link_batches(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load the labeled pairs and the subgraph for each ``batch_no`` from the output of ``sample_neighborhoods``."""
    pairs, sampled_neighbors = (
        spark.read.parquet(f"{folder}/{name}") for name in ("batch_pairs", "picks")
    )
    return pairs, batch_subgraphs(pairs, sampled_neighbors)
