"""Jobs that build and analyze the friend graph of users with a check-in history."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcast.operators.graph.clustering import (
    compute_clustering_coefficients,
    compute_degree_assortativity,
    estimate_mean_clustering,
)
from trailcast.operators.graph.components import (
    compute_component_labels,
    find_connected_components,
)
from trailcast.operators.graph.structure import (
    FriendGraph,
    build_undirected_edges,
    with_friend_lists,
)
from trailcast.operators.numbering import assign_dense_ids, remap_ids
from trailcast.session import run_concurrently
from trailcast.sources.tables import read_table
from trailcast.workspace import resolve_output_folder, write_and_reload

__all__ = [
    "build_friend_graph",
    "adjacency_lists",
    "local_clustering",
    "approx_clustering",
    "connected_components",
    "graph_overview",
]


def read_friend_graph(
    spark: SparkSession, data_dir: str, users: DataFrame | None = None
) -> FriendGraph:
    """Load the friend graph induced by ``users``, which defaults to the users in ``user_sequences``."""
    users = read_table(spark, data_dir, "user_sequences") if users is None else users
    return FriendGraph.among(users, read_table(spark, data_dir, "friendships"))


def build_friend_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the undirected edges, including self-loops, with dense node IDs, and save the ``node_map``."""
    users = read_table(spark, data_dir, "user_sequences")
    folder = resolve_output_folder(spark, output_dir, "friend-graph")
    node_map = write_and_reload(
        assign_dense_ids(users, "node_id").rows, f"{folder}/node_map"
    )
    edges = build_undirected_edges(
        read_table(spark, data_dir, "friendships"), self_loops=True
    )
    remapped_edges = remap_ids(
        edges, node_map, low_node="low_user", high_node="high_user"
    )
    return remapped_edges.select("low_user", "high_user", "low_node", "high_node")


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's adjacency list and degree, treating friendships as undirected."""
    graph = read_friend_graph(spark, data_dir)
    adjacency = with_friend_lists(graph.nodes, graph.arcs, "neighbors")
    return adjacency.withColumn("degree", F.size("neighbors").cast("bigint"))


def local_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    return compute_clustering_coefficients(read_friend_graph(spark, data_dir))


def approx_clustering(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01, seed: int = 0
) -> DataFrame:
    """Estimate the mean clustering coefficient within ``tolerance`` when exact triangle counting is too expensive."""
    return estimate_mean_clustering(read_friend_graph(spark, data_dir), seed, tolerance)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's connected component, labeled by the smallest user ID in the component."""
    return find_connected_components(read_friend_graph(spark, data_dir))


def _merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row."""
    combined = reduce(
        lambda acc, summary: acc.unionByName(summary, allowMissingColumns=True),
        summaries,
    )
    return combined.agg(*[F.max(name).alias(name) for name in combined.columns])


def graph_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the graph in one row: size, density, degrees, clustering, assortativity and components."""
    graph = read_friend_graph(spark, data_dir)
    self_loops = read_table(spark, data_dir, "friendships").filter(
        "first_friend = second_friend"
    )
    self_loop_nodes = graph.nodes.join(
        self_loops.selectExpr("first_friend AS user_id").distinct(),
        "user_id",
        "left_semi",
    )
    labels, clustering = run_concurrently(
        spark,
        lambda: compute_component_labels(graph),
        lambda: compute_clustering_coefficients(graph),
    )
    component_sizes = labels.groupBy("label").count()
    overview = _merge_summaries(
        clustering.selectExpr(
            "count(*) AS node_count",
            "zeroifnull(sum(degree)) div 2 AS edge_count",
            "count_if(degree = 0) AS isolated_count",
            "min(degree) AS min_degree",
            "max(degree) AS max_degree",
            "avg(degree) AS mean_degree",
            "avg(clustering) AS mean_clustering",
        ),
        compute_degree_assortativity(graph),
        component_sizes.selectExpr(
            "count(*) AS component_count", "max(count) AS largest_component"
        ),
        self_loop_nodes.selectExpr("count(*) AS self_loop_count"),
    )
    density = F.try_divide("mean_degree", F.col("node_count") - 1).alias("density")
    other_cols = overview.drop("node_count", "edge_count", "self_loop_count").columns
    return overview.select(
        "node_count", "edge_count", density, "self_loop_count", *other_cols
    )
