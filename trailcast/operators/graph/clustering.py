"""Triangle counts, clustering coefficients and degree assortativity."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcast.functions.draws import DeterministicRandom
from trailcast.operators.graph.structure import EDGE_COLUMNS, FriendGraph
from trailcast.operators.sampling import sample_distinct_integers
from trailcast.operators.skew import number_rows_within_key


def compute_clustering_coefficients(graph: FriendGraph) -> DataFrame:
    """Compute each node's ``degree``, exact ``triangle_count`` and ``clustering``, which is null below degree 2.

    Each triangle is found once, by intersecting the degree-oriented adjacency lists of the two endpoints of
    its lowest-ranked edge. Pairs of a node's neighbors are never enumerated.
    """
    adjacency = graph.upward_lists
    edges = adjacency.filter(F.size("upward") > 1).withColumn(
        "friend_id", F.explode("upward")
    )
    joined = edges.join(adjacency.toDF("friend_id", "onward"), "friend_id")
    triangles = joined.select(
        "user_id",
        "friend_id",
        F.explode(F.array_intersect("upward", "onward")).alias("top"),
    )
    triangle_nodes = triangles.select(
        F.explode(F.array(*triangles.columns)).alias("user_id"),
        F.lit(1).alias("corner"),
    )
    triangle_counts = (
        graph.degrees.unionByName(triangle_nodes, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(F.max("degree").alias("degree"), F.count("corner").alias("triangle_count"))
    )
    wedge_count = F.col("degree") * (F.col("degree") - 1.0) / 2
    return triangle_counts.withColumn(
        "clustering", F.try_divide("triangle_count", wedge_count)
    )


def estimate_mean_clustering(
    graph: FriendGraph,
    seed: int,
    tolerance: float = 0.01,
    failure_probability: float = 1e-9,
) -> DataFrame:
    """Estimate ``mean_clustering`` by wedge sampling over nodes of degree 2 or more, and report their ``node_count``.

    A node's clustering coefficient is the probability that two random neighbors are adjacent. Hoeffding's
    bound gives the sample size that keeps the estimate within ``tolerance``, regardless of graph size.
    """
    sample_size = math.log(2 / failure_probability) / (2 * tolerance**2)
    eligible = graph.degrees.filter(F.col("degree") >= 2)
    node_count = eligible.count()
    wedges_per_node = sample_size / max(node_count, 1)
    is_centre = (
        DeterministicRandom("wedge centre", seed).uniform("user_id") < wedges_per_node
    )
    centres = eligible.filter(is_centre)

    wedges = centres.withColumn(
        "wedge_no", F.explode(F.sequence(F.lit(1), F.lit(math.ceil(wedges_per_node))))
    )
    sampled_slots = sample_distinct_integers(
        wedges,
        ["user_id", "wedge_no"],
        "degree",
        2,
        DeterministicRandom("wedge ends", seed),
        "slot",
    )
    slots = number_rows_within_key(
        graph.arcs.filter(is_centre), "user_id", ["friend_id"], "slot", centres
    )
    endpoints = sampled_slots.join(slots, ["user_id", "slot"])
    pairs = endpoints.groupBy("user_id", "wedge_no").agg(
        F.min("friend_id").alias("low_user"), F.max("friend_id").alias("high_user")
    )
    flagged_wedges = pairs.join(
        graph.edges.withColumn("closed", F.lit(True)), list(EDGE_COLUMNS), "left"
    )
    return flagged_wedges.agg(
        F.lit(node_count).cast("bigint").alias("node_count"),
        F.try_divide(F.count("closed"), F.count("*")).alias("mean_clustering"),
    )


def compute_degree_assortativity(graph: FriendGraph) -> DataFrame:
    """Return one row with ``assortativity``, the correlation of arc endpoint degrees; null if their variance is 0."""
    correlation = F.try_divide(
        F.covar_pop("degree", "friend_degree"), F.var_pop("degree")
    )
    return graph.arc_degrees.agg(correlation.alias("assortativity"))
