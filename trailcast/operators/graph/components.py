"""Connected components by randomized contraction (Boegeholz, Brand and Todor, 2020).

Each iteration merges every node into the node with the lowest random rank in its neighborhood and rewrites the edges
between the merged nodes. Any graph, even a long chain, loses a constant fraction of its nodes per iteration.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcast.functions.draws import DeterministicRandom
from trailcast.operators.graph.structure import EDGE_COLUMNS, FriendGraph
from trailcast.operators.numbering import remap_ids
from trailcast.operators.skew import (
    estimate_hot_keys,
    salted_join,
    with_group_aggregates,
)
from trailcast.session import CONTRACTED_EDGES
from trailcast.workspace import materialize


def _contract_edges(edges: DataFrame, iteration: int) -> tuple[DataFrame, DataFrame]:
    """Return the ``label`` that each non-isolated node merges into, and the edges between different labels."""
    rank = DeterministicRandom("contraction", iteration).bits
    min_rank_node = F.when(
        rank("low_user") < rank("high_user"), F.col("low_user")
    ).otherwise(F.col("high_user"))
    candidates = edges.select(
        F.explode(F.array(*EDGE_COLUMNS)).alias("user_id"), min_rank_node.alias("offer")
    )
    labels = materialize(
        candidates.groupBy("user_id").agg(
            F.min_by("offer", rank("offer")).alias("label")
        )
    )
    contracted = remap_ids(edges, labels, one="low_user", other="high_user").filter(
        "one <> other"
    )
    canonical_edges = contracted.select(
        F.least("one", "other"), F.greatest("one", "other")
    ).toDF(*EDGE_COLUMNS)
    return labels, materialize(canonical_edges.distinct())


def _label_components_in_memory(edges: pa.Table) -> pa.Table:
    """Label the components of the small remaining graph in memory, using union-find with path compression."""
    users, endpoints = np.unique(
        [edges[column].to_numpy() for column in EDGE_COLUMNS], return_inverse=True
    )
    parent = np.arange(len(users))
    while not np.array_equal(*(roots := parent[endpoints])):
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return pa.table({"user_id": users, "label": users[parent]})


def _resolve_labels(labels: DataFrame, later_labels: DataFrame) -> DataFrame:
    """Remap the labels merged by a later iteration. The join is salted because a hub's label can be a hot key."""
    later_labels = later_labels.toDF("label", "later_label")
    hot_keys = estimate_hot_keys(labels, ["label"])
    joined = salted_join(
        labels, later_labels, "label", hot_keys, F.xxhash64("user_id"), "left"
    )
    return joined.select("user_id", F.coalesce("later_label", "label").alias("label"))


def label_linked_nodes(edges: DataFrame) -> DataFrame:
    """Return each node of a materialized two-column edge table with its component's representative as ``label``.

    The last iterations would each cost a shuffle for very few edges, so once the contracted
    graph has at most ``CONTRACTED_EDGES`` edges, it is labeled in a single task.
    """
    max_edges = CONTRACTED_EDGES.get(edges.sparkSession)
    label_maps, edges = [], edges.toDF(*EDGE_COLUMNS)
    while not label_maps or edges.count() > max_edges:
        labels, edges = _contract_edges(edges, len(label_maps) + 1)
        label_maps.append(labels)
    final_labels = edges.groupBy().applyInArrow(
        _label_components_in_memory, "user_id bigint, label bigint"
    )
    for labels in reversed(label_maps):
        final_labels = _resolve_labels(labels, final_labels)
    return final_labels


def compute_component_labels(graph: FriendGraph) -> DataFrame:
    """Assign each ``user_id`` a ``label`` that two nodes share if and only if they are connected."""
    labeled = graph.nodes.join(label_linked_nodes(graph.edges), "user_id", "left")
    return labeled.withColumn("label", F.coalesce("label", "user_id"))


def find_connected_components(graph: FriendGraph) -> DataFrame:
    """Return each node's ``component_id`` (the minimum ``user_id`` in its component) and ``component_size``."""
    labels = materialize(compute_component_labels(graph))
    aggregates = {"component_id": F.min("user_id"), "component_size": F.count("*")}
    return with_group_aggregates(labels, ["label"], **aggregates).drop("label")
