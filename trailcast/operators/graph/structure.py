"""The undirected friend graph and the tables derived from it."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcast.functions.numbers import int_div
from trailcast.operators.numbering import remap_ids
from trailcast.operators.skew import collect_sorted, number_rows_within_key
from trailcast.workspace import materialize

FRIEND_COLUMNS = ("first_friend", "second_friend")
EDGE_COLUMNS = ("low_user", "high_user")
# Probability of dropping a node or an edge during graph corruption.
DROP_PROBABILITY = 0.3


def build_undirected_edges(
    friendships: DataFrame, self_loops: bool = False
) -> DataFrame:
    """Deduplicate raw friendships into undirected edges of ``low_user`` and ``high_user``."""
    src, dst = map(F.col, FRIEND_COLUMNS)
    valid_pairs = friendships.filter(
        src.isNotNull() & dst.isNotNull() if self_loops else src != dst
    )
    return (
        valid_pairs.select(F.least(src, dst), F.greatest(src, dst))
        .toDF(*EDGE_COLUMNS)
        .distinct()
    )


def filter_edges_by_users(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Keep the edges whose endpoints both match a ``user_id`` in ``users``."""
    for endpoint in EDGE_COLUMNS:
        edges = edges.join(
            users.select(F.col("user_id").alias(endpoint)), endpoint, "left_semi"
        )
    return edges.select(*EDGE_COLUMNS)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge into two directed arcs of ``user_id`` and ``friend_id``."""
    return edges.selectExpr(
        "stack(2, low_user, high_user, high_user, low_user) AS (user_id, friend_id)"
    )


def compute_directed_degrees(friendships: DataFrame) -> DataFrame:
    """Count each user's outgoing and incoming raw friendship rows as ``out_count`` and ``in_count``."""
    endpoints = friendships.selectExpr(
        "stack(2, first_friend, true, second_friend, false) AS (user_id, outgoing)"
    )
    counts = F.count_if("outgoing").alias("out_count"), F.count_if(
        ~F.col("outgoing")
    ).alias("in_count")
    return (
        endpoints.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(*counts)
    )


def with_friend_lists(
    users: DataFrame,
    arcs: DataFrame,
    output_column: str,
    degrees: DataFrame | None = None,
) -> DataFrame:
    """Add a possibly empty array of each user's ``friend_id`` values in ``arcs``, sorted ascending."""
    friend_lists = collect_sorted(arcs, "user_id", "friend_id", output_column, degrees)
    return users.join(friend_lists, "user_id", "left").withColumn(
        output_column, F.coalesce(output_column, F.array())
    )


def build_induced_arcs(arcs: DataFrame, id_map: DataFrame) -> DataFrame:
    """Keep the arcs between users in a two-column ID map and remap ``friend_id`` to its new ID."""
    remapped = remap_ids(
        arcs.join(id_map, "user_id", "left_semi"), id_map, number="friend_id"
    )
    return remapped.select("user_id", F.col("number").alias("friend_id"))


class FriendGraph:
    """A graph with unique ``user_id`` nodes and no self-loops. Derived tables are materialized on first use."""

    def __init__(self, users: DataFrame, edges: DataFrame):
        self.nodes = users.select("user_id")
        self.edges = materialize(edges.select(*EDGE_COLUMNS))
        self.arcs = symmetrize_edges(self.edges)

    @classmethod
    def among(cls, users: DataFrame, friendships: DataFrame) -> "FriendGraph":
        return cls(
            users, filter_edges_by_users(build_undirected_edges(friendships), users)
        )

    @cached_property
    def degrees(self) -> DataFrame:
        """The ``user_id`` and ``degree`` of every node, including isolated nodes."""
        endpoints = self.arcs.unionByName(self.nodes, allowMissingColumns=True)
        return materialize(
            endpoints.groupBy("user_id").agg(F.count("friend_id").alias("degree"))
        )

    @cached_property
    def size(self) -> tuple[int, int]:
        """The node count and arc count."""
        node_count, arc_count = self.degrees.agg(F.count("*"), F.sum("degree")).first()
        return node_count, arc_count or 0

    @property
    def edge_degrees(self) -> DataFrame:
        """The edges with their endpoint degrees, ``low_degree`` and ``high_degree``."""
        return remap_ids(
            self.edges, self.degrees, low_degree="low_user", high_degree="high_user"
        )

    @property
    def arc_degrees(self) -> DataFrame:
        """The arcs with ``degree`` and ``friend_degree``."""
        return self.edge_degrees.selectExpr(
            "stack(2, low_user, low_degree, high_user, high_degree, high_user, high_degree, low_user,"
            " low_degree) AS (user_id, degree, friend_id, friend_degree)"
        )

    @cached_property
    def slots(self) -> DataFrame:
        """``arc_degrees`` with ``slot``, each friend's zero-based index in the user's adjacency list.

        Sampling a friend takes a random slot and one equi-join, whose keys are not skewed even for high-degree nodes.
        """
        return materialize(
            number_rows_within_key(
                self.arc_degrees, "user_id", ["friend_id"], "slot", self.degrees
            )
        )

    def pages(self, page_size: int) -> DataFrame:
        """Collect each user's ``slots`` into ``friend_id`` and ``friend_degree`` arrays, one row per ``page``."""
        entries = F.sort_array(
            F.collect_list(F.struct("friend_id", "friend_degree"))
        ).alias("entries")
        pages = self.slots.groupBy(
            "user_id", int_div("slot", page_size).alias("page")
        ).agg(entries)
        return materialize(
            pages.selectExpr(
                "user_id", "page", "entries.friend_id", "entries.friend_degree"
            )
        )

    @cached_property
    def upward_lists(self) -> DataFrame:
        """Degree-oriented adjacency lists: each edge appears once, in its lower-degree endpoint's ``upward`` array.

        With m edges, no list is longer than sqrt(2m), and the lists of high-degree nodes are nearly empty.
        """
        oriented_arcs = self.arc_degrees.filter(
            F.array("degree", "user_id") < F.array("friend_degree", "friend_id")
        )
        return materialize(
            oriented_arcs.groupBy("user_id").agg(
                F.collect_list("friend_id").alias("upward")
            )
        )
