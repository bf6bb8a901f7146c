"""Near-duplicate detection using MinHash LSH with tensored banding. Every edge is verified on the full shingle sets.

Documents with identical shingle sets collapse into one node, and nodes that share a table key form a bucket. Only
connected components are needed, so a bucket is resolved as soon as its members are known to be connected:

1. Compare each node with one pivot, the most central node in its buckets. This connects a duplicate cluster
   of any size with one comparison per member.
2. In small unresolved buckets, compare all pairs of members with different component labels.
3. In large unresolved buckets, generate candidates with an exact prefix filter, so no size cap is needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcast.llm.documents import (
    nest_documents,
    row_key,
    slice_batches,
    unnest_documents,
    value_udf,
    text_or_empty,
)
from trailcast.llm.minhash import JaccardSimilarity, TensoredBanding
from trailcast.llm.prefix_filter import prefix_candidates
from trailcast.operators.graph.components import label_linked_nodes
from trailcast.operators.skew import (
    materialize_lookup,
    estimate_hot_keys,
    salted_join,
    with_group_aggregates,
)
from trailcast.workspace import (
    checkpoint,
    materialize,
    scratch_scope,
    repartition_if_small,
)

MAX_FALSE_NEGATIVE_RATE = 1e-6

_SMALL_BUCKET_SIZE = 8
# Target number of comparisons per salt value when a hot partner is spread across tasks.
_PARTNER_ROWS = 64


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )


def _compute_sketches(docs: DataFrame, banding: TensoredBanding) -> DataFrame:
    sketch_udf = value_udf(
        banding.sketch,
        "struct<n_shingles bigint, set_digest binary, half_keys array<bigint>>",
    )
    sketches = repartition_if_small(_select_texts(docs), "key").withColumn(
        "sketch", sketch_udf("text")
    )
    return materialize(sketches.select("doc_id", "key", "sketch.*"))


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` id per distinct shingle set, with its first document and its row count (``copies``)."""
    first_doc = F.min(F.struct("key", "doc_id", "half_keys")).alias("first")
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(first_doc, F.count("*").alias("copies"))
    )
    return materialize(
        distinct_sets.select(
            F.monotonically_increasing_id().alias("node"),
            "set_digest",
            "copies",
            "first.*",
        )
    )


def _build_table_keys(nodes: DataFrame, collection_size: int) -> DataFrame:
    """Return each node's ``table_key`` values. Half keys unique to one node cannot collide and are skipped.

    ``centrality`` is the total frequency of a node's shared half keys.
    """
    half_keys = nodes.select("node", F.posexplode("half_keys").alias("slot", "half"))
    shared_keys = with_group_aggregates(
        half_keys, ["half"], holders=F.count("*")
    ).filter("holders > 1")
    is_left = F.col("slot") < collection_size
    collections = shared_keys.groupBy("node").agg(
        F.sum("holders").alias("centrality"),
        F.collect_list(F.when(is_left, F.col("half"))).alias("lefts"),
        F.collect_list(F.when(~is_left, F.col("half"))).alias("rights"),
    )
    key_pairs = (
        materialize(collections)
        .withColumn("left", F.explode("lefts"))
        .withColumn("right", F.explode("rights"))
    )
    return key_pairs.select(
        "node", "centrality", F.xxhash64("left", "right").alias("table_key")
    )


def _find_bucket_collisions(table_keys: DataFrame) -> DataFrame:
    """Return each node that shares a bucket, with its rank (``standing``), its ``pivot``'s rank and its ``buckets``.

    A bucket id is a hash of its members, so buckets with the same nodes are deduplicated across tables.
    """
    node_rank = F.struct("centrality", "node")
    bucket_aggs = {
        "size": F.count("*"),
        "bucket": F.bit_xor(F.xxhash64("node")),
        "pivot": F.max(node_rank),
    }
    members = with_group_aggregates(table_keys, ["table_key"], **bucket_aggs).filter(
        "size > 1"
    )
    buckets = F.collect_set(F.struct("bucket", "size")).alias("buckets")
    nodes = members.groupBy("node", "centrality").agg(
        F.max("pivot").alias("pivot"), buckets
    )
    return materialize(
        nodes.select("node", node_rank.alias("standing"), "pivot", "buckets")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the similar (``node``, ``partner``) pairs. Each task reuses a partner's shingles across its nodes."""
    numerator, denominator = similarity.ratio

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partner_shingles = None
        for batch in slice_batches(batches):
            mask = []
            for row in batch.to_pylist():
                shingles = similarity.shingles(row["text"])
                is_partner = row["node"] == row["partner"]
                partner_shingles = shingles if is_partner else partner_shingles
                overlap = np.count_nonzero(
                    partner_shingles.take(
                        partner_shingles.searchsorted(shingles), mode="clip"
                    )
                    == shingles
                )
                mask.append(
                    not is_partner
                    and overlap * denominator
                    >= (len(partner_shingles) + len(shingles) - overlap) * numerator
                )
            yield batch.select(["node", "partner"]).filter(pa.array(mask, pa.bool_()))

    salt = F.pmod(
        F.xxhash64("node"), F.coalesce(F.ceil(F.col("_rows") / _PARTNER_ROWS), F.lit(1))
    )
    salted = pairs.join(
        estimate_hot_keys(pairs, ["partner"]), "partner", "left"
    ).select("node", "partner", salt.alias("salt"))
    pair_lookup = materialize_lookup(
        salted.union(salted.select("partner", "partner", "salt").distinct())
    )
    partitioned = texts.join(pair_lookup, "node").repartition("partner", "salt")
    partner_first = partitioned.sortWithinPartitions(
        "partner", F.col("node") != F.col("partner")
    )
    return materialize(
        partner_first.mapInArrow(filter_similar_pairs, "node bigint, partner bigint")
    )


def _find_remaining_candidates(
    labelled: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return candidate pairs from buckets that still contain more than one ``label``."""
    members = labelled.select("node", "label", F.inline("buckets"))
    label_ranges = with_group_aggregates(
        members, ["bucket"], low=F.min("label"), high=F.max("label")
    )
    unresolved = materialize(
        label_ranges.filter("low <> high").select("bucket", "size", "node", "label")
    )

    small_bucket_nodes = unresolved.filter(F.col("size") <= _SMALL_BUCKET_SIZE)
    partners = small_bucket_nodes.select(
        "bucket", F.col("node").alias("partner"), F.col("label").alias("partner_label")
    )
    pairs = (
        small_bucket_nodes.join(partners, "bucket")
        .filter("label < partner_label")
        .select("node", "partner")
    )

    large_bucket_nodes = unresolved.filter(F.col("size") > _SMALL_BUCKET_SIZE).select(
        "node", "label"
    )
    if large_bucket_nodes.isEmpty():
        return pairs
    shingles = value_udf(similarity.shingles, "array<bigint>")("text").alias("shingles")
    shingle_sets = materialize(
        texts.join(materialize_lookup(large_bucket_nodes.distinct()), "node").select(
            "node", "label", shingles
        )
    )
    return pairs.union(prefix_candidates(shingle_sets, similarity))


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.least("node", "partner").alias("node"),
        F.greatest("node", "partner").alias("partner"),
    )


def _find_similarity_edges(
    docs: DataFrame, nodes: DataFrame, banding: TensoredBanding
) -> DataFrame:
    """Return enough verified edges to connect every pair of similar nodes that share a bucket."""
    collisions = _find_bucket_collisions(
        _build_table_keys(nodes, banding.collection_size)
    )
    colliding_nodes = materialize_lookup(
        nodes.select("node", "key").join(collisions, "node", "left_semi")
    )
    texts = materialize(
        _select_texts(docs)
        .join(colliding_nodes, "key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )

    pivot_pairs = collisions.select(
        "node", F.col("pivot.node").alias("partner")
    ).filter("node <> partner")
    pivot_edges = _verify_pairs(pivot_pairs, texts, banding.similarity)
    label = F.when(F.col("partner").isNull(), F.col("standing")).otherwise(
        F.col("pivot")
    )
    labelled = materialize(
        collisions.join(pivot_edges, "node", "left").select(
            "node", label.alias("label"), "buckets"
        )
    )
    remaining_pairs = (
        _canonicalize_pairs(
            _find_remaining_candidates(labelled, texts, banding.similarity)
        )
        .distinct()
        .subtract(_canonicalize_pairs(pivot_pairs))
    )
    return pivot_edges.union(
        _verify_pairs(materialize(remaining_pairs), texts, banding.similarity)
    )


def _assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Map ``set_digest`` to ``component_id`` for components with more than one input row."""
    labels = label_linked_nodes(edges).toDF("node", "label")
    duplicate_nodes = nodes.join(labels, "node", "left").filter(
        "copies > 1 OR label IS NOT NULL"
    )
    members = materialize(
        duplicate_nodes.select(
            "set_digest", "doc_id", F.coalesce("label", "node").alias("label")
        )
    )
    return with_group_aggregates(
        members, ["label"], component_id=F.min("doc_id")
    ).select("set_digest", "component_id")


def _flag_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity, false_negative_rate: float
) -> DataFrame:
    banding = TensoredBanding(similarity, false_negative_rate)
    sketches = _compute_sketches(docs, banding)
    with scratch_scope(docs.sparkSession):
        nodes = _build_nodes(sketches)
        component_ids = checkpoint(
            _assign_component_ids(nodes, _find_similarity_edges(docs, nodes, banding))
        )
    doc_digests = sketches.drop("half_keys").withColumn(
        "set_digest", F.coalesce("set_digest", F.lit(b""))
    )
    hot_keys = estimate_hot_keys(doc_digests, ["set_digest"])
    joined = salted_join(
        doc_digests, component_ids, "set_digest", hot_keys, F.xxhash64("key"), "left"
    )
    with_components = joined.withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
    return with_components.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    false_negative_rate: float = MAX_FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Cluster near duplicates and return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and is null only if all of its ids are null.
    ``false_negative_rate`` bounds the probability that two similar documents share no bucket. A text without words
    has no shingles or edges. Each row is evaluated on its own text, even if its id is duplicated; rows with the
    same id and text get the same result. Other columns are ignored.
    """
    return _flag_near_duplicates(docs, similarity, false_negative_rate).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    false_negative_rate: float = MAX_FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Return the input rows that ``near_duplicates`` marks as ``kept``, unchanged."""
    duplicate_keys = (
        _flag_near_duplicates(docs, similarity, false_negative_rate)
        .filter("NOT kept")
        .select("key")
    )
    return unnest_documents(
        nest_documents(docs).join(
            materialize_lookup(duplicate_keys), "key", "left_anti"
        )
    )
