"""Lossless candidate pair generation for documents in hot buckets, using prefix filtering (Xiao et al., 2008).

Shingles are ordered by ascending document frequency. At the first shingle that two similar sets share, both must
have enough shingles remaining to reach the threshold. Boilerplate shared by thousands of otherwise different
documents falls outside their prefixes, so it generates no candidate pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailcast.llm.minhash import JaccardSimilarity
from trailcast.operators.skew import with_group_aggregates
from trailcast.workspace import materialize


def _extract_prefixes(
    shingle_sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the shingles that could be the first one shared with a similar set that has a different label.

    ``left`` is the number of shingles remaining from that position, inclusive.
    """
    num, denom = similarity.ratio
    shingles = shingle_sets.select(
        "node", "label", F.size("shingles").cast("bigint").alias("size"), "shingles"
    )
    shingles = shingles.withColumn("shingle", F.explode("shingles")).drop("shingles")
    with_stats = with_group_aggregates(
        shingles,
        ["shingle"],
        holders=F.count("*"),
        low=F.min("label"),
        high=F.max("label"),
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    ranked = with_stats.filter("low <> high").withColumn(
        "left", F.row_number().over(frequency_window).cast("bigint")
    )
    prefixes = ranked.filter(F.col("left") * denom >= F.col("size") * num)
    return prefixes.select(
        "shingle",
        "node",
        "label",
        "size",
        "left",
        F.expr("label = high").alias("is_top"),
    )


def prefix_candidates(
    shingle_sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return candidate pairs (``node``, ``partner``) of sets with different labels. Pairs are not deduplicated.

    ``shingle_sets`` is a materialised table of ``node``, ``label`` and ``shingles``. Assign the highest labels to
    the largest groups: for each shingle, the sets with its highest label are never joined with each other.
    """
    num, denom = similarity.ratio
    prefixes = materialize(_extract_prefixes(shingle_sets, similarity))
    join_flags = F.when(F.col("is_top"), F.array(F.lit(False))).otherwise(
        F.array(F.lit(False), F.lit(True))
    )
    larger = prefixes.select(
        "shingle",
        F.explode(join_flags).alias("is_top"),
        F.struct(*prefixes.columns[1:-1]).alias("a"),
    )
    index_prefixes = prefixes.filter(
        F.col("left") * (num + denom) >= F.col("size") * 2 * num
    )
    smaller = index_prefixes.select(
        "shingle", "is_top", F.struct(*prefixes.columns[1:-1]).alias("b")
    )
    positional_filter = (
        F.least("a.left", "b.left") * (num + denom)
        >= (F.col("a.size") + F.col("b.size")) * num
    )
    pairs = larger.join(smaller, ["shingle", "is_top"]).filter(
        F.expr("a.label <> b.label AND a.size >= b.size")
    )
    return pairs.filter(positional_filter).select(
        F.col("a.node").alias("node"), F.col("b.node").alias("partner")
    )
