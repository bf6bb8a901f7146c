"""Sort-based exact deduplication using only built-in functions.

The table is range-partitioned by content using sampled bounds, and each range is sorted externally. A row that
differs from the previous one starts a new run. Bounds end in a hash of the id, which acts as a salt and spreads a
skewed duplicate group over many ranges. Its runs are then merged by comparing their first rows, at most two per
range. Both steps compare the full content for equality; hashes are only used for partitioning.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailcast.functions.arrays import array_literal
from trailcast.llm.documents import nest_documents, unnest_documents, text_or_empty
from trailcast.llm.expressions import let
from trailcast.workspace import materialize

Normalizer = Callable[[Column], Column]

_SAMPLES_PER_RANGE = 24
_MAX_RANGES = 100_000
# A range bound represents content by its hex-encoded prefix and digest, so its size is fixed.
_LEADING_DIGITS = 32
_DIGEST_DIGITS = 16


def fold_case_and_space(text: Column) -> Column:
    """Normalise a text by lower-casing it and collapsing and trimming whitespace."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def _sample_range_bounds(df: DataFrame) -> list[str]:
    """Sample ``place`` for bounds that split the rows evenly into one range per shuffle partition."""
    row_count = df.count()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(num_partitions, _MAX_RANGES, row_count)
    if num_ranges < 2:
        return []
    sample = df.sample(min(num_ranges * _SAMPLES_PER_RANGE / row_count, 1.0), seed=0)
    sorted_keys = sample.select("place").toArrow().sort_by("place")["place"]
    return [
        sorted_keys[i * len(sorted_keys) // num_ranges].as_py()
        for i in range(1, num_ranges)
    ]


def _range_of(key: Column, bounds: Column, num_bounds: int) -> Column:
    """Binary search for the range index of ``key``: the number of bounds less than or equal to it."""
    steps = array_literal(
        [2**power for power in reversed(range(num_bounds.bit_length()))], "int"
    )

    def search_step(low: Column, step: Column) -> Column:
        return F.when(F.get(bounds, low + step - 1) <= key, low + step).otherwise(low)

    return F.aggregate(steps, F.lit(0), search_step)


def _sort_duplicate_groups(
    docs: DataFrame, normalize: Normalizer | None, keep_largest: bool
) -> DataFrame:
    """Return each ``doc`` with its ``content``, ``range``, ``position`` in the range and run-start flag ``leads``.

    Each run is sorted by ascending ``rank``. ``is_cut`` flags content that may continue in an adjacent range.
    """
    text = text_or_empty("doc.text")
    doc_id = F.col("doc.doc_id")
    content = (normalize(text) if normalize else text).cast("binary")
    prefix = F.rpad(
        F.hex(F.substring(content, 1, _LEADING_DIGITS // 2)), _LEADING_DIGITS, "0"
    )
    short_digest = F.substring("digest", 1, _DIGEST_DIGITS)
    hashed = nest_documents(docs).select("doc", F.sha2(content, 256).alias("digest"))
    keyed = hashed.withColumn(
        "place", F.concat(prefix, short_digest, F.hex(F.xxhash64(doc_id)))
    )

    bounds = _sample_range_bounds(keyed)
    bounds_col = array_literal(bounds, "string")
    with_range = keyed.withColumn(
        "range",
        let(F.col("place"), lambda key: _range_of(key, bounds_col, len(bounds))),
    )

    def matches_bound_digest(index: Column) -> Column:
        return F.substring(
            F.get(bounds_col, index), _LEADING_DIGITS + 1, _DIGEST_DIGITS
        ).eqNullSafe(short_digest)

    rank = F.struct(
        doc_id.isNull().alias("is_null"),
        (F.bitwise_not(doc_id) if keep_largest else doc_id).alias("id"),
    )
    partitioned = with_range.repartitionById(len(bounds) + 1, "range").withColumns(
        {"content": content, "rank": rank}
    )
    content_window = Window.partitionBy("range").orderBy("content", "rank")
    return partitioned.withColumns(
        {
            "position": F.row_number().over(content_window),
            "leads": ~F.col("content").eqNullSafe(
                F.lag("content").over(content_window)
            ),
            "is_cut": matches_bound_digest(F.col("range") - 1)
            | matches_bound_digest(F.col("range")),
        }
    )


def exact_duplicates(
    docs: DataFrame, normalize: Normalizer | None = None, keep_largest: bool = False
) -> DataFrame:
    """Group documents with equal text after ``normalize``, marking each group's smallest (or largest) id as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of the normalised text for
    every row. Null text equals empty text. A null id is kept only if its group has no other id. Repeated rows
    are each counted and share the same ``kept`` flag. Other columns are ignored.
    """
    runs = _sort_duplicate_groups(
        docs.select("doc_id", "text"), normalize, keep_largest
    )
    boundary_content = F.when(F.col("leads") & F.col("is_cut"), F.col("content")).alias(
        "cut_content"
    )
    projected = runs.select(
        "range", "position", "leads", "doc.doc_id", "rank", "digest", boundary_content
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_start = F.last(
        F.when(F.col("leads"), F.struct("position", "doc_id")), ignorenulls=True
    ).over(running_window)
    with_run = projected.withColumn("leader", run_start).withColumn(
        "run", F.col("leader.position")
    )
    materialized = materialize(
        with_run.withColumn(
            "run_size", F.count("*").over(Window.partitionBy("range", "run"))
        )
    )

    boundary_groups = materialized.filter(F.col("cut_content").isNotNull()).groupBy(
        "cut_content"
    )
    group_stats = F.struct(
        F.min_by("doc_id", "rank").alias("keep_id"),
        F.sum("run_size").alias("group_size"),
    )
    merged = boundary_groups.agg(
        group_stats.alias("group"),
        F.collect_list(F.struct("range", "run")).alias("runs"),
    )
    joined = materialized.join(
        F.broadcast(merged.select(F.inline("runs"), "group")), ["range", "run"], "left"
    )
    run_stats = F.struct(
        F.col("leader.doc_id").alias("keep_id"), F.col("run_size").alias("group_size")
    )
    return joined.withColumn("group", F.coalesce("group", run_stats)).select(
        "doc_id",
        "group.keep_id",
        "group.group_size",
        F.col("doc_id").eqNullSafe(F.col("group.keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer | None = None, keep_largest: bool = False
) -> DataFrame:
    """Keep exactly one unchanged row per ``exact_duplicates`` group, even if that row is repeated.

    All columns are carried through a single sort, so the texts are shuffled only once.
    """
    first_rows = _sort_duplicate_groups(docs, normalize, keep_largest).filter("leads")
    merged = (
        first_rows.filter("is_cut")
        .groupBy("content")
        .agg(F.min_by("doc", "rank").alias("doc"))
    )
    return unnest_documents(
        first_rows.filter("NOT is_cut").select("doc").union(merged.select("doc"))
    )
