"""Boilerplate removal: drop lines that occur in many documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcast.llm.documents import (
    nest_documents,
    row_key,
    unnest_documents,
    text_or_empty,
)
from trailcast.llm.expressions import ascii_lower, ascii_strip
from trailcast.operators.skew import with_group_aggregates
from trailcast.workspace import materialize, repartition_if_small

MIN_DOCUMENTS = 10


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return one row per document and distinct normalised line: ``key``, 128-bit ``line_hash`` and ``positions``."""
    texts = repartition_if_small(
        docs.select(row_key().alias("key"), text_or_empty().alias("text")), "key"
    )
    lines = texts.select(
        "key", F.posexplode(_split_lines(F.col("text"))).alias("position", "line")
    )
    stripped = lines.withColumn("line", ascii_strip(F.col("line"))).filter(
        F.length("line") >= min_length
    )
    hashed = stripped.withColumn(
        "line_hash", F.unhex(F.md5(ascii_lower(F.col("line"))))
    )
    return hashed.groupBy("key", "line_hash").agg(
        F.collect_set("position").alias("positions")
    )


def drop_frequent_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = 1
) -> DataFrame:
    """Remove lines that occur in at least ``min_documents`` documents.

    Lines are compared after trimming ASCII whitespace and lowercasing ASCII letters. Lines shorter than
    ``min_length`` characters after trimming are always kept. Counting shuffles line hashes, not the text.

    Returns every row with its rebuilt ``text``, ``n_lines`` (the original count) and ``n_dropped``, overwriting
    any columns with those names. A null or empty text counts as one empty line. Rows with the same id and text
    count as one document and get the same result. A null id is treated like any other id.
    """
    lines = materialize(_hash_lines(docs, min_length))
    line_counts = with_group_aggregates(lines, ["line_hash"], documents=F.count("*"))
    frequent_lines = line_counts.filter(F.col("documents") >= min_documents)
    dropped_positions = frequent_lines.groupBy("key").agg(
        F.flatten(F.collect_list("positions")).alias("dropped")
    )

    joined = nest_documents(docs).join(materialize(dropped_positions), "key", "left")
    with_lines = joined.withColumns(
        {
            "lines": _split_lines(text_or_empty("doc.text")),
            "dropped": F.coalesce("dropped", F.array()),
        }
    )
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    return unnest_documents(
        with_lines,
        text=F.array_join(
            F.transform(kept_positions, lambda position: F.get("lines", position)), "\n"
        ),
        n_lines=F.size("lines").cast("bigint"),
        n_dropped=F.size("dropped").cast("bigint"),
    )
