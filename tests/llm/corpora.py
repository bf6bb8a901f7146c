"""Helpers for building small document DataFrames. All text is synthetic test data."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "key",
    "Score",
    "n_lines",
    "digest",
    "range",
    "node",
    "removed",
    "ids",
    "label",
    "a.b",
]


def make_documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding a null ``lang`` and extra columns set to their own names."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_cols = [
        F.lit(None).cast("string").alias("lang"),
        *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS],
    ]
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .select("doc_id", "text", *extra_cols)
    )


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghéñ", k=rng.randint(3, 8))) for _ in range(count)
    ]


def random_sentences(rng: random.Random, *lengths: int) -> str:
    return " ".join(
        " ".join(random_words(rng, length)).capitalize() + "." for length in lengths
    )


def sorted_rows(rows) -> list[tuple]:
    """Convert rows or a DataFrame to a list of tuples, sorted by ``repr`` to allow nulls."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def assert_extra_columns_preserved(df: DataFrame, *overwritten_cols: str) -> None:
    names = [name for name in CONFLICTING_COLUMNS if name not in overwritten_cols]
    assert df.select(*[f"`{name}`" for name in names]).distinct().collect() == [
        tuple(names)
    ]
