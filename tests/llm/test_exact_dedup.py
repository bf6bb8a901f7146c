import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import get_executed_plan
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    sorted_rows,
)
from trailcast.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    fold_case_and_space,
)

LONG_TEXT = "x" * 1_000_000
ROWS = [
    (i, "hot" if i % 2 else f"a beginning that all of these share {i % 70}")
    for i in range(600)
]
ROWS += [
    (600, None),
    (601, ""),
    (602, " "),
    (603, "HOT"),
    (None, "hot"),
    (None, "no id"),
    (-(2**63), "hot"),
]
ROWS += [
    (604, LONG_TEXT + "a"),
    (605, LONG_TEXT + "b"),
    (606, LONG_TEXT + "a"),
    (607, "twice"),
    (607, "twice"),
    (607, "same id"),
]


def group_by_text(rows: list[tuple]) -> dict[str, list]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return groups


@pytest.mark.parametrize("best", [min, max])
def test_annotates_each_row_with_its_duplicate_group(spark, best):
    expected = []
    for text, ids in group_by_text(ROWS).items():
        keep_id = best((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        ]
    assert sorted_rows(
        exact_duplicates(make_documents(spark, ROWS), keep_largest=best is max)
    ) == sorted_rows(expected)


def test_keeps_one_row_per_duplicate_group(spark):
    docs = make_documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    expected = [
        (min(set(ids) - {None}, default=None), text or None)
        for text, ids in group_by_text(ROWS).items()
    ]
    assert deduped_df.columns == docs.columns and sorted_rows(
        deduped_df.select("doc_id", "text")
    ) == sorted_rows(expected)
    assert_extra_columns_preserved(deduped_df)


def test_hot_key_is_sorted_across_tasks_in_one_shuffle_without_python_udfs(spark):
    docs = spark.range(3_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'hot', string(id)) AS text"
    )
    range_counts_df = (
        spark.read.parquet(*exact_duplicates(docs).inputFiles())
        .groupBy("range")
        .count()
    )
    assert range_counts_df.agg(F.max("count")).first()[0] < 750
    plan = get_executed_plan(drop_exact_duplicates(docs))
    assert (
        "ReusedExchange" in plan
        and "Python" not in plan
        and "hashpartitioning(range" not in plan
    )


def test_groups_duplicates_by_normalized_text(spark):
    rows = [(1, "Ärger  im\nBüro "), (2, "ärger im büro"), (3, "ärger im buro")]
    result = exact_duplicates(make_documents(spark, rows), fold_case_and_space)
    assert sorted_rows(result.select("doc_id", "keep_id")) == [(1, 1), (2, 1), (3, 3)]


def test_handles_empty_input(spark):
    empty_df = make_documents(spark, [])
    assert (
        exact_duplicates(empty_df).collect()
        == drop_exact_duplicates(empty_df).collect()
        == []
    )
