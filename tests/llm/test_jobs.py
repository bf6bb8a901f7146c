"""Validate the jobs on the standard tables against SQL, brute force, the tokenizers library and held-out labels."""

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pytest

from tests.helpers import assert_same_rows, index_by_key, collect_rows, read_table_rows
from tests.llm.test_neighbours import brute_force_neighbours, compute_recall
from tests.llm.test_packing import tokenize_rows
from trailcast.llm import jobs, jobs_sql
from trailcast.sources.tables import table_path


@pytest.fixture(scope="module")
def texts(medium_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(medium_dir, "documents")
    }


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.remove_boilerplate_lines, jobs_sql.REMOVE_BOILERPLATE_LINES),
        (jobs.group_exact_duplicates, jobs_sql.GROUP_EXACT_DUPLICATES),
        (jobs.find_licenses, jobs_sql.LICENSE_NAMES),
    ],
    ids=["lines", "exact", "licenses"],
)
def test_job_matches_reference_sql(spark, medium_dir, job, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(medium_dir, "documents")).create_view(
            "documents"
        )
        result = connection.sql(statement)
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(job(spark, medium_dir).select(*expected[0]), expected)


def test_embedding_search_recall_against_brute_force(spark, medium_dir):
    rows = read_table_rows(medium_dir, "embeddings")
    ids, embeddings = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    assert (
        compute_recall(
            jobs.search_embeddings(spark, medium_dir),
            brute_force_neighbours(ids, embeddings, 50),
        )
        >= 0.9
    )


def test_toxicity_f1_on_held_out_split(spark, medium_dir):
    predictions = index_by_key(jobs.rate_toxicity(spark, medium_dir), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    labels = [
        row
        for row in read_table_rows(medium_dir, "labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    y_true, y_pred = np.array(
        [(row["toxic"], predictions[row["doc_id"]]["predicted"]) for row in labels]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) >= 0.8


def test_token_digests(spark, medium_dir, texts):
    actual = index_by_key(jobs.round_trip_tokens(spark, medium_dir), "doc_id")
    for doc_id, ids in tokenize_rows(list(texts.items()), jobs.BYTE_TOKENIZER):
        digests = [
            hashlib.sha256(content).hexdigest()
            for content in (ids[:-4], texts[doc_id].encode())
        ]
        assert list(actual[doc_id].values()) == [doc_id, len(ids) // 4 - 1, *digests]


def test_packed_chunk_checksums(spark, medium_dir, texts):
    ids = dict(tokenize_rows(list(texts.items()), jobs.PACKING_TOKENIZER))
    chunks = collect_rows(jobs.pack_sequences(spark, medium_dir))
    assert 4 * sum(chunk["length"] for chunk in chunks) == sum(map(len, ids.values()))
    for chunk in chunks:
        assert chunk["ids_crc32"] == zlib.crc32(
            ids[chunk["doc_id"]][4 * chunk["start"] :][: 4 * chunk["length"]]
        )
