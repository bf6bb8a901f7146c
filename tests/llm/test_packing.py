from itertools import accumulate

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import make_documents, sorted_rows
from tests.llm.test_bpe import make_edge_case_texts
from trailcast.llm.jobs import BYTE_TOKENIZER, PACKING_TOKENIZER
from trailcast.llm.packing import assemble_sequences, pack_documents
from trailcast.llm.word_cache import pack_ids, read_tokenizer


def unpack(segments: list, sequence_tokens: int) -> list[tuple]:
    """Reassemble (doc_id, token ids) per document, asserting that the segments have no gaps or overlaps."""
    segments = sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    )
    documents = []
    for segment, global_offset in zip(
        segments, accumulate((segment.length for segment in segments), initial=0)
    ):
        assert (segment.sequence_id, segment.offset) == divmod(
            global_offset, sequence_tokens
        )
        assert (
            0
            < segment.length
            == len(segment.ids) / 4
            <= sequence_tokens - segment.offset
        )
        doc_id, ids, token_count = (
            documents.pop()
            if segment.start
            else (segment.doc_id, b"", segment.doc_tokens)
        )
        assert (doc_id, len(ids), token_count) == (
            segment.doc_id,
            4 * segment.start,
            segment.doc_tokens,
        )
        documents.append((doc_id, ids + segment.ids, token_count))
    assert all(len(ids) == 4 * token_count for _, ids, token_count in documents)
    return [(doc_id, ids) for doc_id, ids, _ in documents]


def tokenize_rows(rows: list[tuple], path: str) -> list[tuple]:
    encode = Tokenizer.from_str(read_tokenizer(path)).encode
    return [
        (doc_id, pack_ids([*encode(text or "", add_special_tokens=False).ids, 2]))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("path", [PACKING_TOKENIZER, BYTE_TOKENIZER])
def test_every_token_is_packed_into_exactly_one_segment(spark, path):
    rows = list(
        enumerate(
            [
                *make_edge_case_texts(1_500),
                "Very long. " * 30_000,
                "x" * 3_000,
                None,
                "",
                " \n",
            ]
        )
    )
    rows += [rows[0], (None, "no id"), (None, "no id")]
    segments = pack_documents(
        make_documents(spark, rows), path, end_id=2, sequence_tokens=64
    ).collect()
    assert sorted_rows(unpack(segments, 64)) == sorted_rows(tokenize_rows(rows, path))


def test_task_retry_leaves_no_gaps_in_sequences(spark):
    @F.udf("string")
    def flaky_text(doc_id):
        if doc_id == 700 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("A made-up failure of one task.")
        return f"text {doc_id}"

    docs_df = spark.range(900, numPartitions=3).select(
        F.col("id").alias("doc_id"), flaky_text("id").alias("text")
    )
    expected = tokenize_rows(
        [(doc_id, f"text {doc_id}") for doc_id in range(900)], PACKING_TOKENIZER
    )
    assert (
        unpack(pack_documents(docs_df, PACKING_TOKENIZER, 2, 50).collect(), 50)
        == expected
    )


@pytest.mark.parametrize(("words", "padding"), [(10, 0), (9, 5)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, words, padding):
    rows = [(1, "a " * words), (2, None)]
    segments_df = pack_documents(
        make_documents(spark, rows, 1).sortWithinPartitions("doc_id"),
        PACKING_TOKENIZER,
        2,
        8,
    )
    first, last = (
        assemble_sequences(segments_df, pad_id=7, sequence_tokens=8)
        .orderBy("sequence_id")
        .collect()
    )
    token_stream = b"".join(ids for _, ids in tokenize_rows(rows, PACKING_TOKENIZER))
    assert first.ids + last.ids == token_stream + pack_ids([7] * padding)
    assert (first.n_tokens, last.boundaries) == (
        8,
        [(0, 1, 8, words - 7), (words - 7, 2, 0, 1)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(make_documents(spark, []), PACKING_TOKENIZER, 2).collect() == []
    )
