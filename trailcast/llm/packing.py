"""Sequence packing: concatenate tokenised documents and split them into fixed-length training sequences.

The first pass tokenises each partition and materialises it with partition-local offsets. Prefix sums of the
per-partition token counts convert these to global offsets, which the second pass uses to split the token stream.
Only the counts are shuffled. They are read from the materialised table, so a task retry cannot leave a gap.
"""

import string
from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trailcast.functions.arrays import array_literal
from trailcast.functions.numbers import int_div
from trailcast.llm.documents import slice_batches, text_or_empty
from trailcast.llm.plain_words import make_plain_word_encoder
from trailcast.llm.word_cache import (
    ID_BYTES,
    TEXT_BATCH_SIZE,
    WordCache,
    pack_ids,
    read_tokenizer,
)
from trailcast.workspace import materialize, repartition_if_small

SEQUENCE_TOKENS = 4096

_TOKEN_STREAM_SCHEMA = (
    "doc_id bigint, ids binary, doc_tokens bigint, block int, block_offset bigint"
)


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether ASCII whitespace acts only as a separator, so words can be tokenised independently."""
    expected_ids = (
        _encode_text(tokenizer, "It's")
        + _encode_text(tokenizer, "12,")
        + _encode_text(tokenizer, ",so")
    )
    return all(
        _encode_text(tokenizer, space.join(["", "It's", "12,", "", ",so", ""]))
        == expected_ids
        for space in string.whitespace
    )


def _encode_words(words: list[str], tokenizer: Tokenizer) -> list[bytes]:
    """Encode all words in one call, which is cheaper than one call each, then split the ids by token offset."""
    encoding = tokenizer.encode(" ".join(words), add_special_tokens=False)
    word_starts = [0, *accumulate(len(word) + 1 for word in words)]
    byte_offsets = (
        np.searchsorted([start for start, _ in encoding.offsets], word_starts)
        * ID_BYTES
    )
    buffer = pack_ids(encoding.ids)
    return [buffer[start:end] for start, end in pairwise(byte_offsets.tolist())]


def _make_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.Array]:
    tokenizer = _load_tokenizer(tokenizer_json)
    if not _ignores_whitespace(tokenizer):
        return lambda texts: pa.array(
            [pack_ids(_encode_text(tokenizer, text.as_py())) for text in texts],
            pa.binary(),
        )
    encode_plain = make_plain_word_encoder(tokenizer_json, tokenizer)

    def encode_uncached(words: list[str]) -> list[bytes]:
        buffers = list(map(encode_plain, words))
        fallbacks = iter(
            _encode_words(
                [word for word, buffer in zip(words, buffers) if buffer is None],
                tokenizer,
            )
        )
        return [next(fallbacks) if buffer is None else buffer for buffer in buffers]

    cache = WordCache(encode_uncached)
    return lambda texts: cache.encode(
        pc.ascii_split_whitespace(texts.cast(pa.string()))
    )


def _build_token_stream(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Materialise each document's token ``ids`` with its partition id (``block``) and offset in that partition."""
    # Workers cache broadcast values between tasks, so an encoder stored in the value is reused.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"json": read_tokenizer(tokenizer_path)}
    )
    end_token = pack_ids([end_id])

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encode" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encode"] = _make_text_encoder(
                tokenizer_broadcast.value["json"]
            )
        encode = tokenizer_broadcast.value["encode"]
        partition_id = TaskContext.get().partitionId()
        total = 0
        for batch in slice_batches(batches, TEXT_BATCH_SIZE):
            ids = pc.binary_join_element_wise(encode(batch["text"]), end_token, b"")
            counts = pc.binary_length(ids).to_numpy().astype(np.int64) // ID_BYTES
            doc_cols = {"doc_id": batch["doc_id"], "ids": ids, "doc_tokens": counts}
            position_cols = {
                "block": np.full(len(batch), partition_id, np.int32),
                "block_offset": total + counts.cumsum() - counts,
            }
            yield pa.record_batch(doc_cols | position_cols)
            total += counts.sum()

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return materialize(
        repartition_if_small(texts, "doc_id").mapInArrow(tokenize, _TOKEN_STREAM_SCHEMA)
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenise each text, append ``end_id`` and split the stream into sequences. Only the last may be partial.

    Returns one row per document segment: ``doc_id``, ``start`` (token offset in the document), ``length``, the
    segment's ``ids`` as a binary buffer, ``doc_tokens``, ``sequence_id`` and the ``offset`` in that sequence.
    Documents are concatenated in read order. A null or empty text produces only ``end_id``. Rows with null or
    duplicate ids are all packed, and other columns are ignored.
    """
    stream = _build_token_stream(docs, tokenizer_path, end_id)
    block_totals = dict(stream.groupBy("block").agg(F.sum("doc_tokens")).collect())
    block_starts = accumulate(
        (block_totals.get(block, 0) for block in range(max(block_totals, default=0))),
        initial=0,
    )
    with_offsets = stream.withColumn(
        "first",
        F.get(array_literal(block_starts, "bigint"), "block") + F.col("block_offset"),
    )

    doc_start = F.col("first")
    doc_tokens = F.col("doc_tokens")
    sequence_ids = F.sequence(
        int_div(doc_start, sequence_tokens),
        int_div(doc_start + doc_tokens - 1, sequence_tokens),
    )
    sequence_start = F.col("sequence_id") * sequence_tokens
    start = F.greatest(sequence_start - doc_start, F.lit(0))
    length = F.least(sequence_start + sequence_tokens - doc_start, doc_tokens) - start
    return with_offsets.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        F.substring(
            "ids", (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
        ).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (doc_start + start - sequence_start).alias("offset"),
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Group ``pack_documents`` output into one row per sequence: ``ids``, unpadded ``n_tokens`` and ``boundaries``.

    A sequence is padded to ``sequence_tokens`` unless its length is a power of two.
    """
    segment_struct = F.struct("offset", "doc_id", "start", "length", "ids")
    grouped = segments.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(segment_struct)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    pad_length = F.when(
        F.bit_count("n_tokens") > 1, sequence_tokens - F.col("n_tokens")
    ).otherwise(0)
    padding = F.unhex(F.repeat(F.lit(pack_ids([pad_id]).hex()), pad_length.cast("int")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, segment_ids: F.concat(acc, segment_ids)
    )
    boundaries = F.transform("pieces", lambda segment: segment.dropFields("ids"))
    padded = grouped.withColumns(
        {"ids": F.concat(ids, padding), "boundaries": boundaries}
    )
    return padded.select("sequence_id", "ids", "n_tokens", "boundaries")
