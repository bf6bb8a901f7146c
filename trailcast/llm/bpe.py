"""Byte-level BPE column functions, backed by an automaton compiled from a tokenizer file."""

import json
import re
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from trailcast.functions import ColumnOrName
from trailcast.llm.documents import sliced_udf, text_or_empty
from trailcast.llm.token_automaton import TokenAutomaton, compile_merges
from trailcast.llm.word_cache import (
    ID_TYPE,
    TEXT_BATCH_SIZE,
    WordCache,
    pack_ids,
    read_tokenizer,
)

_ASCII_SPACES = string.whitespace.encode()
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_WIDE_SPACE_STARTS = b"\xc2\xe1\xe2\xe3"
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Tokenizer files map non-printable bytes to code points starting at U+0100.
_ESCAPED_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
)
_ESCAPES = {byte: byte for byte in _PRINTABLE_BYTES} | {
    byte: code for code, byte in _ESCAPED_BYTES.items()
}


def to_byte_level_token(text: str) -> str:
    """Convert a text's UTF-8 bytes to the byte-level representation used in tokenizer files."""
    return text.encode().decode("latin-1").translate(_ESCAPES)


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_ESCAPED_BYTES).encode("latin-1")


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    unsupported = list(
        map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
    )
    unsupported += [
        re.search(r"\s", token["content"]) for token in config["added_tokens"]
    ]
    unsupported += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    has_all_bytes = model["type"] == "BPE" and model["vocab"].keys() >= set(
        ByteLevel.alphabet()
    )
    if (
        not (is_byte_level and has_all_bytes)
        or config["normalizer"]
        or any(unsupported)
    ):
        raise ValueError(
            "Only plain byte-level BPE without a normaliser can be compiled."
        )


def _split_into_chunks(texts: pa.Array, no_split_before: bytes) -> pa.ListArray:
    """Split each text before the last character of every whitespace run, which is always a word boundary."""
    texts = pa.concat_arrays([texts.cast(pa.string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1)
    text_bytes = np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1])
    is_space, prevents_split = (
        np.isin(np.arange(256), list(values))
        for values in (_ASCII_SPACES, no_split_before)
    )
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[:-2] = is_space[text_bytes[:-1]] & ~prevents_split[text_bytes[1:]]
    # Don't split at the last byte of a text: its lookahead byte belongs to the next text.
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), texts.buffers()[2]
    )
    return pa.ListArray.from_arrays(chunk_offsets.searchsorted(offsets), chunks)


def _make_text_encoder(
    automaton: TokenAutomaton, special_tokens: dict[str, int]
) -> Callable[[pa.Array], pa.Array]:
    """Build a caching encoder that only pre-tokenizes and encodes chunks missing from this worker's cache."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(special_tokens, key=len, reverse=True))) or '(?!)'})"
    )
    no_split_before = (
        _ASCII_SPACES
        + _WIDE_SPACE_STARTS
        + b"".join(content.encode()[:1] for content in special_tokens)
    )

    def encode_part(part: str) -> list[int]:
        if part in special_tokens:
            return [special_tokens[part]]
        if part.removeprefix(" ").isalpha():
            return automaton.encode(part.encode())
        words = [
            part[start:end] for _, (start, end) in pre_tokenizer.pre_tokenize_str(part)
        ]
        return [token for word in words for token in automaton.encode(word.encode())]

    def encode_uncached(chunks: list[str]) -> list[bytes]:
        return [
            pack_ids(
                [
                    token
                    for part in special_pattern.split(chunk)
                    for token in encode_part(part)
                ]
            )
            for chunk in chunks
        ]

    cache = WordCache(encode_uncached)
    return lambda texts: cache.encode(_split_into_chunks(texts, no_split_before))


class BytePairCodec:
    """BPE encoder and decoder that matches ``tokenizers`` for the same file, without truncation or padding.

    The tokenizer is compiled once and broadcast; its size depends only on the vocabulary. Token ids are stored in
    binary buffers of little-endian unsigned 32-bit integers. All methods are row-wise and need no shuffle.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        config = json.loads(read_tokenizer(tokenizer_path))
        _check_supported(config)
        vocabulary = {
            _token_to_bytes(token): token_id
            for token, token_id in config["model"]["vocab"].items()
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        automaton = compile_merges(
            vocabulary,
            [(_token_to_bytes(left), _token_to_bytes(right)) for left, right in merges],
        )
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        labels = np.full(
            max([len(automaton.labels), *self._specials.values()]) + 2, b"", object
        )
        labels[: len(automaton.labels)] = automaton.labels
        for content, token_id in self._specials.items():
            labels[token_id] = content.encode()
        self._labels = spark.sparkContext.broadcast(labels)
        # Workers keep broadcast values between tasks, so the encoder cached in this dict is reused too.
        self._tables = spark.sparkContext.broadcast({"tables": tuple(automaton)})

    def _encoder(self) -> Callable[[pa.Array], pa.Array]:
        tables_bc = self._tables
        special_tokens = self._specials

        def encode_texts(texts: pa.Array) -> pa.Array:
            if "encode" not in tables_bc.value:
                tables_bc.value["encode"] = _make_text_encoder(
                    TokenAutomaton(*tables_bc.value["tables"]), special_tokens
                )
            return tables_bc.value["encode"](texts)

        return encode_texts

    def _decoder(self) -> Callable[[pa.Array], pa.Array]:
        labels_bc = self._labels

        def decode_buffer(buffer: pa.Scalar) -> str:
            token_bytes = labels_bc.value.take(
                np.frombuffer(buffer.as_py(), ID_TYPE), mode="clip"
            )
            return b"".join(token_bytes.tolist()).decode(errors="replace")

        return lambda buffers: pa.array(list(map(decode_buffer, buffers)), pa.string())

    def encode(self, text: ColumnOrName) -> Column:
        """Encode a text as token ids. Null or empty text yields no ids; special token strings map to their ids."""
        return sliced_udf(self._encoder(), "binary", TEXT_BATCH_SIZE)(
            text_or_empty(text)
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token ids to text (empty for null). Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        return sliced_udf(self._decoder(), "string")(F.coalesce(ids, F.lit(b"")))

    def round_trip(self, text: ColumnOrName) -> Column:
        """Encode and decode a text in a single Python worker, returning a struct of ``ids`` and ``decoded``."""
        encode, decode = self._encoder(), self._decoder()

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])

        return sliced_udf(
            encode_and_decode, "struct<ids binary, decoded string>", TEXT_BATCH_SIZE
        )(text_or_empty(text))
