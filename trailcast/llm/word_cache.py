"""A per-word cache that avoids repeated tokenisation. Token ids are packed into little-endian uint32 buffers."""

import os
import struct
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_BYTES = 4
ID_TYPE = "<u4"
# Number of texts to split and look up per batch.
TEXT_BATCH_SIZE = 1_024

_MAX_CACHE_BYTES = 24 * 2**20
_CACHE_MISS_BATCH_SIZE = 512


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def read_tokenizer(path: str) -> str:
    """Read a ``tokenizers`` JSON file as text. Relative paths are resolved against ``TOKENIZER_DIR``, if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


class WordCache:
    """A Python worker's cache of token id buffers by word. Cache hits are never converted to Python objects.

    When full, the cache evicts its newer half, because frequent words tend to be inserted early.
    """

    def __init__(
        self,
        encode_batch: Callable[[list[str]], list[bytes]],
        max_bytes: int = _MAX_CACHE_BYTES,
    ):
        self._encode_new = encode_batch
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._buffers = pa.array([], pa.binary())

    def encode(self, texts: pa.ListArray) -> pa.Array:
        """Encode each list of words as a single token id buffer."""
        words = texts.flatten().dictionary_encode()
        buffers = self._look_up(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(texts.offsets, buffers), pa.scalar(b"")
        )

    def _look_up(self, unique_words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._buffers.nbytes > self._max_bytes:
            self._words, self._buffers = (
                values[: len(values) // 2] for values in (self._words, self._buffers)
            )
        input_indices = pc.index_in(self._words, unique_words)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        misses = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            np.asarray(misses[i : i + _CACHE_MISS_BATCH_SIZE]).tolist()
            for i in range(0, len(misses), _CACHE_MISS_BATCH_SIZE)
        )
        encoded = [pa.array(self._encode_new(batch), pa.binary()) for batch in batches]
        self._words = pa.concat_arrays([self._words, misses])
        self._buffers = pa.concat_arrays([self._buffers, *encoded])
        return self._buffers.take(cache_indices)
