"""Word shingling and MinHash LSH with tensored banding (Andoni and Indyk, 2006; Christiani, 2019).

Each document gets two collections of m half keys. Pairing one half key from each collection gives the key for one
of m * m hash tables, so L tables need only O(sqrt(L)) minhashes.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash

_WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_KEY_HASHES = 3
_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class JaccardSimilarity:
    """Treats two texts as similar if the Jaccard index of their word shingle sets is at least ``threshold``.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than ``shingle_words``
    words produces a single shingle.
    """

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self):
        if not 0.5 <= self.threshold < 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be at least 0.5 and below 1, and a shingle needs a word."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so rounding cannot reject a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of the distinct shingles in ``text``."""
        words = text.lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        width = min(self.shingle_words, len(words))
        shingle_count = len(words) - width + 1
        shingles = hashes[:shingle_count]
        for offset in range(1, width):
            shingles = (
                shingles * _WORD_MULTIPLIER + hashes[offset : offset + shingle_count]
            )
        shingles = np.sort(shingles.view(np.int64))
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


class TensoredBanding:
    """LSH functions that miss a pair at or above the threshold with probability at most ``false_negative_rate``."""

    def __init__(self, similarity: JaccardSimilarity, false_negative_rate: float):
        half_key_mismatch_prob = 1 - similarity.threshold**_HALF_KEY_HASHES
        self.similarity = similarity
        self.collection_size = math.ceil(
            math.log(false_negative_rate / 2, half_key_mismatch_prob)
        )
        rng = np.random.default_rng(0)
        shape = (2 * self.collection_size, _HALF_KEY_HASHES)
        self._permutations = rng.integers(2**32, size=(*shape, 1), dtype=np.uint32) | 1
        self._mixers = rng.integers(2**64, size=shape, dtype=np.uint64) | 1

    def sketch(self, text: bytes) -> tuple[int, bytes | None, np.ndarray | None]:
        """Return the shingle count, the shingle set digest and the concatenated half keys of both collections."""
        shingles = self.similarity.shingles(text)
        if not len(shingles):
            return 0, None, None
        values = (shingles >> 32).astype(np.uint32)
        batches = (
            values[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE)
        )
        minhashes = np.minimum.reduce(
            [(self._permutations * batch).min(axis=-1) for batch in batches]
        )
        half_keys = (minhashes * self._mixers).sum(axis=1).view(np.int64)
        return len(shingles), xxhash.xxh3_128_digest(shingles), half_keys
