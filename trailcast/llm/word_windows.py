"""Content-defined chunking: a passage splits into the same units regardless of its position or line wrapping.

A window is a fixed number of consecutive words, and its anchor is the shorter n-gram within it that has the minimum
hash (winnowing; Schleimer et al., 2003). Adjacent windows with the same anchor position form a unit. Identical
windows have identical anchors, so a unit with a unique anchor contains no duplicate windows. Digests are only
compared when anchors match, and the two total 128 bits.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import xxhash

# Whitespace lookup table by code point. The last entry covers all higher code points, none of which is whitespace.
_IS_SPACE = np.array([chr(code).isspace() for code in range(0x3002)])
_POSITION_MASK = np.uint64(2**32 - 1)

# (anchor, digest, start, end, head digest, head end), where the head is the unit's first window.
Unit = tuple[int, int, int, int, int, int]


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash of each lower-cased word, with its start and end character offsets."""
    is_space = _IS_SPACE.take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4"), mode="clip"
    )
    starts, ends = np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T
    return (
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(str.encode, text.lower().split())), "<u8"
        ),
        starts,
        ends,
    )


def _compute_digests(
    hashes: np.ndarray, start_idx: np.ndarray, stop_idx: np.ndarray
) -> np.ndarray:
    hash_view = memoryview(hashes)
    spans = (
        hash_view[start:stop]
        for start, stop in zip(start_idx.tolist(), stop_idx.tolist())
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, spans), np.uint64).view(np.int64)


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` values, comparing only the upper 32 bits."""
    minima = values & ~_POSITION_MASK | np.arange(len(values), dtype=np.uint64)
    covered = 1
    while step := min(covered, width - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & _POSITION_MASK).astype(np.int64)


def _merge_repeated_units(units: Iterable[Unit]) -> list[Unit]:
    """Merge consecutive units that duplicate earlier ones in the same text, as they would be removed together anyway.

    Removing a duplicate preserves the head of its first occurrence, so it is not merged with a different unit that
    starts inside that head.
    """
    merged, head_ends, duplicate_digest = [], {}, None
    for unit in units:
        _, digest, start, end, _, head_end = unit
        if (
            duplicate_digest is not None
            and digest in head_ends
            and (digest == duplicate_digest or head_ends[duplicate_digest] <= start)
        ):
            merged[-1] = (*merged[-1][:3], end, *merged[-1][4:])
        else:
            merged.append(unit)
            duplicate_digest = digest if digest in head_ends else None
            head_ends.setdefault(digest, head_end)
    return merged


@dataclass(frozen=True)
class WordWindows:
    """Sliding windows of ``width`` words. Case and whitespace are ignored, and offsets are in characters."""

    width: int

    def units(self, text: str) -> list[Unit]:
        """Return the units in text order, or an empty list if the text is shorter than one window."""
        hashes, starts, ends = _words(text)
        if len(hashes) < self.width:
            return []
        anchor_width = math.ceil(self.width / 3)
        prefix_sums = np.cumulative_sum(hashes, include_initial=True)
        anchors = prefix_sums[anchor_width:] - prefix_sums[:-anchor_width]
        anchor_idx = _sliding_argmin(anchors, self.width - anchor_width + 1)
        start_idx = np.flatnonzero(np.diff(anchor_idx, prepend=-1))
        stop_idx = np.append(start_idx[1:], len(anchor_idx)) + self.width - 1
        head_stop_idx = start_idx + self.width
        unit_fields = (
            anchors[anchor_idx[start_idx]].view(np.int64),
            _compute_digests(hashes, start_idx, stop_idx),
            starts[start_idx],
            ends[stop_idx - 1],
        )
        head_fields = (
            _compute_digests(hashes, start_idx, head_stop_idx),
            ends[head_stop_idx - 1],
        )
        return _merge_repeated_units(
            zip(*(field.tolist() for field in (*unit_fields, *head_fields)))
        )

    def windows(self, text: str, offset: int = 0) -> list[tuple[int, int, int]]:
        """Return the digest, start and end of every window, with positions shifted by ``offset``."""
        hashes, starts, ends = _words(text)
        stop_idx = np.arange(self.width, len(hashes) + 1)
        fields = (
            _compute_digests(hashes, stop_idx - self.width, stop_idx),
            starts + offset,
            ends[stop_idx - 1] + offset,
        )
        return list(zip(*(field.tolist() for field in fields)))
