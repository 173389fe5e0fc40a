"""Flat word and character arrays for vectorized processing of text batches."""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

_UNMAPPED = sys.maxunicode + 1


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array, returning the items and each item's parent list index."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten(), np.repeat(np.arange(len(lists)), lengths)


def group_into_lists(
    items: pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group items into ``num_lists`` lists, inverting ``flatten_lists``. Items must be sorted by parent index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        items,
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the non-empty words and each word's parent text index."""
    words, parent_indices = flatten_lists(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        (words, parent_indices)
        if is_word.all()
        else (words.filter(is_word), parent_indices[is_word])
    )


def distinct_pairs(
    codes: np.ndarray, parent_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate 32-bit codes within each parent, returning the codes and their parent indices."""
    pairs = np.sort(parent_indices << 32 | codes)
    pairs = pairs[find_run_starts(pairs)]
    return pairs & 0xFFFFFFFF, pairs >> 32


def holders(
    codes: np.ndarray, parent_indices: np.ndarray, num_codes: int
) -> np.ndarray:
    """Return the document frequency (number of distinct parents) of each code below ``num_codes``."""
    return np.bincount(distinct_pairs(codes, parent_indices)[0], minlength=num_codes)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


class CharacterMap:
    """A character-to-character mapping, applied to code points through a lazily populated lookup table."""

    def __init__(self, rule: Callable[[str], str]):
        self._rule = rule
        self._table: np.ndarray | None = None

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        if self._table is None:
            self._table = np.full(_UNMAPPED, _UNMAPPED, np.uint32)
        mapped = self._table.take(code_points)
        uncached = np.unique(code_points[mapped == _UNMAPPED])
        self._table[uncached] = [
            ord(self._rule(chr(code_point))) for code_point in uncached.tolist()
        ]
        return self._table.take(code_points) if len(uncached) else mapped


@dataclass(frozen=True)
class CodePointBatch:
    """A batch of texts stored as one code point array, with each text padded by a space on both sides.

    Text ``i`` occupies ``points[bounds[i]:bounds[i + 1]]``.
    """

    points: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, char_map: CharacterMap) -> CodePointBatch:
        padded = [f" {text} " for text in texts.to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        return cls(char_map(code_points), np.cumsum([0, *map(len, padded)]))

    def at(self, indices: np.ndarray) -> CodePointBatch:
        """Return a batch of the characters at ``indices``, which must be in ascending order."""
        return CodePointBatch(
            self.points.take(indices), np.searchsorted(indices, self.bounds)
        )

    def single_spaced(self) -> np.ndarray:
        """Return the indices to keep when collapsing consecutive spaces within each text."""
        keep_mask = self.points != SPACE
        keep_mask[1:] |= self.points[:-1] != SPACE
        keep_mask[self.bounds[:-1]] = True
        return np.flatnonzero(keep_mask)

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the true values in ``mask`` for each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def joined(self) -> str:
        return self.points.astype("<u4", copy=False).tobytes().decode("utf-32-le")

    def texts(self) -> list[str]:
        """Return the decoded texts with their padding removed."""
        joined = self.joined()
        return [
            joined[start + 1 : stop - 1]
            for start, stop in pairwise(self.bounds.tolist())
        ]
