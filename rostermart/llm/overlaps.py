"""Compute pairwise set intersection sizes using matrix multiplication."""

from collections.abc import Sequence

import numpy as np

from rostermart.llm.arrays import parent_row_indices, sorted_distinct

# Incidence matrices are built in column blocks of at most this many cells.
STRIP_CELLS = 1 << 22


def intersection_sizes(
    left_sets: Sequence[np.ndarray], right_sets: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the intersection size of every (left, right) pair of sets. Sets are arrays of distinct integers."""
    sizes = np.zeros((len(left_sets), len(right_sets)), np.int32)
    if not sizes.size:
        return sizes
    flattened = [np.concatenate(sets) for sets in (left_sets, right_sets)]
    vocabulary = np.intersect1d(*map(sorted_distinct, flattened), assume_unique=True)
    if not len(vocabulary):
        return sizes
    left_index, right_index = (
        _InvertedIndex(sets, elements, vocabulary)
        for sets, elements in zip((left_sets, right_sets), flattened)
    )
    block_width = max(1, STRIP_CELLS // max(sizes.shape))
    for start in range(0, len(vocabulary), block_width):
        end = min(start + block_width, len(vocabulary))
        sizes += (
            left_index.strip(start, end) @ right_index.strip(start, end).T
        ).astype(np.int32)
    return sizes


class _InvertedIndex:
    """Maps each element of a sorted vocabulary to the sets that contain it, ordered by element."""

    def __init__(
        self, sets: Sequence[np.ndarray], elements: np.ndarray, vocabulary: np.ndarray
    ):
        order = np.argsort(elements)
        elements = elements[order]
        vocab_indices = np.minimum(
            np.searchsorted(vocabulary, elements), len(vocabulary) - 1
        )
        in_vocab = vocabulary[vocab_indices] == elements
        self._height = len(sets)
        self._owners = parent_row_indices(sets)[order[in_vocab]]
        self._places = vocab_indices[in_vocab]

    def strip(self, start: int, end: int) -> np.ndarray:
        block = slice(*np.searchsorted(self._places, [start, end]))
        matrix = np.zeros((self._height, end - start), np.float32)
        matrix[self._owners[block], self._places[block] - start] = 1
        return matrix
