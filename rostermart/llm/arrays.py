"""Convert ragged data between Arrow list columns and NumPy without creating a Python object per element."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def unpack_list_array(list_array: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Return one NumPy view per row of a list column. Null lists become empty arrays and null floats become NaN."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(list_array.value_lengths().fill_null(0).to_numpy()).tolist()
    return [values[start:end] for start, end in zip([0, *ends], ends)]


def pack_list_array(rows: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list column from one NumPy array per row."""
    offsets = np.concatenate([[0], np.cumsum(row_lengths(rows))]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets,
        np.concatenate([np.empty(0, dtype), *rows], dtype=dtype, casting="unsafe"),
    )


def row_lengths(rows: Sequence) -> np.ndarray:
    return np.fromiter(map(len, rows), np.int64, len(rows))


def parent_row_indices(rows: Sequence) -> np.ndarray:
    """Return the parent row index of each element in the flattened rows."""
    return np.repeat(np.arange(len(rows)), row_lengths(rows))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate like `np.unique`, but always by sorting, which is several times faster on hash values."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
