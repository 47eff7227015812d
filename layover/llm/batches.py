"""Arrow batches as NumPy arrays, for the code that runs inside tasks."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

WHITESPACE_PATTERN = re.compile(rb"[ \t-\r]")


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Count from 0 in each of some consecutive groups: sizes 2 and 3 give 0, 1, 0, 1, 2."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive groups starts, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column laid end to end, and each value's offset. Null counts as empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_dense_matrix(lists: pa.Array, dtype: type, width: int = 0) -> np.ndarray:
    """A column of number lists as a matrix at least ``width`` wide. Short rows end in zeros."""
    sizes = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), max(width, sizes.max(initial=0))), dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return matrix


def chunk_on_whitespace(text: bytes, size: int) -> Iterator[bytes]:
    """Cut a text at the first white space after every ``size`` bytes, to work on it part by part."""
    start = 0
    while gap := WHITESPACE_PATTERN.search(text, start + size):
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:]


def find_group_boundaries(rows: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Where each run of equal numeric keys starts, and then the number of rows."""
    changes = np.zeros(len(rows) + 1, bool)
    changes[[0, -1]] = True
    for key in keys:
        values = rows[key].to_numpy()
        changes[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(changes)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], least_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by the keys, so that no group is divided.

    Only one batch and one unfinished group are held, so the groups must be of bounded size.
    """
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count >= least_rows:
            rows = pa.concat_batches(held)
            last = int(find_group_boundaries(rows, keys)[-2])
            if last:
                yield rows.slice(0, last)
            held, count = [rows.slice(last)], count - last
    if count:
        yield pa.concat_batches(held)


def slice_by_size(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Divide values, given by their offsets, into runs of about that size. A large value stays whole."""
    firsts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1)).tolist()
    return itertools.starmap(slice, itertools.pairwise([*firsts, len(offsets) - 1]))
