"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target amount of text that a task processes at a time, regardless of Spark's Arrow batch size.
CHUNK_BYTES = 2 * 1024 * 1024

# The multipliers of the SplitMix64 finalizer.
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_SECTION_WINDOWS = 1 << 16
_POSITION_BITS = np.uint64((1 << 24) - 1)


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `CHUNK_BYTES` of ``column`` data."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(run_offsets(np.cumsum(sizes) // CHUNK_BYTES)):
            yield batch.slice(start, end - start)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    offsets = run_offsets(values)
    return values[offsets[:-1]], offsets[1:] - offsets[:-1]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indexes = np.repeat(starts - offsets[:-1], lengths)
    indexes += np.arange(offsets[-1])
    return indexes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    for multiplier in _MULTIPLIERS:
        values = (values ^ (values >> 30)) * multiplier
    return values ^ (values >> 31)


def ngram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each n-gram of length ``width``, in log2(``width``) passes."""
    hashes = values.astype(np.uint64)
    for step in _doubling_steps(width):
        prefix_hashes = (hashes[:-step] + step) * _MULTIPLIERS[0]
        prefix_hashes ^= prefix_hashes >> 29
        prefix_hashes *= _MULTIPLIERS[1]
        hashes = np.add(prefix_hashes, hashes[step:], out=prefix_hashes)
    return mix64(hashes)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that have the same anchor."""

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    key: np.ndarray


def winnow(values: np.ndarray, window_size: int, anchor_width: int) -> AnchorRuns:
    """Group a sequence's sliding windows into runs by anchor. Requires at least one full window.

    A window's anchor is its leftmost minimum-hash n-gram of length ``anchor_width``
    (Schleimer et al., "Winnowing", SIGMOD 2003). It depends only on the window's content, so equal
    windows have equal anchor keys at any position, and adjacent windows usually share an anchor.
    """
    num_windows = len(values) - window_size + 1
    sections = []
    for offset in range(0, num_windows, _SECTION_WINDOWS):
        hashes = ngram_hashes(
            values[offset : offset + _SECTION_WINDOWS + window_size - 1], anchor_width
        )
        minimizers = (hashes & ~_POSITION_BITS) | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in _doubling_steps(window_size - anchor_width + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        starts = run_offsets(minimizers)[:-1]
        anchors = (minimizers[starts] & _POSITION_BITS).view(np.int64)
        sections.append(
            (starts + offset, anchors + offset, hashes[anchors].view(np.int64))
        )
    runs = np.concatenate(sections, axis=1)
    starts, anchors, keys = runs[:, run_offsets(runs[1])[:-1]]
    return AnchorRuns(
        starts, np.append(starts[1:], num_windows) - starts, anchors, keys
    )


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from size 1 to ``width``, at most doubling each time."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step
