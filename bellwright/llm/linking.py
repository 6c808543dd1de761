"""Find similarity edges within a small LSH bucket or tile without materializing all pairs."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from bellwright.llm.arrays import lengths_to_offsets, concat_ranges
from bellwright.llm.minhash import Similarity


def find_candidate_edges(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting the ``members`` of a bucket whose sketches match in enough bands."""
    min_bands = similarity.min_equal_bands
    for batch in batches:
        members = batch["members"].flatten()
        ids = members.field("doc_id").to_numpy()
        sketches = _decode_sketches(members.field("sketch"))
        labels = ids.copy()
        for start, end in pairwise(
            lengths_to_offsets(batch["members"].value_lengths()).tolist()
        ):
            _merge_labels(
                labels[start:end],
                end - start,
                _make_sketch_matcher(sketches[start:end], min_bands),
            )
        yield from _edges_from_labels(ids, labels).to_batches()


def find_verified_edges(similarity: Similarity, tile: pa.Table) -> pa.Table:
    """Return edges between the ``label`` values of rows that meet the exact Jaccard threshold.

    Only pairs with at least one ``open`` (probe) row are compared.
    """
    tile = tile.sort_by([("open", "descending")])
    shingle_sets = list(similarity.sets(tile["text"].combine_chunks()))
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    # Shingles unique to one row cannot contribute to an intersection.
    is_shared = doc_freqs[shingle_ids] > 1
    shared_counts = np.add.reduceat(
        is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
    )
    shingle_ids, offsets = shingle_ids[is_shared], lengths_to_offsets(shared_counts)
    match_sketches = _make_sketch_matcher(
        _decode_sketches(tile["sketch"]), similarity.min_equal_bands
    )
    numerator, denominator = similarity.fraction

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        def filter_by_jaccard(rows: np.ndarray, overlap: np.ndarray) -> np.ndarray:
            return rows[
                denominator * overlap
                >= numerator * (sizes[row] + sizes[rows] - overlap)
            ]

        candidates = match_sketches(
            row,
            filter_by_jaccard(
                candidates, np.minimum(shared_counts[row], shared_counts[candidates])
            ),
        )
        if not len(candidates):
            return candidates
        in_row = np.zeros(len(doc_freqs), bool)
        in_row[shingle_ids[offsets[row] : offsets[row + 1]]] = True
        hits = in_row[
            shingle_ids[concat_ranges(offsets[candidates], shared_counts[candidates])]
        ]
        hit_offsets = lengths_to_offsets(shared_counts[candidates])[:-1]
        return filter_by_jaccard(
            candidates, np.add.reduceat(hits, hit_offsets, dtype=np.int64)
        )

    old_labels = tile["label"].to_numpy()
    labels = old_labels.copy()
    _merge_labels(labels, tile["open"].to_numpy().sum(), find_matches)
    return _edges_from_labels(old_labels, labels)


def _merge_labels(
    labels: np.ndarray,
    n_probes: int,
    find_matches: Callable[[int, np.ndarray], np.ndarray],
) -> None:
    """Merge the component labels of matching rows in place.

    Each of the first ``n_probes`` rows is compared with later rows outside its component.
    """
    for row in range(min(n_probes, len(labels) - 1)):
        candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
        if len(candidates) and len(matches := find_matches(row, candidates)):
            min_label, *other_labels = sorted({labels[row], *labels[matches]})
            for label in other_labels:
                labels[labels == label] = min_label


def _decode_sketches(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    buffer = b"".join(values.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, np.uint8).reshape(len(values), -1)


def _make_sketch_matcher(
    sketches: np.ndarray, min_bands: int
) -> Callable[[int, np.ndarray], np.ndarray]:
    return lambda row, candidates: candidates[
        (sketches[candidates] == sketches[row]).sum(axis=1) >= min_bands
    ]


def _edges_from_labels(old_labels: np.ndarray, new_labels: np.ndarray) -> pa.Table:
    changed = old_labels != new_labels
    return pa.table({"doc_id": old_labels[changed], "other_id": new_labels[changed]})
