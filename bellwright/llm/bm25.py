"""BM25 over hashed terms, with corpus-wide statistics and a per-shard inverted index."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from bellwright.llm.arrays import chunks, unique_counts, concat_ranges, run_offsets
from bellwright.llm.words import hash_terms

TERM_BITS = 20
TERMS = 1 << TERM_BITS


def term_counts(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield per-document term frequencies as (row, term, count) arrays, one tuple per chunk."""
    row_offset = 0
    for chunk in chunks(pa.table({"text": texts}).to_batches()):
        terms = hash_terms(chunk["text"])
        hashes = (terms.hashes >> (64 - TERM_BITS)).view(np.int64)
        packed_keys, counts = unique_counts(terms.owners() << TERM_BITS | hashes)
        columns = (
            row_offset + (packed_keys >> TERM_BITS),
            packed_keys & (TERMS - 1),
            counts,
        )
        yield tuple(column.astype(np.int32) for column in columns)
        row_offset += len(chunk)


@dataclass(frozen=True)
class Weighting:
    """Corpus-wide BM25 statistics and the standard ``k1`` and ``b`` parameters."""

    idf: np.ndarray
    mean_length: float
    k1: float = 1.2
    b: float = 0.75

    @classmethod
    def of(cls, doc_freqs: np.ndarray, num_docs: int, total_terms: int) -> "Weighting":
        """Compute IDF and mean document length from document frequencies and corpus totals."""
        idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(idf.astype(np.float32), max(total_terms, 1) / max(num_docs, 1))

    def weights(self, rows: np.ndarray, term_freqs: np.ndarray) -> np.ndarray:
        """Apply saturation and length normalization to the `term_counts` of complete documents."""
        relative_lengths = np.bincount(rows, term_freqs)[rows] / self.mean_length
        length_norm = self.k1 * (1 - self.b + self.b * relative_lengths)
        return (term_freqs * (self.k1 + 1) / (term_freqs + length_norm)).astype(
            np.float32
        )


def top_terms(texts: pa.Array | pa.ChunkedArray, weighting: Weighting) -> np.ndarray:
    """Return each document's highest-scoring term, or -1 if none. Ties go to the largest hash."""
    best_terms = np.full(len(texts), -1, np.int32)
    for rows, terms, term_freqs in term_counts(texts):
        term_scores = weighting.idf[terms] * weighting.weights(rows, term_freqs)
        # Non-negative floats sort in the same order as their bit patterns.
        sort_keys = term_scores.view(np.int32).astype(np.int64) << TERM_BITS | terms
        starts = run_offsets(rows)[:-1]
        best_terms[rows[starts]] = np.maximum.reduceat(sort_keys, starts) & (TERMS - 1)
    return best_terms


class ShardIndex:
    """An inverted index over one shard's documents, which are identified by row number."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, weighting: Weighting):
        entries = (
            (rows, terms, weighting.weights(rows, tf))
            for rows, terms, tf in term_counts(texts)
        )
        rows, self._terms, self._weights = map(np.concatenate, zip(*entries))
        self._idf = weighting.idf
        self._row_bounds = np.searchsorted(
            rows, np.arange(len(texts) + 1, dtype=np.int32)
        )
        self._holders = np.bincount(self._terms, minlength=TERMS).astype(np.int32)
        self._term_starts = np.cumsum(self._holders, dtype=np.int32) - self._holders
        # Sorting (entry index, term) pairs packed as int64 is much faster than a stable argsort.
        pairs = np.column_stack([np.arange(len(self._terms), dtype="<i4"), self._terms])
        pairs.view("<i8").ravel().sort()
        self._posted_rows, self._posted_weights = (
            rows[pairs[:, 0]],
            self._weights[pairs[:, 0]],
        )

    def scores(self, query_row: int, max_query_terms: int) -> np.ndarray:
        """Score every document against the top terms of the document at ``query_row``.

        Terms that occur in no other document of the shard rank last when selecting query terms.
        """
        entries = slice(self._row_bounds[query_row], self._row_bounds[query_row + 1])
        terms = self._terms[entries]
        if len(terms) > max_query_terms:
            term_scores = (
                self._idf[terms] * self._weights[entries] * (self._holders[terms] > 1)
            )
            terms = terms[
                np.argpartition(term_scores, -max_query_terms)[-max_query_terms:]
            ]
        doc_freqs = self._holders[terms]
        postings = concat_ranges(self._term_starts[terms], doc_freqs)
        partial_scores = self._posted_weights[postings] * np.repeat(
            self._idf[terms], doc_freqs
        )
        return np.bincount(
            self._posted_rows[postings], partial_scores, len(self._row_bounds) - 1
        )
