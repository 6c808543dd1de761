"""Find and remove long repeated byte strings with a partitioned, sparse suffix array.

Texts are split into overlapping *pieces*, one per run of windows that share an anchor (`winnow`).
Equal windows have equal anchors, so the suffix array can be partitioned into independent buckets,
one per anchor, and only pieces whose anchor occurs more than once are shuffled. Identical pieces
are deduplicated and counted. Oversized buckets are split recursively with a longer anchor, up to
the full window length, so no group is truncated and none overloads a task.
"""

from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwright.functions.barrier import pushdown_barrier
from bellwright.llm.arrays import chunks, run_offsets, winnow
from bellwright.llm.corpus import prepare_documents
from bellwright.llm.expressions import split_around_spans, let
from bellwright.llm.grouping import key_aggregate, skew_join, with_key_aggregates
from bellwright.llm.spans import merge_spans, with_run_ids, with_spans
from bellwright.llm.staging import Scratch, Staged
from bellwright.llm.suffix_array import Repeat, maximal_repeats

# A piece's bytes and the offset of its anchor.
Piece = tuple[bytes, int]
# Converts a bucket's repeats to rows of (piece index, start, length, repeat digest).
RepeatReporter = Callable[
    [list[Piece], Iterator[Repeat]], Iterator[tuple[int, int, int, bytes | None]]
]


def repeat_groups(
    docs: DataFrame, min_bytes: int = 400, bucket_pieces: int = 2000
) -> DataFrame:
    """Return each maximal repeat's occurrences as ``repeat``, ``length``, ``doc_id`` and ``start``.

    ``repeat`` identifies the repeated byte string, which is at least ``min_bytes`` long. A passage
    of any length is a single repeat as long as its set of occurrences stays the same. If it spans
    a piece with additional occurrences, it is reported as a chain of overlapping repeats, each
    with all its occurrences: enumerating every nested repeat would take O(n^3) rows for n
    near-duplicates. See `remove_repeats` for inputs and parameters.
    """
    with Scratch() as scratch:
        search = _RepeatSearch(min_bytes, bucket_pieces, _report_occurrences, scratch)
        occurrences = scratch.stage(
            search.repeats_in_documents(prepare_documents(docs))
        ).rows
        return Staged.of(_merge_overlapping_repeats(occurrences, scratch)).rows


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, bucket_pieces: int = 2000
) -> DataFrame:
    """Remove repeats, returning ``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A byte of the UTF-8 encoded text is removed if it is in a substring of length ``min_bytes``
    that also occurs at another position in any document, even if the occurrences overlap. All
    occurrences are removed, and a span boundary may split a multi-byte character.
    ``bucket_pieces`` limits the size of each suffix array and only affects performance.

    Null text is treated as empty, text shorter than ``min_bytes`` is unchanged, and long text is
    searched without truncation. Documents are deduplicated with `deduplicate_by_id`, so duplicate
    rows do not count as repeats. Other columns are ignored, and empty input gives an empty result.
    """
    texts = prepare_documents(docs)
    with Scratch() as scratch:
        repeats = _RepeatSearch(
            min_bytes, bucket_pieces, _report_covered_ranges, scratch
        ).repeats_in_documents(texts)
        spans = Staged.of(
            merge_spans(repeats.selectExpr("doc_id", "start", "start + length AS end"))
        )
    parts = let(
        F.col("text").cast("binary"),
        lambda data: split_around_spans(data, F.col("spans")),
    )
    return with_spans(texts, spans).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "spans",
        F.array_join(parts.cast("array<string>"), "").cast("binary").alias("kept"),
    )


class _RepeatSearch:
    """Recursive repeat search over rows of ``id``, ``data`` and ``copies`` (occurrence count)."""

    def __init__(
        self,
        min_bytes: int,
        bucket_pieces: int,
        report: RepeatReporter,
        scratch: Scratch,
    ):
        self.min_bytes = min_bytes
        self.bucket_pieces = bucket_pieces
        self.report, self.scratch = report, scratch

    def repeats_in_documents(self, texts: DataFrame) -> DataFrame:
        strings = texts.selectExpr(
            "doc_id AS id", "binary(text) AS data", "1L AS copies"
        )
        return self._repeats(strings, 2 * self.min_bytes // 3).withColumnRenamed(
            "id", "doc_id"
        )

    def _repeats(self, strings: DataFrame, slack: int) -> DataFrame:
        """Find repeats and return rows of ``id``, ``start``, ``length`` and ``repeat``.

        Anchors are ``min_bytes - slack`` bytes long.
        """
        stage = self.scratch.stage
        with Scratch() as temp_scratch:
            locations = temp_scratch.stage(
                _locate_pieces(strings, self.min_bytes, self.min_bytes - slack)
            ).rows
            locations = with_key_aggregates(
                locations, "bucket", "id", total=key_aggregate(F.sum, "copies")
            )
            locations = stage(locations.where("total > 1").drop("total")).rows
        pieces = stage(self._distinct_pieces(locations, strings)).rows
        bucket_sizes = pieces.groupBy("bucket").count()
        oversized = stage(
            bucket_sizes.where(f"count > {self.bucket_pieces}").select("bucket")
        )
        if oversized.count and slack:
            pieces_to_scan, pieces_to_split = (
                oversized.joined_to(pieces, "bucket", how, spread_by="id")
                for how in ("left_anti", "left_semi")
            )
            repeats = _scan(pieces_to_scan, self.min_bytes, self.report).unionByName(
                self._repeats(
                    pieces_to_split.select("id", "data", "copies"), slack // 8
                )
            )
        else:
            repeats = _scan(pieces, self.min_bytes, self.report)
        repeats = repeats.withColumnsRenamed({"id": "piece", "start": "offset"})
        starts_expr = (
            f"sequence(start + offset, last + offset, size - {self.min_bytes - 1})"
        )
        return skew_join(locations, repeats, "piece", along="id").selectExpr(
            "id", f"explode({starts_expr}) AS start", "length", "repeat"
        )

    def _distinct_pieces(self, locations: DataFrame, strings: DataFrame) -> DataFrame:
        """Deduplicate pieces, reading each piece's bytes from its first occurrence."""
        piece_cols = ["piece", "bucket", "anchor", "size"]
        first_locations = self.scratch.stage(
            locations.groupBy(*piece_cols)
            .agg(
                F.sum("copies").alias("copies"),
                F.expr("min(struct(id, start)) AS first"),
            )
            .groupBy("first.id")
            .agg(
                F.collect_list(F.struct(*piece_cols, "copies", "first.start")).alias(
                    "pieces"
                )
            )
        )
        return (
            first_locations.narrowing(strings.drop("copies"), "id")
            .join(first_locations.rows.hint("merge"), "id")
            .select(pushdown_barrier("data", "pieces"))
            .selectExpr("data", "inline(pieces)")
            .selectExpr(
                "piece AS id",
                "bucket",
                "anchor",
                "copies",
                "substring(data, start + 1, size) AS data",
            )
        )


def _locate_pieces(strings: DataFrame, min_bytes: int, anchor_bytes: int) -> DataFrame:
    """Locate each ``piece``, with one row per run of equal pieces from ``start`` to ``last``."""

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "data"):
            metadata, digests = [], []
            for row, data in enumerate(chunk["data"].to_pylist()):
                pieces = winnow(np.frombuffer(data, np.uint8), min_bytes, anchor_bytes)
                ends = pieces.start + pieces.windows + min_bytes - 1
                metadata.append(
                    (
                        np.full(len(ends), row),
                        pieces.start,
                        ends,
                        pieces.anchor,
                        pieces.key,
                    )
                )
                for start, end in zip(pieces.start.tolist(), ends.tolist()):
                    digests.append(xxhash.xxh3_128_digest(data[start:end]))
            metadata = np.concatenate(metadata, axis=1)
            digests = np.array(digests, object)
            run_bounds = np.union1d(run_offsets(digests), run_offsets(metadata[0]))
            rows, starts, ends, anchors, keys = metadata[:, run_bounds[:-1]]
            yield pa.record_batch(
                {
                    "id": chunk["id"].take(rows),
                    "piece": digests[run_bounds[:-1]],
                    "bucket": keys,
                    "start": starts,
                    "last": metadata[1, run_bounds[1:] - 1],
                    "size": ends - starts,
                    "anchor": anchors - starts,
                    "copies": chunk["copies"].to_numpy()[rows] * np.diff(run_bounds),
                }
            )

    schema = (
        f"id {dict(strings.dtypes)['id']}, piece BINARY, bucket BIGINT, start BIGINT, last BIGINT,"
        " size BIGINT, anchor BIGINT, copies BIGINT"
    )
    return strings.where(F.length("data") >= min_bytes).mapInArrow(
        split_into_pieces, schema
    )


def _scan(pieces: DataFrame, min_bytes: int, report: RepeatReporter) -> DataFrame:
    """Build and scan the suffix array of each bucket."""
    schema = pa.schema(
        {
            "id": pa.binary(),
            "start": pa.int64(),
            "length": pa.int64(),
            "repeat": pa.binary(),
        }
    )

    def iter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, bucket in groupby(rows, key=itemgetter(0)):
            ids, entries = [], []
            for _, piece_id, copies, data, anchor in bucket:
                # Two entries are enough to detect that a piece repeats.
                ids += [piece_id] * min(copies, 2)
                entries += [(data, anchor)] * min(copies, 2)
            matches = report(entries, maximal_repeats(entries, min_bytes))
            yield from {(ids[index], *fields) for index, *fields in matches}

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_matches(batches), 10_000):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    return (
        pieces.select("bucket", "id", "copies", "data", "anchor")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            scan_partition, "id BINARY, start BIGINT, length BIGINT, repeat BINARY"
        )
    )


def _merge_overlapping_repeats(occurrences: DataFrame, scratch: Scratch) -> DataFrame:
    """Merge overlapping repeats that have the same occurrences, keeping the first repeat's id.

    A repeat's ``shape`` is a hash of its positions relative to its first occurrence. Repeats with
    the same shape first occur in the same document, so that document's length bounds their count.
    """
    first_starts = occurrences.groupBy("repeat").agg(
        F.expr("min(struct(doc_id, start)).start AS first")
    )
    hash_exprs = (
        f"bit_xor(xxhash64({seed}, doc_id, start - first))" for seed in range(2)
    )
    shapes = (
        skew_join(occurrences, first_starts, "repeat", along="doc_id")
        .groupBy("repeat", "first", F.expr("first + length AS end"))
        .agg(F.expr(f"array({', '.join(hash_exprs)}) AS shape"))
        .withColumnRenamed("first", "start")
    )
    merged_repeats = scratch.stage(
        with_run_ids(shapes, "shape")
        .groupBy("shape", "run")
        .agg(
            F.expr("min_by(repeat, struct(start, end)) AS repeat"),
            F.expr("max(end) - min(start) AS length"),
        )
        .select("repeat", "length")
    )
    joined_df = merged_repeats.joined_to(
        occurrences.drop("length"), "repeat", spread_by="doc_id"
    )
    return joined_df.select("repeat", "length", "doc_id", "start")


def _report_occurrences(
    pieces: list[Piece], repeats: Iterator[Repeat]
) -> Iterator[tuple]:
    for left, right, piece_indices in repeats:
        data, anchor = pieces[piece_indices[0]]
        digest = xxhash.xxh3_128_digest(data[anchor - left : anchor + right])
        for index in piece_indices:
            yield index, pieces[index][1] - left, left + right, digest


def _report_covered_ranges(
    pieces: list[Piece], repeats: Iterator[Repeat]
) -> Iterator[tuple]:
    """Yield the union of the repeats in each piece. All span its anchor, so they form one range."""
    max_left, max_right = {}, {}
    for left, right, piece_indices in repeats:
        for index in piece_indices:
            max_left[index] = max(left, max_left.get(index, 0))
            max_right[index] = max(right, max_right.get(index, 0))
    for index, left in max_left.items():
        yield index, pieces[index][1] - left, left + max_right[index], None
