"""Pack documents into training sequences so that related documents share a context window.

The first pass computes corpus-wide term statistics. The second finds each document's key term: its
highest-weighted term that also occurs in another document. Documents are then shuffled by key term
into shards of bounded size, and each shard builds a BM25 index. A sequence starts with a seed
document and is filled with the seed's nearest neighbours among the shard's unused documents. The
last document is split to fit and its remainder seeds the next sequence, so only a shard's last
sequence can be partially filled.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import replace
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellwright.llm.arrays import lengths_to_offsets, chunks, run_offsets
from bellwright.llm.bm25 import TERMS, ShardIndex, Weighting, top_terms, term_counts
from bellwright.llm.corpus import deduplicate_by_id
from bellwright.llm.staging import Scratch, Staged
from bellwright.llm.tokens import Tokenization
from bellwright.operators.timeline import Timeline, running_sum

PIECE_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT,"
    " sequence_id BIGINT, offset BIGINT, ids BINARY"
)

_TOPIC_BINS = 1024
_COUNTS_PER_ROW = 4096

# Fixed overhead added to each document's text size, to bound the number of documents per shard.
_BYTES_PER_DOCUMENT = 256


def pack_documents(
    docs: DataFrame,
    tokenization: Tokenization,
    window: int = 4096,
    topic: Column | None = None,
    query_terms: int = 32,
    shard_bytes: int = 24 * 1024 * 1024,
) -> DataFrame:
    """Pack documents into sequences and return one `PIECE_SCHEMA` row per document piece.

    A piece covers ``length`` of the document's ``doc_tokens`` tokens, beginning at ``start``, and
    is located at ``offset`` in its sequence. ``ids`` stores its token ids as little-endian 32-bit
    integers. Every token is in exactly one piece. A seed's query is its ``query_terms``
    highest-weighted terms. Documents with the same ``topic``, such as a language, share shards. A
    large topic spans several shards, with its documents clustered by key term. A seed searches
    only its own shard. The result does not depend on how the input is partitioned.

    A null or empty text produces only the end-of-document token, and a long text spans as many
    sequences as needed. Ties go to the smaller id, and null is treated as a regular topic.
    Documents are deduplicated with `deduplicate_by_id`, other columns are ignored, and empty input
    gives an empty result.
    """
    texts = deduplicate_by_id(
        docs.select(
            F.expr("bigint(doc_id) AS doc_id"),
            F.expr("coalesce(string(text), '') AS text"),
            F.pmod(
                F.xxhash64(F.lit(0) if topic is None else topic), F.lit(_TOPIC_BINS)
            ).alias("bin"),
        )
    ).withColumn("bytes", F.expr(f"{_BYTES_PER_DOCUMENT}L + octet_length(text)"))
    stats = _compute_corpus_stats(texts)
    # The weighting is serialized with each task. Its size is fixed at one value per hashed term.
    weighting = Weighting.of(stats["holders"], *stats["totals"])

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            chunk.slice(start, end - start)
            for chunk in chunks(batches)
            for start, end in pairwise(run_offsets(chunk["shard"].to_numpy()))
        )
        for shard_id, shard in groupby(
            slices, key=lambda batch: batch["shard"][0].as_py()
        ):
            yield from pack_shard(
                pa.Table.from_batches(shard), first_sequence_id=shard_id << 32
            )

    def pack_shard(shard: pa.Table, first_sequence_id: int) -> Iterator[pa.RecordBatch]:
        doc_ids = shard["doc_id"].to_pylist()
        encode = tokenization.encoder(shard["text"])
        pa.default_memory_pool().release_unused()
        index = ShardIndex(shard["text"], weighting)
        pieces = _pack_sequences(
            len(doc_ids), encode, lambda row: index.scores(row, query_terms), window
        )
        for batch in batched(pieces, 500):
            rows, starts, doc_lengths, positions, token_ids = zip(*batch)
            yield pa.record_batch(
                {
                    "doc_id": [doc_ids[row] for row in rows],
                    "start": starts,
                    "length": list(map(len, token_ids)),
                    "doc_tokens": doc_lengths,
                    "sequence_id": first_sequence_id + np.array(positions) // window,
                    "offset": np.array(positions) % window,
                    "ids": [
                        piece.astype("<u4", copy=False).tobytes() for piece in token_ids
                    ],
                }
            )

    shared_term_weighting = replace(
        weighting, idf=weighting.idf * (stats["holders"] > 1)
    )
    assignments = _assign_shards(
        texts, shared_term_weighting, stats["bytes"], shard_bytes
    )
    sharded_df = assignments.joined_to(texts.select("doc_id", "text"), "doc_id", "left")
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard", "doc_id")
    return sorted_df.mapInArrow(pack_shards, PIECE_SCHEMA)


def _pack_sequences(
    n_docs: int,
    encode: Callable[[int], np.ndarray],
    search: Callable[[int], np.ndarray],
    window: int,
) -> Iterator[tuple[int, int, int, int, np.ndarray]]:
    """Yield each piece's row, start, document length, token position in the shard and token ids."""
    unused = np.ones(n_docs, bool)
    position, seed, scores = 0, 0, None
    for _ in range(n_docs):
        if position % window == 0:
            row = int(unused.argmax())
        else:
            if scores is None:
                scores = np.where(unused, search(seed), -1.0)
            row = int(scores.argmax())
            scores[row] = -1.0
        unused[row] = False
        token_ids, start = encode(row), 0
        while start < len(token_ids):
            if position % window == 0:
                seed, scores = row, None
            piece = token_ids[start : start + window - position % window]
            yield row, start, len(token_ids), position, piece
            start = start + len(piece)
            position = position + len(piece)


def _assign_shards(
    texts: DataFrame, weighting: Weighting, bin_bytes: np.ndarray, shard_bytes: int
) -> Staged:
    """Assign each ``doc_id`` a ``shard`` by range-partitioning evenly on topic and key term.

    Boundaries depend only on size, so a key term shared by many documents spans several shards.
    """

    def extract_key_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = pa.array(top_terms(batch["text"], weighting))
            yield batch.select(["doc_id", "bin", "bytes"]).append_column("term", terms)

    total_bytes = max(1, int(bin_bytes.sum()))
    n_shards = -(-total_bytes // shard_bytes)
    bin_offsets = F.from_json(
        F.lit(str(lengths_to_offsets(bin_bytes).tolist())), "array<bigint>"
    )
    # Assign by midpoint so that a very long document is not added to an already full shard.
    midpoint = bin_offsets[F.col("bin")] + F.col("end") - F.col("bytes") / 2
    schema = "doc_id BIGINT, bin BIGINT, bytes BIGINT, term INT"
    with Scratch() as scratch:
        keys = scratch.stage(texts.mapInArrow(extract_key_terms, schema)).rows
        timeline = Timeline.of(keys, ["bin"], ["term", "doc_id"]).running(
            end=running_sum("bytes")
        )
        return Staged.of(
            timeline.rows.select(
                "doc_id", F.floor(midpoint / total_bytes * n_shards).alias("shard")
            )
        )


def _compute_corpus_stats(texts: DataFrame) -> dict[str, np.ndarray]:
    """Compute document frequencies, bytes per topic bin, and total document and term counts."""
    sizes = {"holders": TERMS, "bytes": _TOPIC_BINS, "totals": 2}

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {name: np.zeros(size, np.int64) for name, size in sizes.items()}
        for batch in batches:
            np.add.at(sums["bytes"], batch["bin"].to_numpy(), batch["bytes"].to_numpy())
            sums["totals"][0] += len(batch)
            for _, terms, counts in term_counts(batch["text"]):
                np.add.at(sums["holders"], terms, 1)
                sums["totals"][1] += counts.sum()
        yield from _to_record_batches(
            {
                (name, offset): values[offset : offset + _COUNTS_PER_ROW]
                for name, values in sums.items()
                for offset in range(0, len(values), _COUNTS_PER_ROW)
            }
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for name, offset, values in zip(*batch.to_pydict().values()):
                sums[name, offset] += np.frombuffer(values, np.int64)
        yield from _to_record_batches(sums)

    schema = "name STRING, first BIGINT, counts BINARY"
    input_df = texts.select("text", "bin", "bytes")
    counts_df = (
        input_df.mapInArrow(count_partition, schema)
        .repartition("name", "first")
        .mapInArrow(merge_counts, schema)
    )
    stats = {name: np.zeros(size, np.int64) for name, size in sizes.items()}
    for name, offset, values in counts_df.collect():
        stats[name][offset : offset + _COUNTS_PER_ROW] = np.frombuffer(values, np.int64)
    return stats


def _to_record_batches(
    count_slices: dict[tuple[str, int], np.ndarray],
) -> list[pa.RecordBatch]:
    rows = [
        {"name": name, "first": offset, "counts": values.tobytes()}
        for (name, offset), values in count_slices.items()
        if values.any()
    ]
    return [pa.RecordBatch.from_pylist(rows)] if rows else []
