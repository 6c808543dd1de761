"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Representatives that share a bucket and match in enough bands form candidate clusters (the
   ``family`` column). Edges never cross clusters, but a cluster may contain several connected
   components.
3. Clusters are verified on full shingle sets, in tiles of bounded size. A large cluster first gets
   a linear-time pass; documents left outside its largest component are then compared with the rest
   of the cluster. This avoids both capping bucket sizes and materializing all pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bellwright.llm.arrays import lengths_to_offsets, chunks
from bellwright.llm.components import EDGE_SCHEMA, components
from bellwright.llm.corpus import prepare_documents, deduplicate_by_id
from bellwright.llm.grouping import key_aggregate, with_key_aggregates
from bellwright.llm.linking import find_verified_edges, find_candidate_edges
from bellwright.llm.minhash import CirculantMinHash, Similarity, band_keys
from bellwright.llm.staging import Scratch, Staged

# For block sizing, a document counts as one unit per this many shingles, rounded up.
_SHINGLES_PER_SIZE_UNIT = 500


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), block_documents: int = 1000
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    ``component_id`` is the smallest id in the document's connected component, and identifies the
    document to keep. Each task compares at most two blocks of about ``block_documents`` documents;
    this setting only affects performance.

    Null or blank texts have no shingles and never match. Long texts are not truncated. Documents
    are deduplicated as in `deduplicate_by_id`, other columns are ignored, and empty input produces
    an empty result.
    """
    texts = prepare_documents(docs)
    with Scratch() as scratch:
        signatures = scratch.stage(_compute_signatures(texts, similarity)).rows
        exact_groups = Staged.of(_with_representatives(signatures, scratch))
        duplicate_ids = scratch.stage(
            exact_groups.rows.where("doc_id <> representative").select("doc_id")
        )
        representatives = duplicate_ids.joined_to(signatures, "doc_id", "left_anti")
        clusters = scratch.stage(
            _candidate_clusters(representatives, similarity, block_documents, scratch)
        )
        members = clusters.joined_to(
            signatures.select("doc_id", "n_shingles", "sketch"), "doc_id"
        )
        members = scratch.stage(members).joined_to(texts, "doc_id")
        verified = _verify_clusters(
            scratch.stage(members).rows, similarity, block_documents, scratch
        )
        component_ids = Staged.of(
            verified.withColumnRenamed("doc_id", "representative")
        )
    return (
        component_ids.joined_to(
            exact_groups.rows, "representative", "left", spread_by="doc_id"
        )
        .selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component_id, representative) AS component_id",
        )
        .selectExpr("*", "doc_id = component_id AS kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the documents marked ``kept`` by `near_duplicate_groups`, preserving all columns."""
    duplicate_ids = (
        near_duplicate_groups(docs, similarity).where("NOT kept").select("doc_id")
    )
    return Staged.of(duplicate_ids).without(deduplicate_by_id(docs), "doc_id")


def _compute_signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each shingle set's size, digest, LSH ``buckets`` and ``sketch`` (a byte per band)."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_hashes = similarity.bands * similarity.band_rows
        minhash = CirculantMinHash(n_hashes, similarity.seed)
        for chunk in chunks(batches):
            shingle_sets = list(similarity.sets(chunk["text"]))
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            signatures = np.zeros((len(shingle_sets), n_hashes), np.uint64)
            for row in np.flatnonzero(sizes):
                signatures[row] = minhash.signature(shingle_sets[row])
            keys = band_keys(signatures, similarity.bands)
            offsets = lengths_to_offsets((sizes > 0) * similarity.bands)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "buckets": pa.ListArray.from_arrays(
                        offsets, keys[sizes > 0].ravel()
                    ),
                    "sketch": [row.tobytes() for row in keys.astype(np.uint8)],
                }
            )

    schema = "doc_id BIGINT, n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>, sketch BINARY"
    return texts.mapInArrow(hash_batches, schema)


def _with_representatives(signatures: DataFrame, scratch: Scratch) -> DataFrame:
    duplicate_digests = scratch.stage(
        signatures.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    return duplicate_digests.joined_to(
        signatures, "digest", "left", spread_by="doc_id"
    ).selectExpr("doc_id", "n_shingles", "coalesce(first, doc_id) AS representative")


def _candidate_clusters(
    signatures: DataFrame,
    similarity: Similarity,
    block_documents: int,
    scratch: Scratch,
) -> DataFrame:
    """Return ``doc_id`` and cluster id (``family``) for each near-duplicate candidate."""
    doc_buckets = signatures.select("doc_id", F.explode("buckets").alias("bucket"))
    with_bucket_stats = with_key_aggregates(
        doc_buckets,
        "bucket",
        "doc_id",
        size=key_aggregate(F.sum, "1"),
        first=key_aggregate(F.min, "doc_id"),
    )
    # Near duplicates share several buckets, so they still collide in the smallest shared one after
    # each document's largest buckets are pruned. This removes hot buckets caused by common passages.
    n_pruned = similarity.min_equal_bands - 1
    retained_buckets = scratch.stage(
        with_bucket_stats.where("size > 1")
        .groupBy("doc_id")
        .agg(F.expr("sort_array(collect_list(struct(size, bucket, first))) AS buckets"))
        .where(f"size(buckets) > {n_pruned}")
        .selectExpr(
            "doc_id", f"slice(buckets, 1, size(buckets) - {n_pruned}) AS buckets"
        )
    )
    members = retained_buckets.rows.join(
        signatures.select("doc_id", "sketch"), "doc_id"
    )
    members = members.selectExpr("doc_id", "sketch", "inline(buckets)")
    small_bucket_edges = (
        members.where(f"size <= {block_documents}")
        .groupBy("bucket")
        .agg(F.collect_list(F.struct("doc_id", "sketch")).alias("members"))
        .where("size(members) > 1")
        .select("members")
        .mapInArrow(
            lambda batches: find_candidate_edges(similarity, batches), EDGE_SCHEMA
        )
    )
    large_bucket_edges = members.where(
        f"size > {block_documents} AND doc_id <> first"
    ).select("doc_id", "first")
    edges = scratch.stage(small_bucket_edges.union(large_bucket_edges).distinct())
    return components(edges).withColumnRenamed("component_id", "family")


def _verify_clusters(
    members: DataFrame, similarity: Similarity, block_documents: int, scratch: Scratch
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for cluster members with a verified edge."""
    block_counts = scratch.stage(
        members.groupBy("family").agg(_block_count(block_documents).alias("blocks"))
    )
    members = block_counts.joined_to(members, "family", spread_by="doc_id")
    # Hash-partition large clusters with two salts so that near duplicates connect across blocks.
    partitioned = members.selectExpr(
        "*",
        "doc_id AS label",
        "true AS open",
        "explode(sequence(1, least(blocks, 2))) AS deal",
    ).withColumn("block", F.expr("pmod(xxhash64(doc_id, deal), blocks)"))
    edges = scratch.stage(_find_tile_edges(partitioned, similarity))
    if block_counts.rows.where("blocks > 1").isEmpty():
        return components(edges)
    initial_components = scratch.stage(components(edges))
    large_clusters = initial_components.joined_to(
        members.where("blocks > 1"), "doc_id", "left"
    )
    large_clusters = large_clusters.withColumn(
        "label", F.coalesce("component_id", "doc_id")
    )
    residual_edges = _find_residual_edges(
        large_clusters, similarity, block_documents, scratch
    )
    return components(scratch.stage(residual_edges.union(initial_components.rows)))


def _find_residual_edges(
    members: DataFrame, similarity: Similarity, block_documents: int, scratch: Scratch
) -> DataFrame:
    """Compare members outside their cluster's largest component with the entire cluster."""
    largest_components = scratch.stage(
        members.groupBy("family", "label")
        .count()
        .groupBy("family")
        .agg(F.max_by("label", F.struct("count", "label")).alias("label"))
        .select("label")
    )
    isolated_ids = scratch.stage(_find_isolated_documents(members, similarity))
    members = isolated_ids.joined_to(members, "doc_id", "left_anti")
    residual_docs = largest_components.joined_to(
        members, "label", "left_anti", spread_by="doc_id"
    )
    probe_block_counts = scratch.stage(
        residual_docs.groupBy("family").agg(
            _block_count(block_documents).alias("deals")
        )
    )
    columns = ["family", "label", "sketch", "text"]
    probes = probe_block_counts.joined_to(
        residual_docs, "family", spread_by="doc_id"
    ).selectExpr(
        *columns,
        "true AS open",
        "pmod(xxhash64(doc_id), deals) AS deal",
        "explode(sequence(0L, blocks - 1)) AS block",
    )
    candidates = probe_block_counts.joined_to(
        members, "family", spread_by="doc_id"
    ).selectExpr(
        *columns,
        "false AS open",
        "explode(sequence(0L, deals - 1)) AS deal",
        "pmod(xxhash64(doc_id), blocks) AS block",
    )
    return _find_tile_edges(probes.unionByName(candidates), similarity)


def _find_isolated_documents(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ids of members with too many unshared shingles to meet the threshold."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            row_indices = np.repeat(
                np.arange(len(chunk)), chunk["n_shingles"].to_numpy()
            )
            shingles = np.concatenate(list(similarity.sets(chunk["text"]))).view(
                np.int64
            )
            shingles, first_indices, doc_freqs = np.unique(
                shingles, return_index=True, return_counts=True
            )
            rows = chunk.drop_columns("text").take(row_indices[first_indices])
            yield rows.append_column("shingle", pa.array(shingles)).append_column(
                "holders", pa.array(doc_freqs)
            )

    numerator, denominator = similarity.fraction
    return (
        members.select("doc_id", "n_shingles", "text")
        .mapInArrow(
            count_shingles,
            "doc_id BIGINT, n_shingles BIGINT, shingle BIGINT, holders BIGINT",
        )
        .groupBy("shingle")
        .agg(
            F.sum("holders").alias("holders"),
            F.min("doc_id").alias("doc_id"),
            F.min("n_shingles").alias("n_shingles"),
        )
        .where("holders = 1")
        .groupBy("doc_id", "n_shingles")
        .count()
        .where(f"{denominator} * (n_shingles - count) < {numerator} * n_shingles")
        .select("doc_id")
    )


def _block_count(block_documents: int) -> Column:
    return F.expr(
        f"ceil(sum(ceil(n_shingles / {_SHINGLES_PER_SIZE_UNIT})) / {block_documents})"
    )


def _find_tile_edges(df: DataFrame, similarity: Similarity) -> DataFrame:
    tile_keys = ["family", "deal", "block"]
    tiles = df.select(*tile_keys, "label", "open", "sketch", "text").groupBy(*tile_keys)
    return tiles.applyInArrow(
        lambda tile: find_verified_edges(similarity, tile), EDGE_SCHEMA
    )
