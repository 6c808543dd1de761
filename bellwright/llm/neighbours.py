"""Approximate nearest neighbour search by inner product, using binary quantization.

The codes, estimator and error bound follow Gao and Long, "RaBitQ" (SIGMOD 2024). Each vector is
centred, randomly rotated and quantized to its sign bits plus two scalars: a scale that makes the
code-query inner product an unbiased estimate, and a factor that bounds the estimate's error. A
candidate is rescored exactly only if its upper bound reaches the k-th best exact score so far.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bellwright.llm.corpus import deduplicate_by_id
from bellwright.llm.staging import Staged

# Approximate number of values per block. A task holds one query block and one index block.
VALUES_PER_BLOCK = 1 << 22
_ESTIMATES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class Quantizer:
    """Binary quantizer defined by a centroid and a random rotation to one dimension per bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, min_bits: int, seed: int) -> "Quantizer":
        components = vectors.select(F.posexplode("embedding").alias("axis", "value"))
        means = sorted(components.groupBy("axis").avg("value").collect())
        centre = np.array([mean for _, mean in means] or [0.0])
        bits = 8 * math.ceil(max(min_bits, len(centre)) / 8)
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(bits, len(centre)))
        )
        return cls(centre, rotation.T)

    @property
    def bits(self) -> int:
        return self.rotation.shape[1]

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert vectors to a float64 matrix, zero-padded or truncated to the index dimension."""
        vectors = pc.list_slice(
            vectors, 0, len(self.centre), return_fixed_size_list=True
        )
        values = pc.list_flatten(vectors).fill_null(0).to_numpy()
        return values.astype(np.float64).reshape(-1, len(self.centre))

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append each vector's bit-packed ``code`` and its ``scale`` and ``error`` factors."""
        for batch in batches:
            rotated = (self.matrix(batch["embedding"]) - self.centre) @ self.rotation
            sq_norms = (rotated**2).sum(axis=1)
            l1_norms = np.abs(rotated).sum(axis=1)
            scale = np.divide(
                sq_norms, l1_norms, out=np.zeros(len(batch)), where=l1_norms > 0
            )
            error = np.sqrt(
                np.maximum(self.bits * scale**2 - sq_norms, 0) / (self.bits - 1)
            )
            codes = [code.tobytes() for code in np.packbits(rotated > 0, axis=1)]
            yield pa.record_batch(
                [*batch.columns, pa.array(codes, pa.binary()), scale, error],
                names=[*batch.column_names, "code", "scale", "error"],
            )

    def estimates(
        self, queries: np.ndarray, rows: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's estimated inner products and standard errors for the encoded rows."""
        packed = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(
            len(rows), -1
        )
        scale = rows["scale"].to_numpy()[:, None]
        error = rows["error"].to_numpy()
        decoded = np.where(np.unpackbits(packed, axis=1), scale, -scale)
        batch_size = max(1, _ESTIMATES_PER_BATCH // len(rows))
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            for query, products in zip(batch, (batch @ self.rotation) @ decoded.T):
                yield products + query @ self.centre, error * np.linalg.norm(query)


@dataclass(frozen=True)
class BitIndex:
    """Index of all valid vectors and their binary codes, staged in shared storage."""

    quantizer: Quantizer
    table: Staged

    @classmethod
    def build(
        cls, vectors: DataFrame, min_bits: int = 256, seed: int = 0
    ) -> "BitIndex":
        """Index ``vec_id`` and ``embedding`` with one bit per dimension, and at least ``min_bits``.

        Null, empty and all-zero vectors are dropped, as are those with a null or non-finite
        component. The rest are deduplicated with `deduplicate_by_id`. Short vectors are
        zero-padded, and other columns are ignored.
        """
        valid_df = _valid_vectors(vectors)
        quantizer = Quantizer.fit(valid_df, min_bits, seed)
        schema = f"{valid_df.schema.toDDL()}, code BINARY, scale DOUBLE, error DOUBLE"
        return cls(quantizer, Staged.of(valid_df.mapInArrow(quantizer.encode, schema)))

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        confidence: float = 3.0,
        block_numbers: int = VALUES_PER_BLOCK,
    ) -> DataFrame:
        """Return the ``k`` nearest neighbours of each query.

        The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Queries
        use the same schema and validation as `build`. The row with the query's own id is excluded.
        Scores are exact, and ties go to the smaller id. Error bounds are ``confidence`` standard
        errors wide. If there are fewer than ``k`` candidates, all are returned, so an empty index
        gives no rows. Query blocks are cross-joined with index blocks.
        """
        queries = _valid_vectors(queries)
        quantizer = self.quantizer
        n_query_blocks = (
            math.ceil(queries.count() * len(quantizer.centre) / block_numbers) or 1
        )
        n_row_blocks = math.ceil(self.table.count * quantizer.bits / block_numbers) or 1
        query_tiles = queries.selectExpr(
            "*",
            f"int(pmod(xxhash64(vec_id), {n_query_blocks})) AS query_block",
            f"explode(sequence(0, {n_row_blocks - 1})) AS row_block",
        )
        row_tiles = self.table.rows.selectExpr(
            "*",
            f"explode(sequence(0, {n_query_blocks - 1})) AS query_block",
            f"int(pmod(xxhash64(vec_id), {n_row_blocks})) AS row_block",
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            query_tiles.groupBy("query_block", "row_block")
            .cogroup(row_tiles.groupBy("query_block", "row_block"))
            .applyInArrow(
                lambda query_rows, rows: _search_tile(
                    quantizer, query_rows, rows, k, confidence
                ),
                "query_id BIGINT, vec_id BIGINT, score DOUBLE",
            )
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .where(F.col("rank") <= k)
        )


def _valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").where(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    )
    return deduplicate_by_id(valid_df, "vec_id", "embedding")


def _search_tile(
    quantizer: Quantizer, queries: pa.Table, rows: pa.Table, k: int, confidence: float
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(rows):
        ids = rows["vec_id"].to_numpy()
        vectors = quantizer.matrix(rows["embedding"])
        query_matrix = quantizer.matrix(queries["embedding"])
        for query_id, query, (estimate, error) in zip(
            queries["vec_id"].to_numpy(),
            query_matrix,
            quantizer.estimates(query_matrix, rows),
        ):
            mask = ids != query_id
            if len(ids) > 4 * k:
                shortlist = np.argpartition(np.where(mask, estimate, -np.inf), -4 * k)[
                    -4 * k :
                ]
                threshold = np.sort(_inner_products(vectors[shortlist], query))[-k]
                mask &= estimate + confidence * error >= threshold - 1e-9 * abs(
                    threshold
                )
                mask[shortlist] = True
            scores = _inner_products(vectors[mask], query)
            top_k = np.lexsort((ids[mask], -scores))[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[mask][top_k], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), names=["query_id", "vec_id", "score"]
    )


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products, summing left to right so equal vectors tie exactly across tasks."""
    return np.cumsum(vectors * query, axis=1)[:, -1]
