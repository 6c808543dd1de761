"""Connected components of a document graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bellwright.llm.staging import Staged
from bellwright.operators.components import connected_components
from bellwright.workspace import stage

EDGE_SCHEMA = "doc_id BIGINT, other_id BIGINT"

# Approximate number of edges that a task contracts at a time, which bounds its memory use.
EDGES_PER_TASK_SETTING = "spark.bellwright.taskLinks"
DEFAULT_EDGES_PER_TASK = 1_000_000


def components(edges: Staged) -> DataFrame:
    """Label each ``doc_id`` linked to another with its smallest reachable id as ``component_id``.

    Each task first contracts its local edges into star graphs, which reduces the number of
    distributed iterations.
    """
    edges_per_task = int(
        edges.rows.sparkSession.conf.get(EDGES_PER_TASK_SETTING, None)
        or DEFAULT_EDGES_PER_TASK
    )
    stars_df = edges.rows.mapInArrow(
        lambda batches: map(_local_components, _group_batches(batches, edges_per_task)),
        "doc_id BIGINT, component_id BIGINT",
    )
    star_edges_df = stars_df.selectExpr(
        "component_id AS name_a", "doc_id AS name_b"
    ).where("name_a < name_b")
    return connected_components(stage(star_edges_df.distinct())).toDF(
        "doc_id", "component_id"
    )


def _group_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[list[pa.RecordBatch]]:
    """Buffer batches into lists, flushing on reaching ``target_rows`` and at the end of input."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= target_rows:
            yield buffer
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield buffer


def _local_components(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Compute connected components in memory with a vectorized union-find.

    Attach each root to its smallest adjacent root and compress paths until no edge spans two trees.
    """
    endpoints = np.hstack([np.stack(batch.columns) for batch in batches])
    ids, endpoints = np.unique(endpoints.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (ancestors := roots[roots])).any():
            roots = ancestors
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"doc_id": ids, "component_id": ids[roots]})
