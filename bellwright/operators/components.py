"""Connected components of an undirected graph.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014). The edge count never grows, long paths converge in
a logarithmic number of iterations, and a node's neighbours are only aggregated, never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwright.operators.timeline import skew_lookup_join
from bellwright.workspace import checkpoint, stage_and_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's ``name`` and the minimum name in its component as ``least``.

    The edges must satisfy ``name_a < name_b``.
    """
    edges = edges.selectExpr("name_b AS high", "name_a AS low")
    changed_count = 1
    while changed_count:
        # Large star: replace each edge's lower endpoint with that endpoint's minimum neighbour.
        large_star = skew_lookup_join(
            edges, _min_neighbours(edges, "low"), "low", "high"
        ).selectExpr(
            "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
        )
        large_star = checkpoint(large_star)
        # Small star: connect each node and its other lower neighbours to its minimum neighbour.
        small_star = (
            skew_lookup_join(
                large_star, _min_neighbours(large_star, "high"), "high", "low"
            )
            .groupBy(
                F.expr("if(low = least, high, low) AS high"), F.expr("least AS low")
            )
            .agg(F.expr("any(moved OR low <> least) AS moved"))
        )
        edges, (changed_count,) = stage_and_count(small_star, "moved")
    return edges.selectExpr(
        "explode(array(high, low)) AS name", "low AS least"
    ).distinct()


def _min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key)).agg(F.min("low").alias("least"))
