"""Exact overlap set similarity join that avoids comparing every pair of sets.

A self-join on the element is quadratic in its group size (``crowd``, the number of sets containing
it): one minute in which a whole plant trips would pair every alarm with every other. Each
membership therefore uses the cheaper of two strategies, following Deng, Tao and Li, "Overlap Set
Similarity Joins with Theoretical Guarantees" (SIGMOD 2018):

- *Direct*, if the group is small, or smaller than the rest of the set: join with the whole group.
- *Deferred* otherwise: join only with sets that share a second deferred element, skipping the most
  frequent elements that are not needed to find a qualifying pair (prefix filtering).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bellwright.operators.timeline import skew_lookup_join
from bellwright.workspace import stage, stage_and_count

# Target number of members per salt bucket when a group's join is distributed across tasks.
_TILE = 256


def find_overlapping_pairs(
    members: DataFrame, min_shared: int, small_group_limit: int = 64
) -> DataFrame:
    """Return pairs ``name_a < name_b`` whose overlap (``together``) is at least ``min_shared``.

    ``members`` has distinct rows of ``name`` and ``element`` and is read several times. If its
    optional ``needs`` column gives a minimum overlap per set, pairs below it may be omitted.
    ``small_group_limit`` only selects the join strategy and has no effect on the result.
    """
    if min_shared < 2:
        raise ValueError("min_shared must be at least 2")
    required_overlap = (
        f"greatest({min_shared}, max(needs))"
        if "needs" in members.columns
        else min_shared
    )
    members, large_group_count = _with_group_sizes(members, small_group_limit)
    if not large_group_count:
        members = members.withColumn("deferred", F.lit(False))
        return _count_meetings(members).where(F.col("together") >= min_shared)

    frequency_window = Window.partitionBy("name").orderBy(
        F.desc("crowd"), F.desc("element")
    )
    members = stage(
        members.withColumn("place", F.row_number().over(frequency_window)).selectExpr(
            "*", f"crowd > greatest({small_group_limit}, place) AS deferred"
        )
    )
    # A set's number of deferred elements is less than the smallest of their group sizes.
    deferred = stage(
        members.where("deferred")
        .groupBy("name")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, element))).element AS elements"
            ),
            F.expr(f"int({required_overlap}) AS needs"),
        )
    )
    signatures = (
        deferred.selectExpr(
            "name", "slice(elements, needs - 1, size(elements)) AS prefix"
        )
        .selectExpr("name", "prefix", "posexplode(prefix) AS (at, first)")
        .selectExpr("name", "first", "explode(slice(prefix, 1, at)) AS second")
        .selectExpr("name", "xxhash64(first, second) AS element", "false AS deferred")
    )
    signature_pairs = _count_meetings(
        _with_group_sizes(signatures, small_group_limit)[0]
    )
    candidates = (
        _count_meetings(members)
        .unionByName(signature_pairs.withColumn("together", F.lit(0)))
        .groupBy("name_a", "name_b")
        .agg(F.sum("together").alias("direct"))
    )
    for side in "ab":
        elements = deferred.selectExpr(
            f"name AS name_{side}", f"elements AS elements_{side}"
        )
        candidates = candidates.join(elements, f"name_{side}", "left")
    overlap_expr = (
        "direct + coalesce(array_size(array_intersect(elements_a, elements_b)), 0)"
    )
    return candidates.selectExpr(
        "name_a", "name_b", f"{overlap_expr} AS together"
    ).where(F.col("together") >= min_shared)


def _with_group_sizes(
    members: DataFrame, small_group_limit: int
) -> tuple[DataFrame, int]:
    """Return shared-element rows with their group size (``crowd``), and the large group count."""
    group_sizes = (
        members.groupBy("element").agg(F.count("*").alias("crowd")).where("crowd > 1")
    )
    group_sizes, (large_group_count,) = stage_and_count(
        group_sizes, f"crowd > {small_group_limit}"
    )
    return join_group_sizes(members, group_sizes, "name"), large_group_count


def join_group_sizes(
    members: DataFrame, group_sizes: DataFrame, member_column: str
) -> DataFrame:
    """Inner-join group sizes (``crowd``) on ``element``, splitting hot keys by ``member_column``."""
    return skew_lookup_join(members, group_sizes, "element", along=member_column).where(
        "crowd IS NOT NULL"
    )


def salted_element_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on a salted ``element``. Both sides need ``crowd``, which sets the salt bucket count."""
    num_buckets = f"ceil(crowd / {_TILE})"
    left = left.selectExpr(
        "* EXCEPT (crowd)", f"explode(sequence(0, {num_buckets} - 1)) AS tile"
    )
    right = right.selectExpr(
        "* EXCEPT (crowd)", f"pmod(xxhash64(host), {num_buckets}) AS tile"
    )
    # Force a shuffle: a broadcast join would leave all of a group's buckets in the task reading them.
    return left.join(right.hint("shuffle_merge"), ["element", "tile"])


def _count_meetings(members: DataFrame) -> DataFrame:
    """Count each pair's shared elements that at least one of the two sets has not deferred."""
    direct_members = members.where("NOT deferred").selectExpr(
        "element", "crowd", "name AS visitor"
    )
    return (
        salted_element_join(
            direct_members,
            members.selectExpr("element", "crowd", "name AS host", "deferred"),
        )
        .where("deferred OR visitor < host")
        .groupBy(
            F.expr("least(visitor, host) AS name_a"),
            F.expr("greatest(visitor, host) AS name_b"),
        )
        .agg(F.count("*").alias("together"))
    )
