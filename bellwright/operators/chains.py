"""Traverse graphs in which each node has at most one parent, such as alarm masking hierarchies.

Nodes are rows with ``name`` and ``parent`` columns. Ancestors are never enumerated, as that would
take O(n^2) rows for one long chain. Instead, the algorithms use pointer jumping: each node holds an
aggregate over a segment of its ancestor chain, and each iteration joins four segments, so a chain
takes log4(length) iterations. Iterations read materialized tables: Spark broadcasts them only if
they are small, and adaptive query execution splits partitions skewed by high-fan-out parents.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwright.operators.timeline import Timeline, last_before, running_max
from bellwright.workspace import stage, stage_and_count

_HOPS = range(4)
_NEXT_PARENT = f"hop{_HOPS[-1]}.parent AS parent"


def _jump_lengths() -> Iterator[int]:
    """Yield the segment length, in nodes, at the start of each iteration."""
    return (len(_HOPS) ** iteration for iteration in count())


def _join_ancestors(nodes: DataFrame) -> DataFrame:
    """Self-join to get each node's row as the struct ``hop0``, its parent's as ``hop1``, and so on.

    Hops past the end of a chain are null. Nodes with a null parent skip the joins.
    """
    lookup = nodes.selectExpr("name AS _at", "struct(*) AS _found")
    start_nodes = nodes.selectExpr("name", "struct(*) AS hop0")
    joined = start_nodes.where("hop0.parent IS NOT NULL")
    for hop in _HOPS[1:]:
        parent = f"hop{hop - 1}.parent"
        # If the chain has ended, join on the node's own name to avoid skew from null join keys.
        joined = (
            joined.selectExpr("*", f"coalesce({parent}, name) AS _at")
            .join(lookup, "_at", "left")
            .selectExpr(
                "* EXCEPT (_at, _found)",
                f"if({parent} IS NULL, NULL, _found) AS hop{hop}",
            )
        )
    return joined.unionByName(
        start_nodes.where("hop0.parent IS NULL"), allowMissingColumns=True
    )


def find_farthest_mark(nodes: DataFrame) -> DataFrame:
    """Find the farthest non-null ``mark`` on each node's chain and the ``distance`` to it.

    A chain starts at the node and ends at a null or nonexistent parent. A chain that enters a
    cycle is flagged as ``endless`` and has a null mark and distance.
    """
    is_pending = "parent IS NOT NULL"
    initial_nodes = nodes.selectExpr(
        "name", "parent", "mark", "if(mark IS NULL, NULL, 0L) AS distance"
    )
    nodes, (prev_pending_count,) = stage_and_count(initial_nodes, is_pending)
    for jump_length in _jump_lengths():
        marks = ", ".join(f"hop{hop}.mark" for hop in reversed(_HOPS))
        distances = ", ".join(
            f"hop{hop}.distance + {hop * jump_length}" for hop in reversed(_HOPS)
        )
        next_nodes = _join_ancestors(nodes).selectExpr(
            "name",
            _NEXT_PARENT,
            f"coalesce({marks}) AS mark",
            f"coalesce({distances}) AS distance",
        )
        nodes, (pending_count,) = stage_and_count(next_nodes, is_pending)
        # Each iteration resolves at least one pending acyclic chain, so an unchanged count means
        # that all remaining chains enter a cycle.
        if pending_count in (0, prev_pending_count):
            break
        prev_pending_count = pending_count
    return nodes.selectExpr(
        "name",
        f"{is_pending} AS endless",
        f"if({is_pending}, NULL, mark) AS mark",
        f"if({is_pending}, NULL, distance) AS distance",
    )


def find_cycles(nodes: DataFrame) -> DataFrame:
    """Find nodes on cycles, with the cycle's ``leader`` (minimum name) and distance ``to_leader``.

    Each iteration prunes nodes whose chain terminates and nodes with no incoming edges. Once
    nothing is pruned, the parent pointers are a permutation of the nodes, so only cycles remain.
    """
    initial_nodes = nodes.where("parent IS NOT NULL").selectExpr(
        "name", "parent", "struct(name AS leader, 0L AS to_leader) AS least"
    )
    nodes, (prev_node_count,) = stage_and_count(initial_nodes, "true")
    for jump_length in _jump_lengths():
        candidates = ", ".join(
            f"""struct(hop{hop}.least.leader,
                       hop{hop}.least.to_leader + {hop * jump_length} AS to_leader)"""
            for hop in _HOPS
        )
        next_nodes = (
            _join_ancestors(nodes)
            .join(nodes.selectExpr("parent AS name").distinct(), "name", "left_semi")
            .selectExpr("name", _NEXT_PARENT, f"least({candidates}) AS least")
            .where("parent IS NOT NULL")
        )
        nodes, (node_count, updated_count) = stage_and_count(
            next_nodes, "true", f"least.to_leader >= {jump_length}"
        )
        if node_count in (0, prev_node_count) and not updated_count:
            break
        prev_node_count = node_count
    return nodes.select("name", "least.*")


def find_last_flagged(nodes: DataFrame) -> DataFrame:
    """Return the last ``flagged`` node on each node's chain as ``found``, with its ``distance``.

    A chain that enters a cycle traverses it once.
    """
    cycle_nodes = find_cycles(nodes).join(nodes, "name")
    # For a node on a cycle, the last flagged node is its nearest flagged predecessor.
    flagged_node = "if(flagged, struct(place, name), NULL)"
    cycle_nodes = stage(
        cycle_nodes.selectExpr("name", "flagged", "leader", "-to_leader AS place")
    )
    cycles = cycle_nodes.groupBy("leader").agg(
        F.expr("count(*) AS length"), F.expr(f"max({flagged_node}) AS wrapped")
    )
    last_flagged_in_cycle = (
        Timeline.of(cycle_nodes, ["leader"], ["place"])
        .running(behind=last_before(flagged_node))
        .lookup(cycles)
        .rows.selectExpr("name", "place", "length", "coalesce(behind, wrapped) AS last")
        .selectExpr(
            "name",
            "length",
            "last.name AS found",
            "pmod(last.place - place, length) AS far",
        )
    )
    forest = nodes.join(last_flagged_in_cycle, "name", "left").selectExpr(
        "name",
        "if(length IS NULL, parent, NULL) AS parent",
        """CASE WHEN found IS NOT NULL THEN struct(found, far)
                WHEN flagged THEN struct(name AS found, 0L AS far) END AS mark""",
    )
    return find_farthest_mark(forest).selectExpr(
        "name", "mark.found", "distance + mark.far AS distance"
    )


def descendant_counts(nodes: DataFrame) -> DataFrame:
    """Count each node's ``descendants`` and ``flagged_descendants``, with their ``max_distance``.

    A node's descendants are the other nodes whose chains reach it. Every parent must exist in
    ``nodes``.
    """
    nodes = nodes.join(find_cycles(nodes), "name", "left")
    subtrees = _subtree_totals(
        nodes.withColumn("parent", F.expr("if(leader IS NULL, parent, NULL)"))
    )
    totals = nodes.join(subtrees, "name")

    # A node on a cycle is reachable from every tree rooted on that cycle. Paths from trees closer
    # to the leader wrap around the cycle.
    cycle_nodes = stage(totals.where("leader IS NOT NULL"))
    cycles = cycle_nodes.groupBy("leader").agg(
        F.expr("count(*) AS length"),
        F.expr("sum(size) AS cycle_size"),
        F.expr("sum(flags) AS cycle_flags"),
        F.expr("max(height + to_leader) AS deepest"),
    )
    cycle_totals = (
        Timeline.of(cycle_nodes, ["leader"], ["to_leader"])
        .running(deepest_ahead=running_max("height + to_leader", inclusive=False))
        .lookup(cycles)
        .rows.selectExpr(
            "name",
            "flagged",
            "cycle_size AS size",
            "cycle_flags AS flags",
            "greatest(deepest, deepest_ahead + length) - to_leader AS height",
        )
    )
    non_cycle_totals = totals.where("leader IS NULL").select(*cycle_totals.columns)
    return non_cycle_totals.unionByName(cycle_totals).selectExpr(
        "name",
        "size - 1 AS descendants",
        "flags - CAST(flagged AS INT) AS flagged_descendants",
        "height AS max_distance",
    )


def _subtree_totals(forest: DataFrame) -> DataFrame:
    """Compute the ``size``, flagged count (``flags``) and ``height`` of each node's subtree."""
    initial_nodes = forest.selectExpr(
        "name",
        "parent",
        "1L AS size",
        "CAST(flagged AS BIGINT) AS flags",
        "0L AS height",
    )
    nodes, (pending_count,) = stage_and_count(initial_nodes, "parent IS NOT NULL")
    for jump_length in _jump_lengths():
        if not pending_count:
            break
        # A node's totals cover `jump_length` levels, so they can be added to its ancestors at
        # multiples of that distance without double counting.
        targets = [f"struct(name, {_NEXT_PARENT}, 0L AS above)"] + [
            f"""struct(hop{hop - 1}.parent AS name, CAST(NULL AS STRING) AS parent,
                       {hop * jump_length}L AS above)""" for hop in _HOPS[1:]
        ]
        next_nodes = (
            _join_ancestors(nodes)
            .selectExpr("hop0", f"inline(array({', '.join(targets)}))")
            .where("name IS NOT NULL")
            .groupBy("name")
            .agg(
                F.expr("max(parent) AS parent"),
                F.expr("sum(hop0.size) AS size"),
                F.expr("sum(hop0.flags) AS flags"),
                F.expr("max(hop0.height + above) AS height"),
            )
        )
        nodes, (pending_count,) = stage_and_count(next_nodes, "parent IS NOT NULL")
    return nodes.drop("parent")
