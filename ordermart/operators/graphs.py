"""Graph algorithms whose iteration count is logarithmic in the path length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from ordermart.functions.quoting import quote
from ordermart.operators.joins import lookup, salted_lookup
from ordermart.workspace import stage, staged


@staged
def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a connected component ``label`` to each node of the edges ``(node, other)``.

    The label is an arbitrary node of the component. Nodes with only self-loops are excluded.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node is relabelled as its
    neighbour with the smallest hash, which shrinks the graph by a constant factor per iteration
    regardless of topology. Fully contracted components drop out of later iterations.
    """
    edges = stage(edges.select("node", "other").filter("node != other"))
    # The first iteration uses node IDs only, contracting a star around its minimum node in one step.
    mappings = [_label_by_min_neighbour(edges, draw="0")]
    while not (edges := stage(_relabel_edges(edges, mappings[-1]))).isEmpty():
        mappings.append(
            _label_by_min_neighbour(edges, draw=f"xxhash64({len(mappings)}, {{}})")
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        resolved = labels.selectExpr("node AS label", "label AS later")
        labels = salted_lookup(mapping, resolved, ["label"], "node").selectExpr(
            "node", "coalesce(later, label) AS label"
        )
    return labels


def _label_by_min_neighbour(edges: DataFrame, draw: str) -> DataFrame:
    """Label each node with itself or a neighbour, whichever minimises the SQL template ``draw``."""
    candidates = (
        f"struct({draw.format(endpoint)} AS draw, {endpoint} AS label)"
        for endpoint in ("node", "other")
    )
    return (
        edges.selectExpr(
            "explode(array(node, other)) AS end",
            f"least({', '.join(candidates)}) AS best",
        )
        .groupBy(expr("end AS node"))
        .agg(expr("min(best).label AS label"))
    )


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    src_labelled = salted_lookup(edges, mapping, ["node"], "other")
    src_labelled = src_labelled.selectExpr(
        "other AS node", "label AS other", "node AS origin"
    )
    return (
        salted_lookup(
            src_labelled,
            mapping,
            ["node"],
            "origin",
            counted=edges.selectExpr("other AS node"),
        )
        .filter("label != other")
        .selectExpr("least(label, other) AS node", "greatest(label, other) AS other")
        .distinct()
    )


@staged
def linked_groups(df: DataFrame, member: str, link: str) -> DataFrame:
    """Group members that share a ``link`` value, directly or transitively.

    Returns one row per member with ``group_id`` (the group's minimum member), ``group_members`` and
    ``group_links`` (distinct counts). Null links do not connect members.
    """
    member_links = stage(
        df.selectExpr(f"{quote(member)} AS node", f"{quote(link)} AS link").distinct()
    )
    non_null_links = member_links.filter("link IS NOT NULL")
    # Connect each member to its link's minimum member: one edge per member instead of one per pair.
    representatives = non_null_links.groupBy("link").agg(expr("min(node) AS other"))
    labels = connected_components(lookup(non_null_links, representatives, ["link"]))

    labelled = stage(
        lookup(member_links, labels, ["node"]).withColumn(
            "label", coalesce("label", "node")
        )
    )
    groups = labelled.groupBy("label").agg(
        expr("min(node) AS group_id"),
        expr("count(DISTINCT node) AS group_members"),
        expr("count(DISTINCT link) AS group_links"),
    )
    members = labelled.select("node", "label").distinct()
    return (
        lookup(members, groups, ["label"])
        .drop("label")
        .withColumnRenamed("node", member)
    )


@staged
def follow_chains(steps: DataFrame) -> DataFrame:
    """Follow the edges ``(node, next)``, at most one per node, to each chain's terminal node.

    Returns ``node``, the ``last`` node of its chain and the number of ``hops`` to it. Both are null
    if the chain leads into a cycle.

    Uses pointer jumping: each iteration advances a node's pointer to its target's target, doubling
    the distance covered. Once an iteration resolves no more chains, only cycles remain.
    """
    state = stage(
        steps.selectExpr("node", "next AS last", "1L AS hops", "false AS ended")
    )
    prev_active_count = None
    active_count = state.count()
    while active_count not in (0, prev_active_count):
        successors = state.selectExpr(
            "node AS last", "struct(last, hops, ended) AS ahead"
        )
        advanced = lookup(state.filter("NOT ended"), successors, ["last"]).selectExpr(
            "node",
            "IF(ahead IS NULL, last, ahead.last) AS last",
            "hops + coalesce(ahead.hops, 0) AS hops",
            "coalesce(ahead.ended, true) AS ended",
        )
        state = stage(state.filter("ended").unionByName(advanced))
        prev_active_count = active_count
        active_count = state.filter("NOT ended").count()
    return state.selectExpr(
        "node", "IF(ended, last, NULL) AS last", "IF(ended, hops, NULL) AS hops"
    )
