"""Connected components and root finding in O(log(graph depth)) iterations.

Each iteration is materialized to shared storage, so losing an executor costs at most part of one.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.operators.joins import lookup_join, union_all
from civitally.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as two integer columns.

    Returns ``node`` and ``component`` for every node with an edge to another. The label is the id
    of some node in the component, not necessarily the lowest.

    Each iteration contracts the graph by merging every node into the lowest-hash node within two
    hops (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via
    Local Contractions", 2018). A component is complete once it has contracted to a single node.
    """
    edges = edges.toDF("node", "other")
    edges = materialize(
        edges.where("node != other")
        .selectExpr("stack(2, node, other, other, node) AS (node, other)")
        .distinct()
    )
    node_mappings = []
    for seed in count():
        node_mapping = materialize(_min_within_two_hops(edges, seed))
        node_mappings.append(node_mapping)
        edges = materialize(_contract_edges(edges, node_mapping))
        if edges.isEmpty():
            break

    labels = node_mappings.pop()
    for previous_mapping in reversed(node_mappings):
        final_labels = labels.toDF("component", "final")
        labels = lookup_join(
            previous_mapping, final_labels, "component", "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return labels


def _min_within_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_component = F.expr(
        f"min_by(component, xxhash64(component, {seed}))"
    ).alias("component")
    min_hash_endpoint = F.expr(
        f"if(xxhash64(node, {seed}) < xxhash64(other, {seed}), node, other)"
    )
    one_hop_min = (
        edges.withColumn("component", min_hash_endpoint)
        .groupBy("other")
        .agg(min_hash_component)
    )
    return (
        lookup_join(edges, one_hop_min, "other").groupBy("node").agg(min_hash_component)
    )


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    edges = lookup_join(edges, node_mapping.toDF("node", "new_node"), "node")
    edges = lookup_join(edges, node_mapping.toDF("other", "new_other"), "other")
    contracted = edges.select("new_node", "new_other").toDF("node", "other")
    return contracted.where("node != other").distinct()


def trace_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root from ``edges``, whose two columns are a node and its only parent.

    Returns ``node``, ``root`` and ``depth`` for every node with a parent. Root and depth are null
    for nodes that are in a cycle or lead into one.

    Uses pointer jumping: each iteration replaces a node's furthest known ancestor with that
    ancestor's own, doubling the distance covered. Depths along a path are contiguous, so once an
    iteration resolves no new node, only cycles remain. A resolved node stays in the working set
    only while unresolved nodes point to it.
    """
    edges = edges.toDF("node", "ancestor")
    non_roots = edges.selectExpr("node AS ancestor", "false AS at_root")
    pointers = lookup_join(edges, non_roots, "ancestor", "left").selectExpr(
        "node",
        "ancestor",
        "1L AS depth",
        "coalesce(at_root, true) AS at_root",
        "true AS is_new",
    )
    resolved = []
    while True:
        pointers = materialize(pointers, partition_by="at_root")
        resolved.append(pointers.where("at_root AND is_new"))
        unresolved = pointers.where("NOT at_root")
        if resolved[-1].isEmpty() or unresolved.isEmpty():
            break
        ancestor_pointers = pointers.selectExpr(
            "node AS ancestor",
            "ancestor AS further",
            "depth AS steps",
            "at_root AS arrives",
        )
        advanced = lookup_join(unresolved, ancestor_pointers, "ancestor").selectExpr(
            "node",
            "further AS ancestor",
            "depth + steps AS depth",
            "arrives AS at_root",
            "is_new",
        )
        targets = unresolved.selectExpr("ancestor AS node").distinct()
        retained = pointers.where("at_root").join(targets, "node", "left_semi")
        pointers = union_all([advanced, retained.withColumn("is_new", F.lit(False))])
    node_roots = union_all(resolved).selectExpr("node", "ancestor AS root", "depth")
    return union_all([node_roots, unresolved.select("node")])
