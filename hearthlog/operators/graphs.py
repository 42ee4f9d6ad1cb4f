"""Graph traversal to arbitrary depth in a logarithmic number of passes.

Each pass is materialised to shared storage, so losing an executor costs only one task. A pass
processes only unresolved rows, and its joins are salted where many nodes point to the same node.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from hearthlog.operators.frames import union_all
from hearthlog.operators.skew import skew_join, is_broadcastable
from hearthlog.sources.scratch import materialize, materialize_with_count


def resolve_parent_chains(nodes: DataFrame) -> DataFrame:
    """Resolve the ``parent`` chain of each ``node`` by pointer jumping.

    ``outcome`` is ``root`` if the chain ends at a node with a null parent, or ``dangling`` if it
    ends at a node whose parent does not exist. ``last_node`` is that terminal node, and ``steps``
    is the number of hops to it. If the chain loops, ``outcome`` is ``cycle``, ``last_node`` is the
    smallest node in the cycle, and ``steps`` is null.
    """
    walks = nodes.selectExpr(
        "node",
        "if(parent IS NULL, 'root', NULL) AS outcome",
        "node AS last_node",
        "0L AS steps",
        "parent AS next_node",
        "node AS least_node",
    )
    is_unresolved = isnull("outcome")
    walks, n_unresolved = materialize_with_count(walks, is_unresolved)
    resolved = []
    while n_unresolved:
        all_walks = union_all([walks, *resolved])
        resolved.append(walks.filter(~is_unresolved))
        walks = walks.filter(is_unresolved)
        for _ in range(_hops_per_pass(all_walks)):
            walks = _extend_walks(walks, all_walks)
        walks, n_unresolved = materialize_with_count(walks, is_unresolved)
    return union_all([walks, *resolved]).selectExpr(
        "node", "outcome", "last_node", "if(outcome = 'cycle', NULL, steps) AS steps"
    )


def _hops_per_pass(edges: DataFrame) -> int:
    """Return the number of joins per pass. Extra joins save passes and are cheap when broadcast."""
    return 3 if is_broadcastable(edges) else 1


def _extend_walks(walks: DataFrame, all_walks: DataFrame) -> DataFrame:
    """Extend each unresolved walk with the walk that starts at its next node."""
    # Resolved walks join on their own node to avoid skew on a shared root.
    keyed_walks = walks.withColumn(
        "start", expr("if(outcome IS NULL, next_node, node)")
    )
    continuations = all_walks.select(
        col("node").alias("start"), struct("*").alias("onward")
    )
    joined = (
        skew_join(keyed_walks, continuations, ["start"], "node", "left").withColumn(
            "onward", expr("if(outcome IS NULL, onward, NULL)")
        )
        # If both segments have the same minimum node, the walk has completed a cycle.
        .withColumn("has_looped", expr("onward.least_node <=> least_node"))
    )
    outcome = when(isnull("onward"), "dangling").when(col("has_looped"), "cycle")
    return joined.select(
        "node",
        coalesce("outcome", outcome, "onward.outcome").alias("outcome"),
        expr(
            "if(has_looped, least_node, coalesce(onward.last_node, last_node)) AS last_node"
        ),
        expr("steps + coalesce(onward.steps + 1, 0) AS steps"),
        "onward.next_node",
        least("least_node", "onward.least_node").alias("least_node"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``.

    The label is one of the component's nodes. Nodes with only self-loops are excluded.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Nodes merge towards the neighbour with the lowest hash, with a new seed in
    each pass. A chain shrinks by a constant factor per pass, and a star collapses in one pass.
    """
    edges, n_edges = materialize_with_count(edges.select("a", "b").filter("a != b"))
    if not n_edges:
        return edges.toDF("node", "component")
    contractions = []
    while n_edges:
        contraction = _contract_nodes(edges, seed=len(contractions))
        contractions.append(contraction)
        edges, n_edges = materialize_with_count(_remaining_edges(edges, contraction))
    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = _relabel(contraction, labels)
    return materialize(labels) if contractions else labels


def _contract_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a ``component`` by following the lowest-hash neighbour for a few hops."""
    neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_neighbour = min_by("neighbour", xxhash64(lit(seed), "neighbour"))
    next_hops = materialize(
        neighbours.groupBy("node").agg(min_neighbour.alias("reached"))
    )
    walks = next_hops
    for _ in range(_hops_per_pass(next_hops)):
        walks = walks.selectExpr("node", "reached AS previous")
        walks = skew_join(
            walks, next_hops.toDF("previous", "reached"), ["previous"], "node"
        )
    # Walks eventually alternate between two nodes that are each other's lowest-hash neighbour.
    return materialize(
        walks.select("node", least("previous", "reached").alias("component"))
    )


def _relabel(labels: DataFrame, next_labels: DataFrame) -> DataFrame:
    """Remap each node's component through ``next_labels``, leaving unmapped components unchanged."""
    joined = skew_join(
        labels,
        next_labels.toDF("component", "merged_into"),
        ["component"],
        "node",
        "left",
    )
    return joined.selectExpr("node", "coalesce(merged_into, component) AS component")


def _remaining_edges(edges: DataFrame, contraction: DataFrame) -> DataFrame:
    """Return the distinct edges of the contracted graph, excluding self-loops."""
    with_new_a = skew_join(edges, contraction.toDF("a", "new_a"), ["a"], "b")
    return (
        skew_join(with_new_a, contraction.toDF("b", "new_b"), ["b"], "a")
        .filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
