"""Graph algorithms built on joins and aggregations, without collecting adjacency lists."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.expressions import named_exprs
from touchline.operators.joins import lookup_join
from touchline.sources.scratch import materialize

_ITERATIONS_PER_PLAN = 5


def propagate(nodes: DataFrame, edges: DataFrame, iterations: int) -> DataFrame:
    """Iteratively update all nodes with ``value = base + sum(weight * source value)``.

    ``nodes`` has (node, base, value) and ``edges`` has (source, target, weight). Both are read in
    every iteration, so they should be materialized. Returns (node, value).
    """
    base_values = nodes.selectExpr("node", "base AS value")
    values = nodes.select("node", "value")
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            values = materialize(values)
        edge_values = lookup_join(edges, values, {"source": "node"}, "inner")
        contributions = edge_values.selectExpr(
            "target AS node", "weight * value AS value"
        ).union(base_values)
        values = contributions.groupBy("node").agg(*named_exprs(value="sum(value)"))
    return values


def page_rank(edges: DataFrame, damping: float, iterations: int) -> DataFrame:
    """Compute weighted PageRank over ``edges`` (source, target, weight).

    Returns (node, weight_in, weight_out, score), with a mean score of 1. Dangling nodes (those with
    no outgoing edges) distribute their score across all nodes. That mass is a linear function of the
    previous scores, so it is tracked in a virtual node to avoid a separate job in every iteration.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, into, out)"
    )
    degrees = materialize(
        endpoints.groupBy("node").agg(
            *named_exprs(weight_in="sum(into)", weight_out="sum(out)")
        )
    )
    num_nodes, num_dangling = degrees.selectExpr(
        "count(*)", "count_if(weight_out = 0)"
    ).first()

    # Wrap node ids in a struct so that the virtual node can use a null id. Every contribution to a
    # dangling node is also added to the virtual node.
    virtual_node = f"struct(CAST(NULL AS {dict(edges.dtypes)['source']}) AS id)"
    out_weights = degrees.selectExpr("node AS source", "weight_out AS total")
    direct_edges = lookup_join(edges, out_weights, "source", "inner").selectExpr(
        "struct(source AS id) AS source",
        "target",
        f"{damping}D * weight / total AS weight",
    )
    virtual_edges = degrees.selectExpr(
        virtual_node, "node", f"{damping / max(num_nodes, 1)!r}D"
    )
    transitions = lookup_join(
        direct_edges.union(virtual_edges), degrees, {"target": "node"}, "inner"
    ).selectExpr(
        "source",
        f"""explode(slice(array(struct(target AS id), {virtual_node}), 1, if(weight_out = 0, 2, 1)))
            AS target""",
        "weight",
    )
    nodes = degrees.selectExpr("struct(node AS id) AS node", "1D AS value").union(
        edges.sparkSession.range(1, numPartitions=1).selectExpr(
            virtual_node, f"{num_dangling}D"
        )
    )
    scores = propagate(
        nodes.selectExpr("*", f"(1 - {damping}D) * value AS base"),
        materialize(transitions),
        iterations,
    )
    return lookup_join(
        degrees, scores.selectExpr("node.id AS node", "value AS score"), "node"
    )


def build_edges_by_shared_value(
    memberships: DataFrame, node_column: str, group_column: str
) -> DataFrame:
    """Build edges (a, b) that connect all nodes with the same ``group_column`` value.

    Each node is linked to its group's minimum node, giving the same connectivity as all pairs.
    """
    min_nodes = memberships.groupBy(group_column).agg(
        *named_exprs(b=f"min({node_column})")
    )
    return lookup_join(memberships, min_nodes, group_column, "inner").selectExpr(
        f"{node_column} AS a", "b"
    )


def connected_components(nodes: DataFrame, input_edges: DataFrame) -> DataFrame:
    """Add ``component``, the component's minimum node id, to ``nodes`` (node) given edges (a, b).

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and a path graph converges in a
    logarithmic number of steps. The loop runs until every component is a star.
    """
    edges = input_edges.where("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return (
        lookup_join(nodes, edges, {"node": "high"})
        .select("*", *named_exprs(component="coalesce(low, node)"))
        .drop("low")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(*named_exprs(parent="min(low)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_parent = lookup_join(edges, _min_neighbours(edges), {"low": "high"})
    return with_parent.selectExpr("high", "coalesce(parent, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    with_parent = lookup_join(edges, _min_neighbours(edges), "high", "inner")
    return with_parent.selectExpr(
        "if(low = parent, high, low) AS high", "parent AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        *named_exprs(points="bool_or(points)", degree="count(*)")
    )
    return degrees.where("points AND degree > 1").isEmpty()
