"""Group near-duplicates into connected components, within each task and then across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from touchline.functions.expressions import named_exprs
from touchline.operators.graphs import connected_components
from touchline.operators.joins import lookup_join


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place; ``roots`` holds each set's minimum index.

    By reporting only these roots, a task emits one edge per row regardless of how many pairs match.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def add_component_min_rank(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``least`` to ``nodes`` (node, rank): the minimum rank reachable via ``edges`` (a, b)."""
    components = connected_components(nodes, edges)
    min_ranks = components.groupBy("component").agg(*named_exprs(least="min(rank)"))
    return lookup_join(components, min_ranks, "component").drop("component")
