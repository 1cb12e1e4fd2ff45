"""Connected components of a graph stored as an edge list DataFrame."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwarden.operators.joins import salted_join
from barwarden.storage.workspace import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with the minimum node in its ``component``, ignoring self-loops.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), which reduce path lengths geometrically.
    """
    links = edges.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS component"
    )
    while not _is_star_forest(links := materialise(links.distinct(), "links")):
        links = _small_star(_large_star(links))
    return links.union(links.selectExpr("component AS node", "component").distinct())


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge new edges into ``roots`` with in-memory union-find and return the minimum node of each node's component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its minimum neighbour. Links point from the larger to the smaller node."""
    min_neighbours = (
        links.groupBy("node")
        .agg(F.expr("min(component) AS lowest"))
        .withColumnRenamed("node", "component")
    )
    relinked = salted_join(
        links, min_neighbours, "component", spread_by="node", how="left"
    )
    return relinked.selectExpr("node", "coalesce(lowest, component) AS component")


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = links.groupBy("node").agg(F.expr("min(component) AS lowest"))
    relinked = salted_join(links, min_neighbours, "node", spread_by="component")
    return relinked.selectExpr(
        "IF(component = lowest, node, component) AS node", "lowest AS component"
    )


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = links.selectExpr(
        "stack(2, node, true, component, false) AS (node, points)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.expr("bool_or(points) AS points"), F.expr("count(*) AS degree")
    )
    return degrees.where("points AND degree > 1").isEmpty()
