"""Graph algorithms for traversing links between organisations to any depth.

Both algorithms iterate joins and aggregations until convergence. Each iteration is materialized to shared
storage, which truncates the lineage and limits recomputation after executor loss to one iteration.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.functions.names import column
from grantloom.operators.joins import lookup, semi_join
from grantloom.workspace import materialize, new_scratch_folder

# A BFS frontier with more nodes than this is shuffled instead of broadcast. Affects performance only.
MAX_BROADCAST_NODES = 10_000


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``, omitting the minimum nodes themselves.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). A path converges in a logarithmic number of iterations, the edge count
    never grows, and a node's neighbours are aggregated to their minimum rather than collected.
    Joins are salted to spread the edges of high-degree nodes across tasks.
    """
    endpoints = column(left), column(right)
    edges = links.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    edges = materialize(edges.where("high <> low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges), skewed_like=edges))
    return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum lower neighbour, if it has one."""
    joined = lookup(edges, _min_neighbours(edges), {"low": "high"}, skewed_like=edges)
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame, skewed_like: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum of those neighbours."""
    joined = lookup(edges, _min_neighbours(edges), ["high"], skewed_like=skewed_like)
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS tangled")
    )
    return node_flags.where("tangled").isEmpty()


def breadth_first_search(
    links: DataFrame, source: str, target: str, roots: DataFrame
) -> DataFrame:
    """Return every ``node`` reachable from the single-column DataFrame ``roots``.

    ``tier`` is the node's depth (fewest hops from a root), and ``parent`` is its minimum predecessor at the
    previous depth. Only the frontier is expanded, and only to unvisited nodes, so the search terminates on
    cycles and never enumerates paths. ``links`` is scanned once per level, so pass a materialized table.

    Only small frontiers are broadcast. The visited set is never broadcast, because it would pass through
    the driver again at every level.
    """
    edges = links.select(column(source).alias("parent"), column(target).alias("node"))
    new_nodes = roots.toDF("node").selectExpr(
        "node", "0 AS tier", "IF(false, node, NULL) AS parent"
    )
    visited_path = new_scratch_folder(links.sparkSession, "tiers")
    for depth in itertools.count():
        new_nodes.write.parquet(visited_path, mode="append")
        visited = links.sparkSession.read.schema(new_nodes.schema).parquet(visited_path)
        frontier = visited.where(f"tier = {depth}").select("node")
        frontier_size = frontier.count()
        if not frontier_size:
            return visited
        frontier = frontier.hint(
            "broadcast" if frontier_size <= MAX_BROADCAST_NODES else "merge"
        )
        neighbours = (
            semi_join(edges, frontier, {"parent": "node"})
            .groupBy("node")
            .agg(F.min("parent").alias("parent"))
        )
        unvisited = neighbours.join(visited.hint("merge"), "node", "left_anti")
        new_nodes = unvisited.selectExpr("node", f"{depth + 1} AS tier", "parent")
