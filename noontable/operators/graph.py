"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long chains shorten
geometrically and the number of edges never grows. Neighbourhoods are aggregated with `min` and joined
back, so a giant component is never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noontable.operators.skew import lookup_join
from noontable.sources.scratch import IterationCheckpointer


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label the nodes of a two-column edge list with the smallest node of their component.

    Returns (`node`, `component`) for every node except each component's root (its smallest node).
    """
    edges = (
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        .distinct()
    )
    checkpointer = IterationCheckpointer(edge_list.sparkSession)
    while True:
        edges = checkpointer.materialize(edges)
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component")
        edges = _small_star(_large_star(edges))


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined_edges = lookup_join(edges, grandparents, "parent", "left")
    return joined_edges.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    return (
        lookup_join(edges, _get_min_parents(edges), "node")
        .selectExpr("if(parent = lowest, node, parent) AS node", "lowest AS parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that has a parent has no other edge."""
    return (
        edges.selectExpr(
            "stack(2, node, true, parent, false) AS (endpoint, has_parent)"
        )
        .groupBy("endpoint")
        .agg(F.expr("bool_or(has_parent) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
