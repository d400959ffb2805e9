"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in component size, which matters because roads form long chains.
In this module, every edge points from a ``node`` to a ``parent`` with a smaller ID.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.operators.joins import join_groups
from lanewise.sources.workspace import checkpoint


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if it has one."""
    grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    joined_df = join_groups(edges, grandparents, ["parent"], "left")
    return joined_df.select("node", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum parent, and link its other parents to that minimum."""
    return (
        join_groups(edges, _min_parent_per_node(edges), ["node"])
        .selectExpr("if(parent = smallest, node, parent) as node", "smallest as parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) as (id, has_parent)"
    )
    node_flags = endpoints.groupBy("id").agg(
        F.expr("any(has_parent) and count(*) > 1 as tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in the undirected ``links`` (``a``, ``b``) to its component's ``root``.

    The root is the smallest node in the component and has no row of its own.
    """
    directed_edges = links.filter("a != b").selectExpr(
        "greatest(a, b) as node", "least(a, b) as parent"
    )
    edges = checkpoint(directed_edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "root")
