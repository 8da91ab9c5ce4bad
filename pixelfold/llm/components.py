"""Connected components by alternating small-star and large-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelfold.operators.joins import join_small_table
from pixelfold.runtime import IterativeMaterialiser


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has degree one."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node AS id, true AS upper), struct(root AS id, false AS upper)))"
    )
    return (
        endpoints.groupBy("id")
        .agg(F.expr("bool_or(upper) AND count(*) > 1 AS busy"))
        .filter("busy")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the lowest node of its component as ``root``. The lowest node itself gets no row.

    Each input edge must link a ``node`` to a lower ``root``. The number of iterations is logarithmic in the component
    size. Each step's output replaces the previous one in the shared directory, and salting handles the skew caused by
    high-degree nodes.
    """
    materialiser = IterativeMaterialiser()
    edges = materialiser.store(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        joined_df = join_small_table(edges, _min_neighbours(edges), ["node"])
        edges = materialiser.store(
            joined_df.selectExpr(
                "if(root = lowest, node, root) AS node", "lowest AS root"
            ).distinct()
        )
        joined_df = join_small_table(
            edges,
            _min_neighbours(edges).withColumnRenamed("node", "root"),
            ["root"],
            "left",
        )
        edges = materialiser.store(
            joined_df.selectExpr("node", "coalesce(lowest, root) AS root").distinct()
        )
    return edges
