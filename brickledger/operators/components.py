"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of iterations is logarithmic in the path length, the edge count never grows, and a node's
neighbours are only aggregated to their minimum, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, nullif

from brickledger.functions.expressions import alias_columns
from brickledger.operators.joins import join_group_aggregates
from brickledger.sources.storage import materialize, scratch_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    with scratch_tables(edges.sparkSession, "components") as checkpoint:
        oriented_edges = checkpoint(_orient_edges(edges, *edges.columns))
        while not _has_converged(oriented_edges):
            oriented_edges = checkpoint(_small_star(_large_star(oriented_edges)))
        return materialize(oriented_edges.withColumnRenamed("neighbour", "root"))


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Orient edges from larger ``node`` to smaller ``neighbour``; drop self-loops and duplicates."""
    endpoints = alias_columns(
        node=greatest(src_col, dst_col), neighbour=least(src_col, dst_col)
    )
    return edges.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "neighbour")
    return join_group_aggregates(edges, min_neighbours, ["neighbour"], "left").select(
        "node", coalesce("least", "neighbour").alias("neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    rewired_edges = join_group_aggregates(
        edges, _min_neighbours(edges), ["node"]
    ).select(coalesce(nullif("neighbour", "least"), "node").alias("node"), "least")
    return _orient_edges(rewired_edges, "node", "least")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node points to at most one root and no root has an outgoing edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, neighbour, false) AS (node, outgoing)"
    )
    degrees = endpoints.groupBy("node").agg(
        *alias_columns(links=count("*"), points=bool_or("outgoing"))
    )
    return degrees.filter("points AND links > 1").isEmpty()
