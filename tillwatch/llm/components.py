"""Connected components by alternating large-star and small-star passes (Kiveris et al., 2014)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.runtime import materialize


def _explode_both_directions(src: str, dst: str) -> Column:
    pairs = [
        F.struct(F.col(a).alias("node"), F.col(b).alias("root"))
        for a, b in ((src, dst), (dst, src))
    ]
    return F.inline(F.array(*pairs))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour. Pre-aggregation and Spark's skew join splitting handle high-degree nodes."""
    min_neighbours = edges.groupBy(F.col("node").alias("hub")).agg(
        F.min("root").alias("least")
    )
    # A computed join key avoids reusing the aggregate's partitioning, which would prevent splitting skewed partitions.
    return edges.join(min_neighbours, F.bitwise_not("node") == F.bitwise_not("hub"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_neighbour(
        edges.select(_explode_both_directions("node", "root"))
    )
    larger_neighbours = neighbours.filter(F.col("root") > F.col("node"))
    return larger_neighbours.select(
        F.col("root").alias("node"), F.least("node", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    src_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        _with_min_neighbour(edges)
        .select(src_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    edges_by_node = edges.select(_explode_both_directions("node", "root")).groupBy(
        "node"
    )
    degrees = edges_by_node.agg(
        F.count("*").alias("degree"), F.min("root").alias("least")
    )
    return (
        degrees.filter((F.col("least") < F.col("node")) & (F.col("degree") > 1)).count()
        == 0
    )


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in `pairs` (left, right). A component's root is its smallest node.

    The number of passes is logarithmic in the component size, and each pass is checkpointed.
    """
    ordered = pairs.select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("root"),
    )
    edges = materialize(ordered.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges
