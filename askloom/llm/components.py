"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askloom.operators.skew import skew_join
from askloom.session import materialize_with_metrics
from askloom.sources.folders import write_version
from askloom.workspace import open_workspace


def _join_parent(
    df: DataFrame, join_key: str, forest: DataFrame, spread_by: str
) -> DataFrame:
    """Add the parent of the node in ``join_key`` as the ``above`` column, which is null for root nodes."""
    parents = forest.select(F.col("node").alias(join_key), F.col("root").alias("above"))
    return skew_join(df, parents, join_key, "left", spread_by=spread_by)


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Apply pointer jumping until every node points to its root. Each iteration halves the tree depth.

    Each iteration is written as a table in the shared workspace. A checkpoint would retain the plan's size
    estimate, which every self-join squares until it is large enough to stall query planning.
    """
    path = open_workspace(forest.sparkSession).path("forest")
    forest = write_version(forest, path)
    while True:
        with_grandparents = write_version(
            _join_parent(forest, "root", forest, "node"), path
        )
        if with_grandparents.filter(F.col("above").isNotNull()).isEmpty():
            return forest
        forest = with_grandparents.select(
            "node", F.coalesce("above", "root").alias("root")
        )


def _get_cross_tree_edges(edges: DataFrame, forest: DataFrame) -> DataFrame:
    for endpoint, other_endpoint in (("node", "other"), ("other", "node")):
        edges = _join_parent(edges, endpoint, forest, other_endpoint).select(
            F.coalesce("above", endpoint).alias(endpoint), other_endpoint
        )
    return edges


def connected_components(edges: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots have no row.

    ``edges`` has the columns ``node`` and ``other``. To update a previous result incrementally, pass it as
    ``known``, along with edges between its roots. Each iteration hooks every tree to its smallest neighbour and
    contracts the edges, which at least halves the number of connected trees every two iterations.
    """
    forest = (
        edges.select("node", F.col("other").alias("root")).limit(0)
        if known is None
        else known
    )
    while True:
        canonical_edges = edges.select(
            F.greatest("node", "other").alias("node"),
            F.least("node", "other").alias("other"),
        )
        edges, n_edges = materialize_with_metrics(
            canonical_edges.filter(F.col("node") != F.col("other")).distinct()
        )
        if not n_edges:
            return forest
        forest = _compress_paths(
            forest.unionByName(edges.groupBy("node").agg(F.min("other").alias("root")))
        )
        edges = _get_cross_tree_edges(edges, forest)
