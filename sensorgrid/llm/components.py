"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from sensorgrid.operators.lookup import Lookup
from sensorgrid.runtime import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component (``root``), given ``node``-``other`` edges.

    Roots themselves are omitted. The edge count never grows, and the number of iterations is logarithmic in the length
    of the longest path. No step collects a node's adjacency list, so high-degree nodes do not cause skew.
    """
    oriented = input_edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("root")
    )
    edges = materialize(oriented.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that each node has at most one root and that no root has a root of its own."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("is_root", "end"))
    role_counts = endpoints.groupBy("end").agg(
        (F.sum(1 - col("is_root")) + F.max("is_root")).alias("roles")
    )
    return role_counts.filter(col("roles") > 1).count() == 0


def _build_min_root_lookup(edges: DataFrame, join_key: str) -> Lookup:
    return Lookup.of(
        edges.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("smallest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    with_min_root = _build_min_root_lookup(edges, "root").attach(
        edges, ["root"], "left"
    )
    return with_min_root.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_root = _build_min_root_lookup(edges, "node").attach(edges, ["node"])
    node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return with_min_root.select(
        node.alias("node"), col("smallest").alias("root")
    ).distinct()
