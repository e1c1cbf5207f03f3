"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from gridlens.llm.tables import persist_to_scratch


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Given (`node`, `other`) edges, map each `node` to its `root`, the smallest node in its component.

    Root nodes are omitted. Large-star and small-star steps ("Connected Components in MapReduce and
    Beyond", Kiveris et al., 2014) alternate until the graph is a star forest, which takes a logarithmic number
    of iterations even on a path graph. A node's neighbours are only aggregated to their minimum, never collected.
    """
    edges = persist_to_scratch(_canonicalize_edges(input_edges), "edges")
    while not _is_star_forest(edges):
        large_star = edges.join(
            _find_min_neighbours(edges).withColumnRenamed("node", "other"),
            "other",
            "left",
        )
        edges = large_star.select("node", coalesce("lowest", "other").alias("other"))
        small_star = edges.join(_find_min_neighbours(edges), "node")
        source_node = when(col("other") == col("lowest"), col("node")).otherwise(
            col("other")
        )
        edges = persist_to_scratch(
            _canonicalize_edges(
                small_star.select(
                    source_node.alias("node"), col("lowest").alias("other")
                )
            ),
            "edges",
        )
    return edges.withColumnRenamed("other", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    oriented_edges = edges.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    return oriented_edges.filter(col("node") != col("other")).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("other", "node")).alias("points", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees.filter((col("points") == 1) & (col("degree") > 1)).count() == 0
