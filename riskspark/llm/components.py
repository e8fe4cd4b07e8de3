"""Connected components of a document graph, computed with DataFrame joins only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from riskspark.llm.frames import broadcast_if_fits
from riskspark.workspace import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the smallest reachable id) for every node that can reach a smaller id.

    ``pairs`` is an edge list with two id columns. In each iteration, a node's parent is its smallest neighbour with a
    lower id. The edge to the parent is redirected to the grandparent (pointer jumping), and every other edge moves to
    the parents of its endpoints. This halves path lengths without ever collecting an adjacency list. Each iteration
    is materialized, so losing an executor costs at most that iteration.
    """
    edges = materialize(_orient_edges(pairs, *map(col, pairs.columns)))
    while True:
        endpoints = array(
            *(struct(col(endpoint).alias("node")) for endpoint in ("high", "low"))
        )
        nodes = materialize(
            edges.select("low", inline(endpoints))
            .groupBy("node")
            .agg(F.min("low").alias("parent"), count("*").alias("degree"))
            .filter("parent < node")
        )
        if nodes.filter("degree > 1").count() == 0:
            return edges.toDF("doc_id", "component_id")
        parents = broadcast_if_fits(nodes.select("node", "parent"))
        edges_with_parents = edges.join(
            parents.toDF("high", "high_parent"), "high"
        ).join(parents.toDF("low", "low_parent"), "low", "left")
        new_src = when(col("low") == col("high_parent"), col("high")).otherwise(
            col("high_parent")
        )
        edges = materialize(
            _orient_edges(edges_with_parents, new_src, coalesce("low_parent", "low"))
        )


def _orient_edges(pairs: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = pairs.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
    return edges.filter("high > low").distinct()
