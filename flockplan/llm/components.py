"""Distributed connected components, computed entirely with DataFrames."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockplan.llm.frames import BROADCAST_KEYS, materialize_to_parquet

_LINKS_PER_TASK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each non-root node. A component's root is its smallest node and serves as its ID.

    Each iteration points nodes at their smallest neighbour, flattens the resulting trees by pointer jumping and
    contracts them to their roots, then repeats on the edges between different trees. Both loops take a
    logarithmic number of iterations, and every iteration is materialized.

    Args:
        edges: Materialized undirected edges with bigint node columns ``a`` and ``b``. Duplicates are allowed.
    """
    n_edges = edges.count()
    n_partitions = max(
        math.ceil(n_edges / _LINKS_PER_TASK),
        edges.sparkSession.sparkContext.defaultParallelism,
    )

    def materialize(df: DataFrame) -> DataFrame:
        # A checkpoint would retain the optimizer's size estimate, which is squared by every self-join.
        return materialize_to_parquet(df.coalesce(n_partitions), "components")

    def replace_with_parent(
        df: DataFrame, column: str, parents: DataFrame
    ) -> DataFrame:
        # The edge count bounds the number of parent pointers. In a shuffle join, AQE handles skew from hot nodes.
        targets = parents.select(
            F.col("node").alias(column), F.col("component").alias("target")
        )
        joined = df.join(
            F.broadcast(targets) if n_edges <= BROADCAST_KEYS else targets,
            column,
            "left",
        )
        return joined.withColumns(
            {column: F.coalesce("target", column), "moved": F.isnotnull("target")}
        ).drop("target")

    components = edges.selectExpr("a AS node", "b AS component").limit(0)
    edges = edges.filter("a != b")
    while not edges.isEmpty():
        new_parents = edges.groupBy(F.greatest("a", "b").alias("node")).agg(
            F.min(F.least("a", "b")).alias("component")
        )
        parents = materialize(new_parents.unionByName(components))
        while (
            not (
                parents := materialize(
                    replace_with_parent(parents, "component", parents)
                )
            )
            .filter("moved")
            .isEmpty()
        ):
            pass
        components = parents.select("node", "component")
        contracted = replace_with_parent(
            replace_with_parent(edges, "a", components), "b", components
        ).filter("a != b")
        edges = materialize(contracted.select("a", "b").distinct())
    return components
