"""Union-find over an edge list, using only DataFrame operations.

Each edge points from a node to a smaller one. In each iteration, a node keeps its smallest parent and attaches its
other parents to that one (union), and every pointer advances to its grandparent (path halving). At convergence, each
node points to the minimum of its connected component. Only minima are aggregated, so high-degree nodes add no overhead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count

from spendtrace.llm.frames import (
    aggregate_by_key,
    broadcast_if_small,
    materialize_compact,
)
from spendtrace.operators.joins import lookup_join
from spendtrace.sources.scratch import release_tables


def union_find(edges: DataFrame) -> DataFrame:
    """Return `(node, root)` for each non-root node of a two-column edge list. A component's root is its smallest node.

    Nodes may be of any orderable type. Duplicate edges, self-loops and edges with a null endpoint have no effect.
    """
    pointers = edges.toDF("one", "other").filter("one <> other")
    pointers = pointers.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent"
    )
    num_pointers = changed = pointers.count()
    while changed:
        previous = pointers
        pointers = materialize_compact(
            _run_path_halving_step(pointers.select("node", "parent"), num_pointers),
            "pointers",
        )
        release_tables(previous)
        num_pointers, changed = pointers.agg(count("*"), bool_or("moved")).first()
    return pointers.selectExpr("node", "parent AS root")


def _run_path_halving_step(pointers: DataFrame, num_pointers: int) -> DataFrame:
    min_parents = broadcast_if_small(
        aggregate_by_key(pointers, "node", F.min("parent").alias("lowest")),
        num_pointers,
    )
    merged = lookup_join(pointers, min_parents, ["node"]).selectExpr(
        "if(parent = lowest, node, parent) AS child",
        "lowest AS node",
        "parent <> lowest AS moved",
    )
    halved = lookup_join(merged, min_parents, ["node"]).selectExpr(
        "child AS node",
        "coalesce(lowest, node) AS parent",
        "moved OR lowest IS NOT NULL AS moved",
    )
    return halved.groupBy("node", "parent").agg(bool_or("moved").alias("moved"))
