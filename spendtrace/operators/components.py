"""Connected components of a graph whose edges never cross tenants.

Edges are range-partitioned evenly, regardless of tenant size, and each task runs union-find on bounded chunks of
them. A node that gets different roots in different chunks links those roots, producing a contracted graph that is
processed recursively until no edges remain. Roots are chosen by hash, so every iteration removes a constant
fraction of the nodes regardless of path length. A tenant that lies within one chunk is fully resolved there, and
its nodes are not shuffled again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, xxhash64

from spendtrace.operators.joins import lookup_join, union_by_name
from spendtrace.operators.ranking import sort_aggregate
from spendtrace.sources.scratch import materialize, release_tables

EDGES_PER_TASK = 500_000
NODE_KEY = ("node", "tenant_id")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `(tenant_id, node, component)` for every node in the edge list `(tenant_id, node, neighbour)`.

    A component's id is its node with the lowest hash, regardless of partitioning. The input must not contain nulls.
    Each task holds about `edges_per_task` edges at a time. The result only reads materialised tables, so it is cheap
    to reuse.
    """
    materialized_edges = materialize(edges, "edges", compression="zstd")
    components = _contract_edges(materialized_edges, edges_per_task)
    release_tables(materialized_edges)
    return components


def _contract_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, boundary_tenants in _chunk_edges(batches, edges_per_task):
            nodes = _union_find(chunk)
            yield nodes.append_column(
                "is_cut",
                pc.is_in(nodes["tenant_id"], pa.array(boundary_tenants, pa.string())),
            )

    # Edges that share a neighbour sort together, but a high-degree node's edges can still span many partitions.
    hash_columns = {
        f"{endpoint}_lot": xxhash64(endpoint) for endpoint in ("neighbour", "node")
    }
    range_keys = ("tenant_id", *hash_columns.values())
    sorted_edges = (
        edges.repartitionByRange(*range_keys)
        .withColumns(hash_columns)
        .sortWithinPartitions("tenant_id", *hash_columns)
    )
    labelled = sorted_edges.mapInArrow(
        label_partition,
        "tenant_id string, node string, component string, is_cut boolean",
    )
    local_labels = materialize(labelled, "components", compression="zstd")
    final_labels, boundary_labels = (
        local_labels.filter(condition).drop("is_cut")
        for condition in ("NOT is_cut", "is_cut")
    )

    # A node has one root for each chunk that it appears in.
    roots = expr(
        "sort_array(collect_list(struct(xxhash64(component), component))).component AS roots"
    )
    multi_root_nodes = materialize(
        sort_aggregate(boundary_labels, NODE_KEY, roots).filter("size(roots) > 1"),
        "disputed-nodes",
    )
    if multi_root_nodes.isEmpty():
        return local_labels.drop("is_cut")
    root_edges = multi_root_nodes.selectExpr(
        "tenant_id", "explode(roots) AS node", "roots[0] AS neighbour"
    )
    root_components = _contract_edges(
        root_edges.filter("node <> neighbour").distinct(), edges_per_task
    )
    deduplicated = union_by_name(
        lookup_join(boundary_labels, multi_root_nodes, NODE_KEY, "left_anti"),
        multi_root_nodes.selectExpr(*NODE_KEY, "roots[0] AS component"),
    )
    joined = lookup_join(
        deduplicated,
        root_components.toDF("tenant_id", "component", "merged"),
        ["component", "tenant_id"],
    )
    relabelled = joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )
    return union_by_name(
        final_labels, materialize(relabelled, "united-components", compression="zstd")
    )


def _chunk_edges(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield chunks of fewer than `2 * chunk_size` sorted edges, each with its tenants that may span other chunks.

    Chunks end on a tenant boundary where possible. A partition's first and last tenants may continue in other tasks.
    """
    buffer = []
    num_buffered = 0
    leading_tenants = None
    for batch_slice in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        leading_tenants = (
            [batch_slice["tenant_id"][0].as_py()]
            if leading_tenants is None
            else leading_tenants
        )
        buffer.append(batch_slice)
        num_buffered += len(batch_slice)
        while num_buffered >= chunk_size:
            edges = pa.concat_batches(buffer)
            last_tenant = edges["tenant_id"][-1].as_py()
            end = pc.index(edges["tenant_id"], last_tenant).as_py() or num_buffered
            trailing_tenants = [last_tenant] if end == num_buffered else []
            yield edges[:end], leading_tenants + trailing_tenants
            buffer = [edges[end:]]
            num_buffered = num_buffered - end
            leading_tenants = trailing_tenants
    if num_buffered:
        edges = pa.concat_batches(buffer)
        yield edges, [*leading_tenants, edges["tenant_id"][-1].as_py()]


def _union_find(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Index the nodes in hash order, then link higher roots to lower ones until no edge connects two trees."""
    node_ids, tenant_ids, hashes = (
        pa.concat_arrays([edges[src_column], edges[dst_column]])
        for src_column, dst_column in (
            ("node", "neighbour"),
            ("tenant_id", "tenant_id"),
            ("node_lot", "neighbour_lot"),
        )
    )
    node_codes, tenant_codes = (
        column.dictionary_encode().indices.to_numpy()
        for column in (node_ids, tenant_ids)
    )
    packed_keys = tenant_codes.astype(np.int64) << 32 | node_codes
    _, first_indices, inverse_indices = np.unique(
        packed_keys, return_index=True, return_inverse=True
    )
    hash_order = np.argsort(hashes.to_numpy()[first_indices])
    first_indices = first_indices[hash_order]
    endpoints = np.argsort(hash_order)[inverse_indices].reshape(2, -1)

    parent = np.arange(len(first_indices))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    columns = [
        tenant_ids.take(first_indices),
        node_ids.take(first_indices),
        node_ids.take(first_indices[parent]),
    ]
    return pa.record_batch(columns, ["tenant_id", "node", "component"])
