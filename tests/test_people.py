"""Check identity resolution and cross-device attribution against union-find and brute-force references."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from spendtrace import PhonePlan
from spendtrace.operators.components import connected_components
from spendtrace.operators.identity import extract_record_keys
from spendtrace.operators.people import resolve_identities
from spendtrace.plans.identity import cross_device_last_touch, identity_clusters
from spendtrace.session import clone_session
from spendtrace.sources import Sources
from tests.support import (
    assert_rows,
    shuffled_rows,
    run_reference_sql,
    to_tuples,
    written_tables,
)


@pytest.fixture(params=["messy", "sample"])
def data_dir(request, messy_dir, sample_dir):
    return messy_dir if request.param == "messy" else sample_dir("sf0.01")


def find_component_roots(edges):
    parent = {}

    def find(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for src, dst in edges:
        parent[find(src)] = find(dst)
    return {node: find(node) for node in parent}


def groups(labels):
    members = defaultdict(set)
    for node, label in labels.items():
        members[label].add(node)
    return set(map(frozenset, members.values()))


def compute_expected_clusters(data_dir):
    """Map every record and match key to its cluster root. Nodes are `(tenant, kind, name)` tuples."""
    keys = to_tuples(run_reference_sql(data_dir, "identity_keys"))
    return find_component_roots(
        ((tenant, kind, record), (tenant, key_type, key))
        for tenant, kind, record, key_type, key in keys
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(3)
    edges = [("large", f"chain{step}", f"chain{step + 1}") for step in range(300)]
    edges += [("large", f"leaf{leaf}", "hub") for leaf in range(200)]
    edges += [
        ("large", str(rng.randrange(300)), str(rng.randrange(300))) for _ in range(140)
    ]
    edges += [
        ("small", "hub", "chain0"),
        ("small", "hub", "chain0"),
        ("small", "alone", "alone"),
    ]
    edges_df = spark.createDataFrame(
        edges, "tenant_id string, node string, neighbour string"
    )

    components = to_tuples(
        connected_components(edges_df, edges_per_task=100).select(
            "tenant_id", "node", "component"
        )
    )

    expected = find_component_roots(
        ((tenant, node), (tenant, neighbour)) for tenant, node, neighbour in edges
    )
    assert len(components) == len(expected)
    assert groups(
        {(tenant, node): (tenant, label) for tenant, node, label in components}
    ) == groups(expected)


def test_only_tenants_split_across_partitions_are_reshuffled(spark):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    edges = [
        (f"T{tenant}", f"n{step}", f"n{step + 1}")
        for tenant in range(300)
        for step in range(7)
    ]
    edges += [("T150", f"leaf{leaf}", "n0") for leaf in range(250)]
    edges_df = session.createDataFrame(
        edges, "tenant_id string, node string, neighbour string"
    )

    with written_tables() as written_dfs:
        components_df = connected_components(edges_df, edges_per_task=100)

    expected = find_component_roots(
        ((tenant, node), (tenant, neighbour)) for tenant, node, neighbour in edges
    )
    assert components_df.count() == len(expected)
    assert groups(
        {
            (tenant, node): (tenant, label)
            for tenant, node, label in to_tuples(components_df)
        }
    ) == groups(expected)
    conflicts_df = next(df for df in written_dfs if "roots" in df.columns)
    assert (
        shuffled_rows(conflicts_df) < len(expected) / 4
        and shuffled_rows(components_df) == 0
    )


def test_clusters_and_ids_are_stable_when_tenant_spans_many_tasks(spark, messy_dir):
    keys_df = extract_record_keys(Sources.from_parquet(spark, messy_dir), PhonePlan())
    assert_rows(
        resolve_identities(keys_df, edges_per_task=150),
        to_tuples(resolve_identities(keys_df)),
    )


def test_identity_clusters(spark, data_dir):
    record_types = ("form", "call", "contact", "sale")
    records = {
        node: root
        for node, root in compute_expected_clusters(data_dir).items()
        if node[1] in record_types
    }
    rows = to_tuples(identity_clusters(spark, data_dir))

    assert len(rows) == len(records)
    assert groups({row[:3]: (row[0], row[3]) for row in rows}) == groups(records)
    expected_sizes = {
        record: (
            len(cluster),
            sum(kind in ("contact", "sale") for _, kind, _ in cluster),
        )
        for cluster in groups(records)
        for record in cluster
    }
    assert {row[:3]: row[4:] for row in rows} == expected_sizes


def test_cross_device_last_touch(spark, data_dir):
    clusters = compute_expected_clusters(data_dir)
    devices = defaultdict(set)
    sessions = defaultdict(list)
    for (_, kind, name), root in clusters.items():
        if kind == "visitor":
            devices[root].add(name)
    for visitor, time, _, channel in to_tuples(
        run_reference_sql(data_dir, "session_channels")
    ):
        if time:
            sessions[visitor].append((time, channel))

    expected = []
    for path, tenant, entity, client_id, _, lead_utc, *_ in to_tuples(
        run_reference_sql(data_dir, "attributed_conversions")
    ):
        record = tenant, "contact" if path == "ledger" else "sale", entity
        visitors = (devices[clusters.get(record)] | {client_id}) - {None}
        prior_touches = [
            (lead_utc - time, channel, time)
            for v in visitors
            for time, channel in sessions[v]
            if time <= lead_utc
        ]
        _, channel, time = min(prior_touches, default=(None, None, None))
        expected.append((path, tenant, entity, len(visitors), time, channel))
    assert_rows(cross_device_last_touch(spark, data_dir), expected)
