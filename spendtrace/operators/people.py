"""Identity resolution of records into people or households, and cross-device attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    to_json,
    when,
    xxhash64,
)

from spendtrace.functions.channels import ChannelRules
from spendtrace.operators.components import EDGES_PER_TASK, connected_components
from spendtrace.operators.identity import BUYER_RECORD_TYPES, CONTACT, LEAD_RECORD_TYPES
from spendtrace.operators.joins import lookup_join, union_by_name
from spendtrace.operators.matching import BUYER_KEY, LEDGER, UPLOAD
from spendtrace.operators.sessions import RecencyEncoder, extract_touches
from spendtrace.operators.touches import attach_latest_touch_rank
from spendtrace.sources.scratch import materialize

CLUSTER_KEY = ("cluster_id", "tenant_id")


def resolve_identities(
    record_keys: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `(tenant_id, kind, name, cluster_id)` for each record and key from `identity.extract_record_keys`.

    Records and keys form a bipartite graph, so a key shared by many records adds only one edge per record.
    Most records have several keys while few keys have several records, so edges are co-located by record.
    """
    edges = record_keys.selectExpr(
        "tenant_id",
        "concat(record_type, ':', record_id) AS neighbour",
        "concat(key_type, ':', match_key) AS node",
    )
    return connected_components(edges, edges_per_task).selectExpr(
        "tenant_id",
        "substring_index(node, ':', 1) AS kind",
        "substring(node, instr(node, ':') + 1) AS name",
        "component AS cluster_id",
    )


def get_record_clusters(resolved: DataFrame) -> DataFrame:
    """Return each record with its cluster id and the cluster's total and buyer record counts."""
    records = resolved.filter(col("kind").isin(*LEAD_RECORD_TYPES, *BUYER_RECORD_TYPES))
    cluster_sizes = records.groupBy(*CLUSTER_KEY).agg(
        count("*").alias("cluster_size"),
        count_if(col("kind").isin(*BUYER_RECORD_TYPES)).alias("buyer_records"),
    )
    return lookup_join(records, cluster_sizes, CLUSTER_KEY, "inner").selectExpr(
        "tenant_id",
        "kind AS record_type",
        "name AS record_id",
        "cluster_id",
        "cluster_size",
        "buyer_records",
    )


def find_cross_device_touch(
    attributed: DataFrame, resolved: DataFrame, sessions: DataFrame, rules: ChannelRules
) -> DataFrame:
    """Return each conversion's count of `visitors` and the latest session of any of them as of the lead time.

    A conversion's visitors are its own visitor plus all visitors in its buyer's cluster.
    """
    visitors = resolved.filter("kind = 'visitor'").selectExpr(
        *CLUSTER_KEY, "name AS client_id"
    )
    buyers = resolved.filter(col("kind").isin(*BUYER_RECORD_TYPES)).selectExpr(
        *CLUSTER_KEY,
        "name AS entity_id",
        f"IF(kind = '{CONTACT}', '{LEDGER}', '{UPLOAD}') AS path",
    )
    conversions = materialize(
        attributed.select(*BUYER_KEY, "client_id", "lead_utc").join(
            buyers, list(BUYER_KEY), "left"
        ),
        "clustered-conversions",
    )
    conversion_counts = conversions.groupBy(*CLUSTER_KEY).agg(
        count("*").alias("conversions")
    )
    devices = materialize(
        lookup_join(visitors, conversion_counts, CLUSTER_KEY, "inner"),
        "converting-devices",
    )
    touches = extract_touches(sessions, rules)
    recency = RecencyEncoder(rules)
    device_timelines = materialize(_assign_timelines(devices, touches), "device-routes")

    direct_lookups = conversions.withColumn("line", _visitor_timeline_key())
    visitor_timelines = (
        union_by_name(device_timelines, direct_lookups)
        .select("client_id", "line")
        .distinct()
    )
    lookups = union_by_name(
        direct_lookups,
        lookup_join(
            conversions,
            device_timelines.select(*CLUSTER_KEY, "line").distinct(),
            CLUSTER_KEY,
            "inner",
        ),
    )
    touch_ranks = attach_latest_touch_rank(
        materialize(lookups.select(*BUYER_KEY, "line", "lead_utc"), "device-questions"),
        lookup_join(touches, visitor_timelines, ["client_id"], "inner").drop(
            "client_id"
        ),
        recency,
        "line",
    )
    return (
        union_by_name(touch_ranks, _count_visitors(conversions, devices))
        .groupBy("path", "tenant_id", "entity_id")
        .agg(F.max("visitors").alias("visitors"), F.min("rank").alias("rank"))
        .withColumns(
            {"touch_time": recency.time("rank"), "touch": recency.channel("rank")}
        )
        .drop("rank")
    )


def _visitor_timeline_key() -> Column:
    return concat(lit("visitor:"), "client_id")


def _assign_timelines(devices: DataFrame, touches: DataFrame) -> DataFrame:
    """Assign each visitor in a cluster the timeline key (`line`) that joins its touches to the cluster's conversions.

    Either the visitor's touches are replicated to the cluster's timeline, or the conversions are replicated to
    the visitor's timeline, whichever produces fewer rows. This avoids replicating the touches of a bot that
    appears in a cluster of every tenant, or the conversions of a very large cluster to each of its visitors.
    """
    # Both strategies give the same result, so it is safe to join on a hash of the visitor id.
    # Each visitor has at most one row per tenant.
    touch_counts = touches.groupBy(xxhash64("client_id").alias("mark")).agg(
        count("*").alias("touches")
    )
    with_touch_counts = devices.withColumn("mark", xxhash64("client_id")).join(
        touch_counts, "mark"
    )
    timeline_key = when(
        expr("touches <= conversions"), to_json(array(*CLUSTER_KEY))
    ).otherwise(_visitor_timeline_key())
    return with_touch_counts.select(
        *CLUSTER_KEY, "client_id", timeline_key.alias("line")
    )


def _count_visitors(conversions: DataFrame, devices: DataFrame) -> DataFrame:
    device_counts = devices.groupBy(*CLUSTER_KEY).agg(count("*").alias("devices"))
    members = devices.withColumn("is_member", lit(True))
    return lookup_join(
        lookup_join(conversions, device_counts, CLUSTER_KEY),
        members,
        ["client_id", *CLUSTER_KEY],
    ).selectExpr(
        *BUYER_KEY,
        "coalesce(devices, 0) + IF(client_id IS NOT NULL AND is_member IS NULL, 1, 0) AS visitors",
    )
