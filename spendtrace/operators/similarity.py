"""Similarity join for keys at an edit distance of one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    length,
    levenshtein,
    when,
    xxhash64,
)

from spendtrace.operators.identity import BUYER_RECORD_TYPES
from spendtrace.operators.joins import lookup_join, union_by_name
from spendtrace.operators.keys import MATCH_KEY_COLUMNS
from spendtrace.sources.scratch import materialize

PREFIX_LENGTH = 8
# With up to this many keys on a block's smaller side, comparing all pairs is cheaper than shuffling deletion variants.
CROWD = 64
_PAIR_COLUMNS = ("tenant_id", "key_type", "lead_key", "buyer_key")


def find_mistyped_keys(keys: DataFrame) -> DataFrame:
    """Pair each unmatched lead key with every buyer key of the same tenant and type at edit distance one.

    A single edit leaves either the prefix or the suffix unchanged, so these are used as blocking keys and only keys in
    the same block are compared. Skewed blocks are joined on deletion variants instead, which also finds every pair.

    Args:
        keys: Output of `identity.extract_record_keys`.

    Returns:
        `(tenant_id, key_type, lead_key, buyer_key, edit)`, where `edit` is the `insert`, `delete` or
        `replace` that turns the lead's key into the buyer's.
    """
    distinct_keys = keys.groupBy(*MATCH_KEY_COLUMNS).agg(
        bool_or(col("record_type").isin(*BUYER_RECORD_TYPES)).alias("of_buyer")
    )
    blocked_keys = _assign_blocks(materialize(distinct_keys, "distinct-keys"))
    block_sizes = blocked_keys.groupBy("block").agg(
        expr("least(count_if(of_buyer), count_if(NOT of_buyer)) AS fewer")
    )
    skewed_blocks = materialize(
        block_sizes.filter(col("fewer") > CROWD).select("block"), "crowded-blocks"
    )
    leads = _select_side(
        lookup_join(blocked_keys, skewed_blocks, ["block"], "left_anti"),
        "lead",
        "block",
    )
    candidates = leads.join(
        _select_side(blocked_keys, "buyer", "block").hint("merge"),
        ["block", "tenant_id", "key_type"],
    )
    if not skewed_blocks.isEmpty():
        skewed_keys = materialize(
            lookup_join(blocked_keys, skewed_blocks, ["block"], "left_semi").drop(
                "block"
            ),
            "crowded-keys",
        )
        candidates = union_by_name(candidates, _join_on_deletion_variants(skewed_keys))
    length_diff = length("buyer_key") - length("lead_key")
    edit_type = (
        when(length_diff > 0, "insert")
        .when(length_diff < 0, "delete")
        .otherwise("replace")
    )
    matches = candidates.filter(levenshtein("lead_key", "buyer_key", 1) == 1)
    return matches.select(*_PAIR_COLUMNS).distinct().withColumn("edit", edit_type)


def _assign_blocks(keys: DataFrame) -> DataFrame:
    """Assign each key one `block` per `part`: its prefix, its suffix, and its suffix if the prefix lost a character."""
    prefix_len = PREFIX_LENGTH
    parts_sql = f"array(left(match_key, {prefix_len}), substring(match_key, {prefix_len + 1}), substring(match_key, {prefix_len}))"
    exploded = keys.selectExpr("*", f"posexplode({parts_sql}) AS (part, block)")
    return exploded.withColumn(
        "block", expr("xxhash64(tenant_id, key_type, part = 0, block)")
    )


def _select_side(keys: DataFrame, side: str, *extra_cols: str) -> DataFrame:
    side_keys = keys.filter(col("of_buyer") == (side == "buyer"))
    return side_keys.selectExpr(
        "tenant_id", "key_type", f"match_key AS {side}_key", *extra_cols
    )


def _join_on_deletion_variants(skewed_keys: DataFrame) -> DataFrame:
    """Pair `_assign_blocks` keys that are equal after deleting a character from either, or the same position from both.

    This is equivalent to an edit distance of one. Variants are shuffled as hashes, so the caller must verify each pair.
    """
    skewed_keys = skewed_keys.withColumn("id", xxhash64(*MATCH_KEY_COLUMNS))
    candidates = (
        _generate_deletion_variants(skewed_keys.filter("NOT of_buyer"), "lead")
        .join(
            _generate_deletion_variants(skewed_keys.filter("of_buyer"), "buyer").hint(
                "merge"
            ),
            "variant",
        )
        .filter("lead_gap = buyer_gap OR lead_gap = 0 OR buyer_gap = 0")
        .select("lead_id", "buyer_id")
        .distinct()
    )
    leads, buyers = (
        _select_side(skewed_keys, side, f"id AS {side}_id")
        for side in ("lead", "buyer")
    )
    return (
        candidates.join(leads, "lead_id")
        .join(buyers, ["buyer_id", "tenant_id", "key_type"])
        .select(*_PAIR_COLUMNS)
    )


def _generate_deletion_variants(keys: DataFrame, side: str) -> DataFrame:
    """Emit each key unchanged (`gap` 0) and once per deleted character outside its `part` (1-based `gap`).

    The output is much larger than the size of the input suggests, so it must not be broadcast.
    """
    in_prefix_sql = f"gap BETWEEN 1 AND {PREFIX_LENGTH}"
    positions = keys.withColumn("gap", expr("explode(sequence(0, length(match_key)))"))
    variant_sql = "concat(left(match_key, gap - 1), substring(match_key, gap + 1))"
    return positions.filter(
        f"CASE part WHEN 0 THEN NOT ({in_prefix_sql}) WHEN 1 THEN {in_prefix_sql} ELSE gap = 0 END"
    ).selectExpr(
        f"xxhash64(tenant_id, key_type, {variant_sql}) AS variant",
        f"id AS {side}_id",
        f"gap AS {side}_gap",
    )
