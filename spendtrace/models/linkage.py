"""Probabilistic record linkage of buyers to leads, using the Fellegi-Sunter model.

A *blocking key* (the `clue` column) is a phone's last eight digits, a lower-cased email with up to one typo, or an
email's local part. Each buyer is compared with the *senders*, the distinct (phone, email) pairs among the leads,
that share a blocking key with it. The number of enquiries from a sender does not affect the result.

The match weight of each comparison level is learned without labels, by expectation-maximisation over all of a
tenant's buyer-sender pairs. Pairs that share no blocking key are counted but never generated. A key shared by several
people is equally likely to identify any of them, which lowers the weight of a pair that matches on that key alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    datediff,
    expr,
    greatest,
    isnull,
    lag,
    lit,
    log2,
    map_from_arrays,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from spendtrace.functions.dates import to_local_date
from spendtrace.functions.phones import normalize_form_phone
from spendtrace.functions.text import identity_email
from spendtrace.operators import identity, keys
from spendtrace.operators.joins import lookup_join, union_by_name
from spendtrace.operators.matching import BUYER_KEY, LEDGER, UPLOAD
from spendtrace.operators.ranking import first_per_group
from spendtrace.operators.similarity import find_mistyped_keys
from spendtrace.settings import Settings
from spendtrace.sources import Sources
from spendtrace.sources.scratch import materialize

LEAD_COLUMNS = ("lead_utc", "lead_type", "lead_id")
SENDER_KEY = ("sender", "tenant_id")
BLOCKING_KEY = ("clue", "tenant_id", "clue_type")
_BUYER_VALUE_COLUMNS = ("entity_id", "path", "value")
LOCAL_DIGITS = 8
MATCH_WINDOW_DAYS = 45
# Maximum number of senders and buyers per block to collect into one row. Larger blocks are paired with joins.
GATHERED_HOLDERS = 1024

# Comparison levels for each field, strongest first. The level is null if either side lacks the field.
COMPARISON_LEVELS = {
    "phone_agreement": ("same", "same_local_number", "different"),
    "email_agreement": ("same", "one_typo", "same_name", "different"),
    "date_agreement": ("soon_after", "long_after", "before"),
}


class MatchWeights(NamedTuple):
    """Prior base-2 log odds that a random pair is a match, and the additive weight of each field's levels."""

    prior: float
    levels: Mapping[str, Mapping[str, float]]


class PairCounts(NamedTuple):
    """Pair counts: total, with phones or emails on both sides, with a sale after a lead, and within the match window."""

    pairs: float
    with_phones: float
    with_emails: float
    after: float
    soon_after: float


def buyer_values(
    sources: Sources, sightings: DataFrame, settings: Settings
) -> DataFrame:
    """Return each normalised phone or email `value` of the `matching.buyer_sightings` with an id and a sale date.

    The result is not deduplicated.
    """

    def read_values(
        table: str, path: str, id_column: str, key_type: str, fields: Sequence[str]
    ) -> DataFrame:
        unpivoted = keys.unpivot_non_null_fields(
            identity.read_with_tenant_id(sources, table),
            [id_column, "tenant_id"],
            fields,
        )
        normalized = (
            normalize_form_phone("value", settings.phone_plan)
            if key_type == "phone"
            else identity_email("value")
        )
        projected = unpivoted.select(
            id_column, "tenant_id", lit(path), lit(key_type), normalized
        )
        return projected.toDF(*BUYER_KEY, "key_type", "value")

    all_values = union_by_name(
        read_values(
            "contact_phones", LEDGER, "contact_id", "phone", keys.CONTACT_PHONE_COLUMNS
        ),
        read_values("contacts", LEDGER, "contact_id", "email", ["email"]),
        read_values(
            "uploaded_sales", UPLOAD, "sale_id", "phone", keys.SALE_PHONE_COLUMNS
        ),
        read_values(
            "uploaded_sales", UPLOAD, "sale_id", "email", keys.SALE_EMAIL_COLUMNS
        ),
    )
    buyers_with_sale = sightings.filter("first_sale_date IS NOT NULL").select(
        *BUYER_KEY
    )
    return lookup_join(
        all_values.filter("value <> ''"), buyers_with_sale, BUYER_KEY, "left_semi"
    )


def lead_records(sources: Sources, settings: Settings) -> DataFrame:
    """Return the rows of every form and call with an id and a valid match key, using each lead's earliest `lead_utc`."""
    record_key = ("lead_id", "tenant_id", "lead_type")
    leads = union_by_name(
        identity.read_with_tenant_id(sources, "web_forms").withColumn(
            "lead_type", lit(identity.FORM)
        ),
        identity.read_with_tenant_id(sources, "phone_calls").withColumn(
            "lead_type", lit(identity.CALL)
        ),
    )
    normalizers = identity.get_key_normalizers(settings.phone_plan)
    any_key = concat_ws(
        "",
        normalizers["phone"]("caller"),
        normalizers["email"]("email"),
        normalizers["visitor"]("client_id"),
    )
    summaries = leads.groupBy(*record_key).agg(
        F.min("lead_utc").alias("lead_utc"), bool_or(any_key != "").alias("has_key")
    )
    return lookup_join(
        leads.selectExpr(*record_key, "caller AS phone", "email"),
        summaries.filter("has_key"),
        record_key,
        "inner",
    )


def get_daily_enquiries(records: DataFrame, settings: Settings) -> DataFrame:
    """Return the first lead per `SENDER_KEY` and local `day`, with the `previous_day` on which the sender enquired."""
    sender = struct(
        normalize_form_phone("phone", settings.phone_plan).alias("phone"),
        identity_email("email").alias("email"),
    )
    keyed = records.dropna(subset=["tenant_id", "lead_utc"]).withColumns(
        {"sender": sender, "day": to_local_date("lead_utc", settings.time_zone)}
    )
    daily_leads = first_per_group(keyed, [*SENDER_KEY, "day"], LEAD_COLUMNS)
    return daily_leads.withColumn(
        "previous_day", lag("day").over(Window.partitionBy(*SENDER_KEY).orderBy("day"))
    )


def summarize_buyers(values: DataFrame, sightings: DataFrame) -> DataFrame:
    """Aggregate `buyer_values` to one row per buyer, with its earliest `sale_date` and an `exact` match flag."""
    contact_flags = values.groupBy(*BUYER_KEY).agg(
        expr(
            f"bool_or(key_type = 'phone' AND {_is_valid_phone('value')}) AS has_phone"
        ),
        expr("bool_or(key_type = 'email') AS has_email"),
    )
    return contact_flags.join(
        sightings.selectExpr(
            *BUYER_KEY, "matched AS exact", "first_sale_date AS sale_date"
        ),
        list(BUYER_KEY),
    )


def compare_candidate_pairs(
    values: DataFrame, buyers: DataFrame, enquiries: DataFrame, min_probability: float
) -> DataFrame:
    """Return candidate buyer-sender pairs with their `COMPARISON_LEVELS` and the number of equally likely `people`.

    Each pair uses the sender's first lead in the `MATCH_WINDOW_DAYS` up to the sale, falling back to their first
    lead overall. All three input DataFrames should be materialised.
    """
    pairs = lookup_join(
        _generate_candidate_pairs(values, enquiries, min_probability),
        buyers,
        BUYER_KEY,
        "inner",
    )
    days_to_sale = datediff("sale_date", "day")
    window_start = f"date_sub(sale_date, {MATCH_WINDOW_DAYS})"
    is_first_lead = f"previous_day IS NULL OR previous_day < {window_start} AND day BETWEEN {window_start} AND sale_date"
    leads_by_pair = lookup_join(
        pairs, enquiries, SENDER_KEY, "inner", is_first_lead
    ).groupBy(pairs.columns)
    with_lead = leads_by_pair.agg(
        F.max(struct("day", *LEAD_COLUMNS)).alias("lead")
    ).select(*pairs.columns, "lead.*")
    both_have_phone = expr(f"has_phone AND {_is_valid_phone('sender.phone')}")
    both_have_email = expr("has_email AND sender.email IS NOT NULL")
    levels = (
        _first_matching_level(
            "phone_agreement", col("same_phone"), col("by_number"), both_have_phone
        ),
        _first_matching_level(
            "email_agreement",
            col("same_email"),
            col("by_email"),
            col("by_name"),
            both_have_email,
        ),
        _first_matching_level(
            "date_agreement",
            days_to_sale.between(0, MATCH_WINDOW_DAYS),
            days_to_sale > MATCH_WINDOW_DAYS,
            days_to_sale < 0,
        ),
    )
    return with_lead.select(*BUYER_KEY, *LEAD_COLUMNS, "exact", "people", *levels)


def count_pairs(buyers: DataFrame, enquiries: DataFrame) -> PairCounts:
    """Count all buyer-sender pairs within each tenant, using daily running totals instead of a cross join."""
    # A sender is recent for `MATCH_WINDOW_DAYS` after each lead. Overlapping intervals are trimmed to avoid double counting.
    expiry_days = MATCH_WINDOW_DAYS + 1
    interval_deltas = f"stack(2, greatest(day, date_add(previous_day, {expiry_days})), 1, date_add(day, {expiry_days}), -1) AS (day, recent)"
    has_phone = _is_valid_phone("sender.phone")
    sender_exprs = (
        f"int({has_phone}) AS phones",
        "int(sender.email IS NOT NULL) AS emails",
        "1 AS senders",
    )
    buyer_exprs = (
        "sale_date AS day",
        "int(has_phone) AS phone_buyers",
        "int(has_email) AS email_buyers",
        "1 AS buyers",
    )
    events = union_by_name(
        enquiries.selectExpr("tenant_id", interval_deltas),
        enquiries.filter("previous_day IS NULL").selectExpr(
            "tenant_id", "day", *sender_exprs
        ),
        buyers.selectExpr("tenant_id", *buyer_exprs),
    )
    daily_totals = events.groupBy("tenant_id", "day").agg(
        *(F.sum(name).alias(name) for name in events.columns[2:])
    )
    tenant_window = "OVER (PARTITION BY tenant_id)"
    running_window = "OVER (PARTITION BY tenant_id ORDER BY day)"
    daily_pair_counts = daily_totals.selectExpr(
        f"double(buyers) * sum(senders) {tenant_window} AS pairs",
        f"double(phone_buyers) * sum(phones) {tenant_window} AS with_phones",
        f"double(email_buyers) * sum(emails) {tenant_window} AS with_emails",
        f"double(buyers) * sum(senders) {running_window} AS after",
        f"double(buyers) * sum(recent) {running_window} AS soon_after",
    )
    return PairCounts(
        *(
            total or 0.0
            for total in daily_pair_counts.groupBy().sum(*PairCounts._fields).first()
        )
    )


def fit_match_weights(
    comparisons: DataFrame, counts: PairCounts, iterations: int = 200
) -> MatchWeights:
    """Fit match weights from EM estimates of the m and u probabilities, assuming conditionally independent fields."""
    patterns = sorted(
        comparisons.groupBy(*COMPARISON_LEVELS).count().collect(), key=str
    )
    pattern_counts = np.array([pattern["count"] for pattern in patterns], float)
    one_hot = {
        field: _one_hot_encode([pattern[field] for pattern in patterns], levels)
        for field, levels in COMPARISON_LEVELS.items()
    }
    totals = {
        "date_agreement": np.diff([0, counts.soon_after, counts.after, counts.pairs])
    }
    for field, comparable_count in (
        ("phone_agreement", counts.with_phones),
        ("email_agreement", counts.with_emails),
    ):
        agreement_counts = pattern_counts @ one_hot[field][:, :-1]
        totals[field] = np.append(
            agreement_counts, comparable_count - agreement_counts.sum()
        )

    # Initialise EM by treating pairs in the top two phone or email levels as likely matches.
    match_prob = 0.9 * np.hstack(
        [one_hot["phone_agreement"][:, :2], one_hot["email_agreement"][:, :2]]
    ).any(axis=1)
    for _ in range(iterations):
        expected_matches = pattern_counts * match_prob
        prior = np.log2(
            (expected_matches.sum() + 0.5)
            / (counts.pairs - expected_matches.sum() + 0.5)
        )
        m_counts = {
            field: expected_matches @ indicators
            for field, indicators in one_hot.items()
        }
        weights = {
            field: np.log2(
                _smoothed_proportions(m_counts[field])
                / _smoothed_proportions(totals[field] - m_counts[field])
            )
            for field in COMPARISON_LEVELS
        }
        match_prob = 1 / (
            1
            + np.exp2(
                -prior
                - sum(one_hot[field] @ weights[field] for field in COMPARISON_LEVELS)
            )
        )
    return MatchWeights(
        float(prior),
        {
            field: dict(zip(COMPARISON_LEVELS[field], weights[field].tolist()))
            for field in COMPARISON_LEVELS
        },
    )


def predict_links(
    sightings: DataFrame,
    comparisons: DataFrame,
    weights: MatchWeights,
    min_probability: float,
) -> DataFrame:
    """Link each buyer that has an id but no exact match to its most probable lead on or before the sale date.

    Ties go to the earliest lead. The lead and its `probability` are null if no candidate reaches `min_probability`.
    """
    field_weights = (
        try_element_at(
            map_from_arrays(
                lit(list(level_weights)), lit(list(level_weights.values()))
            ),
            col(field),
        )
        for field, level_weights in weights.levels.items()
    )
    raw_weight = sum(coalesce(field_weight, lit(0.0)) for field_weight in field_weights)
    # Adjust for shared keys: the buyer matches this person, nobody, or with equal odds anyone else with the same key.
    adjusted_weight = raw_weight - log2(
        1 + (col("people") - 1) * F.pow(2.0, weights.prior + raw_weight)
    )
    probability = 1 / (1 + F.pow(0.5, weights.prior + adjusted_weight))
    links = (
        comparisons.filter("NOT exact AND date_agreement <> 'before'")
        .withColumns({"probability": probability, "doubt": -adjusted_weight})
        .filter(col("probability") >= min_probability)
    )
    best_links = first_per_group(
        links, BUYER_KEY, ["doubt", *LEAD_COLUMNS, "probability"]
    )
    unmatched = sightings.filter("NOT matched AND entity_id IS NOT NULL")
    return unmatched.join(best_links, list(BUYER_KEY), "left").selectExpr(
        "tenant_id",
        "path",
        "entity_id",
        "first_sale_date AS sale_date",
        "lead_type",
        "lead_id",
        "probability",
    )


def _is_valid_phone(phone: str) -> str:
    """Build a SQL predicate that a normalised phone is long enough and its local number is not one repeated digit."""
    return f"length({phone}) >= {LOCAL_DIGITS} AND NOT endswith({phone}, repeat(right({phone}, 1), {LOCAL_DIGITS}))"


def _first_matching_level(field: str, *conditions: Column) -> Column:
    """Return the field's first comparison level whose condition is true, or null."""
    return coalesce(
        *(
            when(condition, level)
            for condition, level in zip(
                conditions, COMPARISON_LEVELS[field], strict=True
            )
        )
    ).alias(field)


def _explode_blocking_keys(rows: DataFrame, phone: str, email: str) -> DataFrame:
    """Explode to one row per `(clue_type, clue)`, given SQL expressions for the normalised phone and email."""
    blocking_keys_sql = (
        f"stack(3, 'number', IF({_is_valid_phone(phone)}, right({phone}, {LOCAL_DIGITS}), NULL), "
        f"'email', {email}, 'name', substring_index({email}, '@', 1)) AS (clue_type, clue)"
    )
    return rows.selectExpr("*", blocking_keys_sql).filter("clue <> ''")


def _generate_candidate_pairs(
    values: DataFrame, enquiries: DataFrame, min_probability: float
) -> DataFrame:
    """Return `BUYER_KEY`, `sender` and agreement flags for every pair that could reach `min_probability`.

    A pair that matches only on a key shared by n people has a probability below 1 / n, so ambiguous blocks need not
    be fully paired. Pairs that agree on both phone and email are joined on whichever of the sender's keys is rarer.
    """
    senders = enquiries.filter("previous_day IS NULL").select(*SENDER_KEY)
    block_members = union_by_name(
        _explode_blocking_keys(senders, "sender.phone", "sender.email"),
        _build_buyer_blocking_keys(values, senders),
    )
    blocked = materialize(
        _pair_within_blocks(block_members, min_probability),
        "clue-meetings",
        compression="zstd",
    )
    ambiguous_buyers = (
        blocked.filter("sender IS NULL")
        .select(*BLOCKING_KEY, *_BUYER_VALUE_COLUMNS)
        .distinct()
    )
    most_shared_key_type = "first(clue_type) OVER (PARTITION BY sender, tenant_id ORDER BY people DESC, clue_type)"
    is_rarer = (
        f"(clue_type = 'number') <> ({most_shared_key_type} = 'number') AS is_rarer"
    )
    ambiguous_senders = materialize(
        blocked.filter("path IS NULL").selectExpr(
            *BLOCKING_KEY, "sender", "people", is_rarer
        ),
        "crowded-clues",
    )

    key_matches = union_by_name(
        blocked.filter("clue IS NULL"),
        lookup_join(
            ambiguous_buyers,
            ambiguous_senders.filter("is_rarer"),
            BLOCKING_KEY,
            "inner",
        ),
    )
    pairs = materialize(
        _aggregate_per_pair(_add_agreement_flags(key_matches)), "met-pairs"
    )
    unchecked_keys = lookup_join(
        pairs.select(*BUYER_KEY, "sender"),
        ambiguous_senders.filter("NOT is_rarer"),
        SENDER_KEY,
        "inner",
    )
    candidates = _aggregate_per_pair(
        union_by_name(
            pairs,
            _add_agreement_flags(
                lookup_join(
                    unchecked_keys,
                    ambiguous_buyers,
                    [*BUYER_KEY, "clue_type", "clue"],
                    "inner",
                )
            ),
        )
    )
    return candidates.withColumn(
        "people", expr("IF(by_number AND by_email, 1, people)")
    )


def _pair_within_blocks(block_members: DataFrame, min_probability: float) -> DataFrame:
    """Pair the buyers and senders in each block, and count the block's `people`.

    Each input row has a `BLOCKING_KEY` and either a sender or the `_BUYER_VALUE_COLUMNS`. Members of ambiguous
    blocks are returned unpaired, and are the only rows with a non-null `clue`. All blocks except those with
    hot keys are counted and paired in a single shuffle.
    """
    hashed = block_members.withColumn("mark", xxhash64(*BLOCKING_KEY))
    hot_keys = (
        hashed.groupBy("mark")
        .count()
        .filter(col("count") > GATHERED_HOLDERS)
        .select("mark")
    )
    hot_keys = materialize(hot_keys, "busy-clues")
    is_selective = f"people * {min_probability} <= 1"
    small_block_pairs = _pair_by_aggregation(
        lookup_join(hashed, hot_keys, ["mark"], "left_anti").drop("mark"), is_selective
    )
    if hot_keys.isEmpty():
        return small_block_pairs
    hot_key_members = materialize(
        lookup_join(hashed, hot_keys, ["mark"], "left_semi").drop("mark"),
        "busy-holders",
    )
    return union_by_name(
        small_block_pairs, _pair_by_join(hot_key_members, is_selective)
    )


def _pair_by_aggregation(block_members: DataFrame, is_selective: str) -> DataFrame:
    """Implement `_pair_within_blocks` for blocks small enough to collect into a single row."""
    blocks = (
        block_members.repartition(*BLOCKING_KEY)
        .groupBy(*BLOCKING_KEY)
        .agg(
            collect_list("sender").alias("senders"),
            collect_list(when(isnull("sender"), struct(*_BUYER_VALUE_COLUMNS))).alias(
                "buyers"
            ),
        )
    )
    people_count = greatest(
        *(
            size(array_compact(array_distinct(f"senders.{name}")))
            for name in ("phone", "email")
        )
    )
    blocks_with_senders = blocks.filter("size(senders) > 0").withColumn(
        "people", people_count.cast("long")
    )
    explode_senders = (
        f"explode(IF({is_selective}, senders, array_append(senders, NULL))) AS sender"
    )
    explode_buyers = (
        f"explode(IF({is_selective} OR sender IS NULL, buyers, array(NULL))) AS buyer"
    )
    exploded = blocks_with_senders.selectExpr(
        *BLOCKING_KEY, "people", "buyers", explode_senders
    ).selectExpr(*BLOCKING_KEY, "people", "sender", explode_buyers)
    return exploded.selectExpr(
        f"IF({is_selective}, NULL, clue) AS clue",
        "clue_type",
        *SENDER_KEY,
        "people",
        "buyer.*",
    )


def _pair_by_join(block_members: DataFrame, is_selective: str) -> DataFrame:
    """Implement `_pair_within_blocks` for blocks of any size, using joins that can be spread across tasks."""
    senders = block_members.filter("sender IS NOT NULL").select(*BLOCKING_KEY, "sender")
    buyers = (
        block_members.filter("sender IS NULL")
        .select(*BLOCKING_KEY, *_BUYER_VALUE_COLUMNS)
        .distinct()
    )
    people_count = expr(
        "greatest(count(DISTINCT sender.phone), count(DISTINCT sender.email)) AS people"
    )
    counts = materialize(
        senders.groupBy(*BLOCKING_KEY).agg(people_count), "busy-people"
    )
    senders, buyers = (
        lookup_join(df, counts, BLOCKING_KEY, "inner") for df in (senders, buyers)
    )
    pairs = lookup_join(
        buyers.filter(is_selective).drop("people"),
        senders.filter(is_selective),
        BLOCKING_KEY,
        "inner",
    )
    return union_by_name(
        pairs.drop("clue"),
        union_by_name(senders, buyers).filter(f"NOT ({is_selective})"),
    )


def _add_agreement_flags(key_matches: DataFrame) -> DataFrame:
    """Derive exact-match and key-type flags for each blocking key that a buyer and a sender share."""
    exact_flags = (
        f"value = sender.{field} AS same_{field}" for field in ("phone", "email")
    )
    key_type_flags = (
        f"clue_type = '{key_type}' AS by_{key_type}"
        for key_type in ("number", "email", "name")
    )
    return key_matches.selectExpr(
        *BUYER_KEY, "sender", "people", *exact_flags, *key_type_flags
    )


def _aggregate_per_pair(agreements: DataFrame) -> DataFrame:
    flags = agreements.drop(*BUYER_KEY, "sender", "people").columns
    pairs = agreements.groupBy(*BUYER_KEY, "sender")
    return pairs.agg(
        *(bool_or(flag).alias(flag) for flag in flags), F.min("people").alias("people")
    )


def _build_buyer_blocking_keys(values: DataFrame, senders: DataFrame) -> DataFrame:
    """Return each buyer's blocking keys, including sender emails that are one typo away from a buyer email."""
    buyer_emails = values.filter("key_type = 'email'")
    all_emails = union_by_name(
        buyer_emails.selectExpr(
            "tenant_id", "value AS match_key", f"'{identity.SALE}' AS record_type"
        ),
        senders.selectExpr(
            "tenant_id",
            "sender.email AS match_key",
            f"'{identity.FORM}' AS record_type",
        ),
    )
    typos = find_mistyped_keys(
        all_emails.dropna().withColumn("key_type", lit("email"))
    ).selectExpr(
        "tenant_id", "buyer_key AS value", "'email' AS clue_type", "lead_key AS clue"
    )
    direct_keys = _explode_blocking_keys(
        values,
        "IF(key_type = 'phone', value, NULL)",
        "IF(key_type = 'email', value, NULL)",
    )
    typo_keys = materialize(
        lookup_join(buyer_emails, typos, ["value", "tenant_id"], "inner"),
        "misspelled-emails",
    )
    return union_by_name(direct_keys, typo_keys).select(
        *BUYER_KEY, "clue_type", "clue", "value"
    )


def _one_hot_encode(
    observed: Sequence[str | None], levels: Sequence[str]
) -> np.ndarray:
    return np.array(
        [[value == level for level in levels] for value in observed], float
    ).reshape(-1, len(levels))


def _smoothed_proportions(counts: np.ndarray) -> np.ndarray:
    return (counts + 0.5) / (counts + 0.5).sum()
