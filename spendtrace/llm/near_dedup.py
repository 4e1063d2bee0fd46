"""Near-duplicate document detection using the probability Jaccard similarity of word shingles.

Each text gets a `prob_minhash` signature map-side, with shingles weighted by frequency. Exact duplicates collapse
into one node. `banding` then finds and verifies candidate pairs, so only the candidates' texts are shuffled.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    isnull,
    monotonically_increasing_id,
    struct,
)

from spendtrace.llm.banding import (
    BITMAP_WORDS,
    LshBanding,
    find_candidates,
    text_node_id,
    cluster_candidates,
)
from spendtrace.llm.batches import chunk_slices, to_list_array, apply_chunked
from spendtrace.llm.frames import (
    broadcast_if_small,
    pack_row,
    materialize_compact,
    unpack_row,
    null_to_empty,
)
from spendtrace.llm.prob_minhash import (
    compute_parity_bitmaps,
    probability_jaccard,
    compute_signatures,
    extract_word_shingles,
)
from spendtrace.operators.joins import lookup_join

SHINGLE_WORDS = 5
# Recall is 99.994% for pairs exactly at the threshold.
DOCUMENT_BANDING = LshBanding(bands=25, rows=5, threshold=0.8)


def find_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = SHINGLE_WORDS,
    banding: LshBanding = DOCUMENT_BANDING,
) -> DataFrame:
    """Return `(id_column, class_id, class_size, kept)` for every row; other columns are ignored.

    A cluster is a connected component of similar pairs, and its `class_id` is its smallest id (nulls last).
    Exactly one row per cluster is marked `kept`, even if entire rows are duplicated. A text shorter than a shingle
    matches only texts with the same words, so null, empty and blank texts form one cluster. Texts are never
    truncated for comparison, and empty input produces an empty result.
    """
    clusters = _assign_clusters(
        docs.select(id_column, null_to_empty(text_column)), shingle, banding
    )
    return clusters.select(col("id").alias(id_column), "class_id", "class_size", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = SHINGLE_WORDS,
    banding: LshBanding = DOCUMENT_BANDING,
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as `kept`, with all their original columns."""
    clustered = _assign_clusters(
        docs.select(id_column, null_to_empty(text_column)), shingle, banding
    ).filter("class_size > 1")
    by_document = clustered.groupBy(struct("id", "node").alias("document"))
    keep_flags = by_document.agg(
        bool_or("kept").alias("once"), bool_and("kept").alias("untouched")
    )
    duplicates = materialize_compact(
        keep_flags.filter("NOT untouched").drop("untouched"), "surplus-documents"
    )
    document_key = struct(
        col(id_column).alias("id"),
        text_node_id(null_to_empty(text_column)).alias("node"),
    )
    marked = lookup_join(
        pack_row(docs, document=document_key),
        broadcast_if_small(duplicates),
        ["document"],
    )
    deduplicated = marked.filter("once IS NULL")
    if not duplicates.filter("once").isEmpty():
        deduplicated = deduplicated.union(
            marked.filter("once").dropDuplicates(["document"])
        )
    return unpack_row(deduplicated)


def similarity(one: Column, other: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """Compute the exact probability Jaccard similarity of two texts' word shingles."""

    def compute_similarities(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        scores = []
        for chunk in chunk_slices(left_texts):
            left, right = extract_word_shingles(
                left_texts[chunk], shingle
            ), extract_word_shingles(right_texts[chunk], shingle)
            scores += [
                probability_jaccard(left.of(row), right.of(row))
                for row in range(chunk.stop - chunk.start)
            ]
        return pa.array(scores, pa.float64())

    return arrow_udf(compute_similarities, "double")(
        null_to_empty(one), null_to_empty(other)
    )


def _weighted_shingles(text: Column, shingle: int) -> Column:
    def build_shingle_lists(texts: pa.Array) -> pa.ListArray:
        shingles = extract_word_shingles(texts, shingle)
        fields = [shingles.hashes.view(np.int64), shingles.weights]
        return to_list_array(
            shingles.offsets, pa.StructArray.from_arrays(fields, ["shingle", "weight"])
        )

    return apply_chunked(
        build_shingle_lists, "array<struct<shingle: bigint, weight: bigint>>", text
    )


def _assign_clusters(docs: DataFrame, shingle: int, banding: LshBanding) -> DataFrame:
    """Return `(id, node, class_id, class_size, kept)` for each `(id, text)` row."""
    banding = replace(banding, weighted=True)

    def compute_signatures_and_bitmaps(texts: pa.Array) -> pa.ListArray:
        shingles = extract_word_shingles(texts, shingle)
        values = np.hstack(
            [
                compute_signatures(shingles, banding.slots),
                compute_parity_bitmaps(shingles, BITMAP_WORDS),
            ]
        )
        return to_list_array(
            np.arange(len(texts) + 1) * values.shape[1], values.ravel().view(np.int64)
        )

    texts = docs.toDF("id", "text").withColumn("node", text_node_id("text"))
    bitmap = F.slice("numbers", banding.slots + 1, BITMAP_WORDS + 1)
    with_signatures = (
        texts.select(
            "id",
            "node",
            apply_chunked(
                compute_signatures_and_bitmaps, "array<bigint>", col("text")
            ).alias("numbers"),
        )
        .select(
            "*", *banding.summary([f"numbers[{slot}]" for slot in range(banding.slots)])
        )
        .withColumns(
            {
                "sketch": concat("sketch", bitmap),
                "serial": monotonically_increasing_id(),
            }
        )
    )
    signatures = materialize_compact(with_signatures.drop("numbers"), "signatures")
    nodes = materialize_compact(
        signatures.select("node", "buckets", "sketch").distinct(), "distinct-signatures"
    )
    candidates = find_candidates(nodes)
    candidate_texts = lookup_join(
        texts.select("node", "text"),
        broadcast_if_small(candidates.select("node")),
        ["node"],
        "left_semi",
    )
    verification_fns = partial(similarity, shingle=shingle), partial(
        _weighted_shingles, shingle=shingle
    )
    roots = cluster_candidates(candidates, candidate_texts, banding, *verification_fns)

    members = lookup_join(signatures, broadcast_if_small(roots), ["node"]).withColumn(
        "root", coalesce("root", "node")
    )
    first_row = F.min(struct(isnull("id"), "id", "serial"))
    clusters = members.groupBy("root").agg(
        first_row.alias("first"), count("*").alias("class_size")
    )
    return lookup_join(members, clusters, ["root"]).selectExpr(
        "id",
        "node",
        "first.id AS class_id",
        "class_size",
        "serial = first.serial AS kept",
    )
