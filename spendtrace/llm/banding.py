"""Cluster near-duplicate texts by LSH banding of their MinHash signatures, using only DataFrame operations.

Texts whose signatures match on an entire band share a bucket. The clusters are the same as if every pair in every
bucket were verified, but not all of those pairs are generated. The first pass compares each text with the most central
text in each of its buckets, which resolves nearly all of them. If a bucket still has several clusters, only the texts
outside its largest cluster continue: they are compared with a sample that grows each pass until it covers the bucket.

Texts generated from one template share buckets without being similar, which would require an all-pairs comparison.
These hot buckets ("crowds") are re-bucketed by each text's rarest shingles. This is the prefix filter used in exact
similarity joins, so no similar pair is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    expr,
    get,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from spendtrace.llm.frames import (
    aggregate_by_key,
    broadcast_if_small,
    prefilter_by_keys,
    materialize_compact,
)
from spendtrace.llm.union_find import union_find
from spendtrace.operators.joins import lookup_join, as_non_nullable, union_by_name

INITIAL_SAMPLE_SIZE = 16
SAMPLE_GROWTH = 256
TILE_ROWS = 1024
# Above roughly this many texts outside a bucket's largest cluster, prefix filtering is cheaper than pairwise comparison.
CROWD_SIZE = 2048
# Probability that the sketch filter rejects a pair whose similarity is exactly the threshold.
SKETCH_FALSE_NEGATIVE_RATE = 1e-5
BITMAP_WORDS = 32
_SLOTS_PER_WORD = 15


def text_node_id(text: Column | str) -> Column:
    """Hash a text to a 128-bit node id, so that exact duplicates map to the same node."""
    return struct(xxhash64(text).alias("high"), xxhash64(lit(1), text).alias("low"))


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters: split a signature into `bands` of `rows` slots to find pairs with similarity >= `threshold`.

    The metric is the Jaccard similarity of two shingle sets, or the probability Jaccard similarity if `weighted`.
    """

    bands: int
    rows: int
    threshold: float = 0.8
    weighted: bool = False

    @property
    def slots(self) -> int:
        return self.bands * self.rows

    @property
    def sketch_words(self) -> int:
        return math.ceil(self.slots / _SLOTS_PER_WORD)

    @property
    def recall(self) -> float:
        """Probability of finding a pair at the threshold, assuming independent slots. Higher for more similar pairs."""
        return (
            1
            - (1 - self.threshold**self.rows) ** self.bands
            - SKETCH_FALSE_NEGATIVE_RATE
        )

    def summary(self, slots: Sequence[str]) -> list[Column]:
        """Build the `buckets` and `sketch` (four bits per slot) columns from a SQL expression for each slot's hash."""
        buckets = [
            f"xxhash64({band_id}, {', '.join(band)})"
            for band_id, band in enumerate(batched(slots, self.rows))
        ]
        words = [
            " | ".join(
                f"shiftleft({slot} & 15, {4 * index})"
                for index, slot in enumerate(word)
            )
            for word in batched(slots, _SLOTS_PER_WORD)
        ]
        return [
            expr(f"array({', '.join(buckets)}) AS buckets"),
            expr(f"array({', '.join(words)}) AS sketch"),
        ]

    def sketches_agree(self, left: str, right: str) -> Column:
        """Check whether two sketches differ in few enough slots to justify an exact comparison."""
        mismatch_counts = []
        for word in range(self.sketch_words):
            # Adding 7 to a slot's low three bits carries into the fourth bit unless they are all zero.
            xor = f"(get({left}, {word}) ^ get({right}, {word}))"
            low_mask = 16**_SLOTS_PER_WORD // 15 * 7
            mismatch_counts.append(
                f"bit_count((({xor} & {low_mask}) + {low_mask} | {xor}) & ~{low_mask})"
            )
        binomial_pmf = (
            math.comb(self.slots, count)
            * (1 - self.threshold) ** count
            * self.threshold ** (self.slots - count)
            for count in range(self.slots)
        )
        return expr(" + ".join(mismatch_counts)) <= sum(
            cdf < 1 - SKETCH_FALSE_NEGATIVE_RATE for cdf in accumulate(binomial_pmf)
        )

    def bitmaps_agree(self, left: str, right: str) -> Column:
        """Return false only if the similarity of two texts is provably below the threshold.

        Thousands of variants of one text can share buckets while falling just below the threshold, and signatures are
        too coarse to separate them. A sketch may therefore be followed by the text's total shingle weight and a bitmap
        in which each distinct shingle flips one bit. The Hamming distance between two bitmaps is a lower bound on the
        number of differing shingles.
        """
        weight_index, *words = range(
            self.sketch_words, self.sketch_words + 1 + BITMAP_WORDS
        )
        distance = " + ".join(
            f"double(bit_count(get({left}, {word}) ^ get({right}, {word})))"
            for word in words
        )
        weights = [f"get({sketch}, {weight_index})" for sketch in (left, right)]
        total_weight = (
            f"2 * greatest({', '.join(weights)})"
            if self.weighted
            else " + ".join(weights)
        )
        return expr(
            f"({distance} > ({total_weight} + 1) * {(1 - self.threshold) / (1 + self.threshold)}D) IS NOT TRUE"
        )


def find_candidates(nodes_df: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket with another node.

    `nodes_df` must be materialized and contain distinct `node`s with their `LshBanding.summary` columns. Each result
    row has the node's `sketch`, its shared `buckets` with their sizes, and the sum of those sizes as `centrality`.
    Similar texts match on many bands, so buckets are deduplicated by a hash of their members to avoid repeated pairs.
    """
    entries_df = nodes_df.withColumn("member", xxhash64("node")).selectExpr(
        "node", "member", "explode(buckets) AS bucket"
    )
    bucket_stats_df = entries_df.groupBy("bucket").agg(
        F.count("*").alias("size"), bit_xor("member").alias("members")
    )
    deduped_df = (
        bucket_stats_df.filter("size > 1")
        .groupBy("members", "size")
        .agg(F.min("bucket").alias("bucket"))
    )
    shared_buckets_df = materialize_compact(
        deduped_df.select("bucket", "size"), "shared-buckets"
    )
    return _aggregate_candidates(
        entries_df.join(broadcast_if_small(shared_buckets_df), "bucket"), nodes_df
    )


def cluster_candidates(
    candidates_df: DataFrame,
    texts_df: DataFrame,
    banding: LshBanding,
    similarity_fn: Callable[[Column, Column], Column],
    shingle_fn: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Find the connected components of verified similar pairs.

    Returns `(node, root)` for each non-root node, where `root` is the smallest node in its component.

    Args:
        candidates_df: Output of `find_candidates`.
        texts_df: `(node, text)` rows for the candidates. May contain duplicate nodes.
        similarity_fn: Computes the exact similarity of two texts.
        shingle_fn: Returns the array of distinct `(shingle, weight)` that `similarity_fn` compares. Used to re-bucket
            hot buckets.
    """
    texts_df = materialize_compact(texts_df.distinct(), "candidate-texts")
    roots_df = candidates_df.selectExpr("node", "node AS root").limit(0)
    resolved_size = 1
    sample = 1
    has_edges = False
    previous_pair_dfs = []
    while True:
        clustered_df = lookup_join(
            candidates_df.filter(col("centrality") > resolved_size),
            broadcast_if_small(roots_df),
            ["node"],
        )
        members = clustered_df.selectExpr(
            "node",
            "sketch",
            "centrality",
            "coalesce(root, node) AS root",
            "inline(buckets)",
        )
        members = members.filter(col("size") > resolved_size)
        unresolved_df = materialize_compact(
            _find_unresolved_buckets(members, has_edges), "divided-buckets"
        )
        is_hot = expr(f"others > greatest({CROWD_SIZE}, main_size)")
        comparisons_expr = F.sum(
            when(is_hot, expr("double(others) * (others + main_size)"))
        )
        num_unresolved, num_hot_comparisons = unresolved_df.agg(
            F.count("*"), comparisons_expr
        ).first()
        if not num_unresolved:
            return roots_df
        members = lookup_join(
            members,
            broadcast_if_small(unresolved_df, num_unresolved),
            ["bucket"],
            "inner",
        )
        if shingle_fn and num_hot_comparisons and sample > INITIAL_SAMPLE_SIZE:
            hot_df = lookup_join(
                texts_df, members.filter(is_hot).select("node"), ["node"], "left_semi"
            )
            rebucketed_df = _bucket_by_rare_shingles(
                hot_df.withColumn("shingles", shingle_fn(col("text"))), banding
            )
            shingle_fn = None
            if (
                rebucketed_df.agg(F.sum(col("size").cast("double"))).first()[0] or 0
            ) < num_hot_comparisons:
                candidates_df = _aggregate_candidates(
                    union_by_name(rebucketed_df, members.filter(~is_hot)), candidates_df
                )
                resolved_size = 1
                continue
        pairs_df = _pairs(members, sample, banding)
        if previous_pair_dfs:
            pairs_df = lookup_join(
                pairs_df,
                union_by_name(*previous_pair_dfs).hint("merge"),
                ["one", "other"],
                "left_anti",
            )
        pairs_df = materialize_compact(pairs_df, "likely-pairs")
        previous_pair_dfs.append(pairs_df)
        # Allow for floating-point error so that pairs exactly at the threshold are kept.
        is_match = col("similarity") >= banding.threshold - 1e-12
        edges_df = (
            materialize_compact(
                _score_pairs(pairs_df, texts_df, similarity_fn), "compared-pairs"
            )
            .filter(is_match)
            .drop("similarity")
        )
        if not edges_df.isEmpty():
            roots_df = union_find(roots_df.union(edges_df))
            has_edges = True
        resolved_size = max(sample, 2)
        sample = INITIAL_SAMPLE_SIZE if sample == 1 else sample * SAMPLE_GROWTH


def _aggregate_candidates(entries_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Aggregate `(node, bucket, size)` rows into one candidate row per node."""
    buckets = collect_list(struct("bucket", "size")).alias("buckets")
    aggregated_df = aggregate_by_key(
        entries_df, "node", buckets, F.sum("size").alias("centrality")
    )
    return materialize_compact(
        lookup_join(
            aggregated_df, nodes_df.select("node", "sketch"), ["node"], "inner"
        ),
        "candidates",
    )


def _bucket_by_rare_shingles(nodes_df: DataFrame, banding: LshBanding) -> DataFrame:
    """Prefix-filter each node's `shingles` into `(node, bucket, size)` rows, so any two similar nodes share a bucket.

    If common shingles make up fractions a and b of two texts' weights, their similarity is at most 1 / (1/a + 1/b - 1).
    To reach threshold t, both fractions must be at least t, and one at least 2t / (1 + t). With shingles in a global
    rarest-first order, the first common shingle is therefore in a prefix of both texts and in a shorter prefix of one.
    """
    threshold = banding.threshold - 1e-9
    shingles_df = materialize_compact(
        nodes_df.selectExpr("node", "inline(shingles) AS (bucket, weight)"),
        "crowd-shingles",
    )
    doc_freq_df = lookup_join(
        shingles_df,
        shingles_df.groupBy("bucket")
        .agg(F.count("*").alias("texts"))
        .filter("texts > 1"),
        ["bucket"],
    )
    suffix_weight = (
        "sum(weight) OVER (PARTITION BY node ORDER BY texts DESC NULLS LAST, bucket)"
    )
    ranked_df = doc_freq_df.selectExpr(
        "*", f"{suffix_weight} / sum(weight) OVER (PARTITION BY node) AS remaining"
    )
    prefix_df = materialize_compact(
        ranked_df.filter(f"texts > 1 AND remaining >= {threshold}"), "early-shingles"
    )
    bucket_stats_df = prefix_df.groupBy("bucket").agg(
        F.count("*").alias("size"), F.max("remaining").alias("earliest")
    )
    buckets_df = bucket_stats_df.filter(
        f"size > 1 AND earliest >= {2 * threshold / (1 + threshold)}"
    )
    return materialize_compact(
        lookup_join(prefix_df, buckets_df, ["bucket"], "inner").select(
            "node", "bucket", "size"
        ),
        "rare-buckets",
    )


def _find_unresolved_buckets(members: DataFrame, has_edges: bool) -> DataFrame:
    """Return the buckets that contain more than one cluster.

    `main` is the root of the largest cluster, with ties broken by centrality, and `others` counts the nodes outside it.
    """
    aggs = F.count("*").alias("nodes"), F.max("centrality").alias("centrality")
    clusters_df = (
        members.groupBy("bucket", "root").agg(*aggs)
        if has_edges
        else members.withColumn("nodes", expr("1L"))
    )
    main_cluster = F.max(struct("nodes", "centrality", "root"))
    sizes = main_cluster["nodes"].alias("main_size"), (
        F.sum("nodes") - main_cluster["nodes"]
    ).alias("others")
    return (
        clusters_df.groupBy("bucket")
        .agg(main_cluster["root"].alias("main"), *sizes)
        .filter("others > 0")
    )


def _pairs(members: DataFrame, sample: int, banding: LshBanding) -> DataFrame:
    """Generate the candidate pairs in each bucket that pass the sketch and bitmap filters.

    Nodes outside the main cluster (probes, in the `seeker` columns) are joined to about `sample` of the bucket's nodes
    (targets). Both sides are split into tiles to spread a large bucket's comparisons across many tasks.
    """
    members = members.withColumns(_sketch_to_structs(banding))
    num_probe_tiles = f"ceil(others / {TILE_ROWS})"
    num_target_tiles = f"ceil(least(size, {sample}) / {TILE_ROWS})"
    is_sampled = (
        "root = main" if sample == 1 else f"pmod(xxhash64(1, node), size) < {sample}"
    )
    probes_df = members.filter("root <> main").selectExpr(
        "bucket",
        f"pmod(xxhash64(node), {num_probe_tiles}) AS seeker_tile",
        f"explode(sequence(0, {num_target_tiles} - 1)) AS target_tile",
        "node",
        "root",
        "slots",
        "bitmap",
        f"{is_sampled} AS is_target",
    )
    targets_df = members.filter(is_sampled).selectExpr(
        "bucket",
        f"explode(sequence(0, {num_probe_tiles} - 1)) AS seeker_tile",
        f"pmod(xxhash64(node), {num_target_tiles}) AS target_tile",
        "node AS target",
        "root AS target_root",
        "slots AS target_slots",
        "bitmap AS target_bitmap",
        "root <> main AS is_seeker",
    )
    joined_df = probes_df.join(
        targets_df.hint("merge"), ["bucket", "seeker_tile", "target_tile"]
    )
    # A pair appears twice when both nodes are on both sides of the join, so keep only one ordering.
    is_new_pair = expr(
        "if(is_target AND is_seeker, root < target_root, root <> target_root)"
    )
    sketches = {
        f"{side}sketch": expr(f"array({side}slots.*, {side}bitmap.*)")
        for side in ("", "target_")
    }
    is_candidate = (
        banding.sketches_agree(*sketches)
        & banding.bitmaps_agree(*sketches)
        & is_new_pair
    )
    filtered_df = joined_df.withColumns(sketches).filter(is_candidate)
    return filtered_df.selectExpr(
        "least(node, target) AS one", "greatest(node, target) AS other"
    ).distinct()


def _sketch_to_structs(banding: LshBanding) -> dict[str, Column]:
    """Split the `sketch` array into `slots` and `bitmap` structs. `bitmap` is null if the sketch has none.

    Every array access adds bounds and null checks, which makes the generated code for a sketch join too large to compile.
    """
    num_words = banding.sketch_words
    words = [
        as_non_nullable(get("sketch", word))
        for word in range(num_words + 1 + BITMAP_WORDS)
    ]
    return {
        "slots": struct(*words[:num_words]),
        "bitmap": when(size("sketch") > num_words, struct(*words[num_words:])),
    }


def _score_pairs(
    pairs_df: DataFrame,
    texts_df: DataFrame,
    similarity_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add `similarity` to materialized pairs. Later passes have few pairs, so most texts are filtered out on read."""
    texts_df = prefilter_by_keys(
        texts_df, pairs_df.selectExpr("explode(array(one, other)) AS node")
    )
    for side in ("one", "other"):
        pairs_df = lookup_join(
            pairs_df, texts_df.toDF(side, f"{side}_text"), [side], "inner"
        )
    return pairs_df.select(
        "one",
        "other",
        similarity_fn(col("one_text"), col("other_text")).alias("similarity"),
    )
