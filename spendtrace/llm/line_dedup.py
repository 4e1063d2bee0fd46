"""Corpus-wide removal of exact and near-duplicate lines. Runs no Python on the executors.

Each distinct line gets a MinHash signature of its character shingles. `banding` finds candidate pairs with LSH,
verifies their exact Jaccard similarity and clusters them into connected components. One line per component is kept.
"""

from __future__ import annotations

import math
import random
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    array_union,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    encode,
    explode_outer,
    expr,
    greatest,
    isnull,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)

from spendtrace.llm.banding import (
    BITMAP_WORDS,
    LshBanding,
    find_candidates,
    text_node_id,
    cluster_candidates,
)
from spendtrace.llm.frames import (
    aggregate_by_key,
    broadcast_if_small,
    pack_row,
    materialize_compact,
    null_to_empty,
)
from spendtrace.operators.joins import lookup_join, as_non_nullable, union_by_name

SHINGLE_CHARACTERS = 8
# Must be a power of two.
SHINGLES_PER_ROW = 4
DENSIFICATION_BINS = 6
CROWD = 4
# Recall is 98% to 99.9% for pairs exactly at the threshold, and is lowest for very short lines.
LINE_BANDING = LshBanding(bands=10, rows=3, threshold=0.8)


def dedupe_lines(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_column: str | None = "n_removed",
    shingle: int = SHINGLE_CHARACTERS,
    banding: LshBanding = LINE_BANDING,
) -> DataFrame:
    """Remove exact and near-duplicate lines from each row's text, recording the number removed in `count_column`.

    Texts are split on line feeds, and lines are compared after trimming spaces, tabs and carriage returns. A line
    shorter than a shingle matches only exact copies. Each connected component keeps its first line in the
    document with the smallest id (nulls last, ties broken by a hash of the text). Blank lines are always kept,
    null text stays null, and a document that loses every line is returned with empty text. Rows with the same id
    and text are treated as one document and get the same output. Lines are never truncated for comparison,
    `count_column` overwrites any existing column of that name, and empty input produces an empty result.
    """
    document_key = struct(
        isnull(id_column).alias("last"),
        col(id_column),
        text_node_id(text_column).alias("content"),
    )
    packed = pack_row(docs, document=document_key, text=col(text_column))
    exploded = packed.select(
        "document",
        posexplode(split(null_to_empty("text"), "\n")).alias("number", "line"),
    )
    non_blank = exploded.withColumn("line", _trim_line(col("line"))).filter(
        "line <> ''"
    )
    lines = non_blank.withColumn("node", text_node_id("line"))

    nodes = materialize_compact(
        _compute_minhash_signatures(lines, shingle, banding), "line-signatures"
    )
    candidates = find_candidates(nodes)
    occurrences = materialize_compact(
        _find_candidate_occurrences(lines, nodes, candidates), "line-uses"
    )
    texts = occurrences.select("node", "text").dropna()
    candidate_sketches = materialize_compact(
        _with_bitmaps(candidates, occurrences, shingle), "line-candidates"
    )
    verification_fns = partial(jaccard, shingle=shingle), partial(
        _weighted_shingles, shingle=shingle
    )
    roots = cluster_candidates(candidate_sketches, texts, banding, *verification_fns)
    removals = materialize_compact(
        _find_lines_to_remove(occurrences, roots), "removed-lines"
    )
    num_removed_lines = removals.agg(F.sum(size("removed"))).first()[0] or 0
    marked = lookup_join(
        packed, broadcast_if_small(removals, num_removed_lines), ["document"]
    )
    return _remove_marked_lines(marked, text_column, count_column)


def jaccard(one: Column, other: Column, shingle: int = SHINGLE_CHARACTERS) -> Column:
    """Compute the exact Jaccard similarity of two texts' character shingle sets."""
    left = _shingle_set(one, shingle)
    right = _shingle_set(other, shingle)
    return (size(left) + size(right)) / size(array_union(left, right)) - 1


def _trim_line(line: Column) -> Column:
    """Trim spaces, tabs and carriage returns. `btrim` scans the whole line, so it runs only if `trim` is not enough."""
    trimmed, control_chars = trim(line), "\t\r"
    needs_btrim = reduce(
        or_,
        (trimmed.startswith(char) | trimmed.endswith(char) for char in control_chars),
    )
    return when(needs_btrim, btrim(line, lit(f" {control_chars}"))).otherwise(trimmed)


def _last_shingle_start(utf32_bytes: Column, shingle: int) -> Column:
    return greatest(length(utf32_bytes) - 4 * shingle, lit(0)) + 1


def _shingle_starts(utf32_bytes: Column, shingle: int) -> Column:
    """Return the 1-based byte offset of each shingle. UTF-32 is fixed-width, so slicing a shingle needs no scan."""
    return sequence(lit(1), _last_shingle_start(utf32_bytes, shingle), lit(4))


def _shingle_hash(utf32_bytes: Column, start: Column, shingle: int) -> Column:
    return xxhash64(substring(utf32_bytes, start, 4 * shingle))


def _shingle_set(line: Column, shingle: int) -> Column:
    def hash_shingles(utf32_bytes: Column) -> Column:
        starts = _shingle_starts(utf32_bytes, shingle)
        return transform(
            starts, lambda start: _shingle_hash(utf32_bytes, start, shingle)
        )

    # Bind the encoded line to a lambda argument so it is encoded once rather than once per shingle.
    return array_distinct(transform(array(encode(line, "UTF-32")), hash_shingles)[0])


def _weighted_shingles(line: Column, shingle: int) -> Column:
    return transform(
        _shingle_set(line, shingle), lambda shingle_hash: struct(shingle_hash, lit(1))
    )


def _compute_minhash_signatures(
    lines: DataFrame, shingle: int, banding: LshBanding
) -> DataFrame:
    """Return `(node, copies, buckets, sketch)` for each distinct line.

    Uses one-permutation MinHash (Li, Owen and Zhang, 2012): each shingle is hashed to a single bin, which keeps its
    minimum. Empty bins are densified from other bins, probed in a different order per slot (Shrivastava, 2017).

    Shingles are exploded directly into a partial aggregation, so Spark generates a single loop over the line for
    both. Higher-order array functions would be interpreted instead.
    """
    bins = [f"bin_{i}" for i in range(banding.slots)]
    min_hashes = (_min_hash_in_bin(i).alias(name) for i, name in enumerate(bins))
    copy_count = expr("count_if(start = 1) AS copies")
    binned = (
        _explode_shingle_rows(lines, shingle, len(bins))
        .groupBy("high", "low")
        .agg(copy_count, *min_hashes)
    )
    fallback_bins = (
        random.Random(seed).sample(bins, DENSIFICATION_BINS)
        for seed in range(len(bins))
    )
    # Codegen gives each common subexpression its own method. As columns, the slots would share one oversized method.
    slots = [
        f"coalesce({name}, {', '.join(fallbacks)}, any_bin)"
        for name, fallbacks in zip(bins, fallback_bins)
    ]
    with_fallback = binned.withColumn("any_bin", as_non_nullable(least(*bins)))
    return with_fallback.select(
        struct("high", "low").alias("node"), "copies", *banding.summary(slots)
    )


def _explode_shingle_rows(lines: DataFrame, shingle: int, num_bins: int) -> DataFrame:
    """Explode each line into rows of `SHINGLES_PER_ROW` shingles, padding the last row with the line's last shingle.

    Batching amortizes the aggregation's per-row group lookup and bin checks, which cost more than hashing a shingle.
    `lowest_<n>` is the row's minimum value in shingle n's bin. `bit_<n>_<word>` marks that bin in a bitmask of 64
    bins per word, and `hit_<word>` marks all of the row's bins. Integer addition and multiplication are avoided
    because each would incur an overflow check.
    """
    utf32_bytes = col("characters")
    positions = range(SHINGLES_PER_ROW)
    word_indices = range(math.ceil(num_bins / 64))
    encoded = lines.select("node.*", encode("line", "UTF-32").alias("characters"))
    row_starts = sequence(lit(1), "last", lit(4 * SHINGLES_PER_ROW))
    exploded = encoded.withColumn(
        "last", _last_shingle_start(utf32_bytes, shingle)
    ).withColumn("start", explode_outer(row_starts))
    starts = (least(col("start").bitwiseOR(4 * n), "last") for n in positions)
    hashes = {
        f"hash_{n}": _shingle_hash(utf32_bytes, start, shingle)
        for n, start in enumerate(starts)
    }
    bin_exprs = (
        f"floor((hash_{n} & 65535) * {num_bins / 65536}D) AS in_{n}" for n in positions
    )
    rank_exprs = (
        f"shiftleft(in_{n}, 32) | (hash_{n} >>> 32) AS ranked_{n}" for n in positions
    )
    bit_exprs = (
        f"shiftleft(bigint(in_{n} >> 6 = {w}), int(in_{n})) AS bit_{n}_{w}"
        for n in positions
        for w in word_indices
    )
    # XOR with the bin index clears the high bits of shingles in that bin, so they sort below all others.
    xored_ranks = (
        [f"ranked_{n ^ other} ^ shiftleft(in_{n}, 32)" for other in positions]
        for n in positions
    )
    min_exprs = (
        f"least({', '.join(values)}) AS lowest_{n}"
        for n, values in enumerate(xored_ranks)
    )
    hit_exprs = (
        " | ".join(f"bit_{n}_{word}" for n in positions) + f" AS hit_{word}"
        for word in word_indices
    )
    binned = (
        exploded.withColumns(hashes)
        .drop("characters")
        .selectExpr("*", *bin_exprs)
        .selectExpr("*", *rank_exprs, *bit_exprs)
    )
    return binned.selectExpr("*", *min_exprs, *hit_exprs)


def _min_hash_in_bin(bin_index: int) -> Column:
    """Aggregate a bin's minimum hash over `_explode_shingle_rows`, using bitmasks to avoid branch mispredictions."""
    word, bit = divmod(bin_index, 64)
    masked = (
        f"lowest_{n} & shiftright(shiftleft(bit_{n}_{word}, {63 - bit}), 63)"
        for n in range(SHINGLES_PER_ROW)
    )
    return expr(
        f"min({' | '.join(masked)}) FILTER (WHERE hit_{word} & shiftleft(1L, {bit}) <> 0)"
    )


def _with_bitmaps(
    candidates: DataFrame, occurrences: DataFrame, shingle: int
) -> DataFrame:
    """Append the shingle count and parity bitmap for `LshBanding.bitmaps_agree` to each `crowded` line's sketch."""
    large_bucket_lines = (
        occurrences.filter("crowded").select("node.*", "text").distinct()
    )
    shingle_sets = large_bucket_lines.withColumn(
        "hashes", _shingle_set(col("text"), shingle)
    )
    shingles = shingle_sets.select("high", "low", explode_outer("hashes").alias("hash"))
    bit_columns = {
        "word": pmod("hash", lit(BITMAP_WORDS)),
        "bit": expr("shiftleft(1L, int(hash >>> 58))"),
    }
    bitmap_words = (
        expr(f"coalesce(bit_xor(bit) FILTER (WHERE word = {i}), 0)")
        for i in range(BITMAP_WORDS)
    )
    bitmaps = (
        shingles.withColumns(bit_columns)
        .groupBy("high", "low")
        .agg(array(count("*"), *bitmap_words).alias("bitmap"))
    )
    joined = lookup_join(
        candidates, bitmaps.selectExpr("struct(high, low) AS node", "bitmap"), ["node"]
    )
    return joined.withColumn(
        "sketch", coalesce(concat("sketch", "bitmap"), "sketch")
    ).drop("bitmap")


def _find_candidate_occurrences(
    lines: DataFrame, nodes: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return `(node, place, text, crowded)` for each occurrence of an exact duplicate or LSH candidate line.

    `text` and `crowded` are null for non-candidates. A candidate is `crowded` if any of its bucket sizes exceeds `CROWD`.
    """
    exact_duplicates = nodes.filter("copies > 1").select("node")
    possible_duplicates = union_by_name(
        exact_duplicates,
        candidates.selectExpr("node", f"array_max(buckets.size) > {CROWD} AS crowded"),
    )
    # Joining on half of the node hash makes the lookup table much smaller. False positives are unique, so they are kept.
    lookup = materialize_compact(
        possible_duplicates.groupBy("node.high").agg(
            bool_or("crowded").alias("crowded")
        ),
        "doubtful-lines",
    )
    occurrences = lines.join(broadcast_if_small(lookup), expr("node.high = high"))
    return occurrences.selectExpr(
        "node",
        "struct(document, number) AS place",
        "nvl2(crowded, line, NULL) AS text",
        "crowded",
    )


def _find_lines_to_remove(occurrences: DataFrame, roots: DataFrame) -> DataFrame:
    """Return `(document, removed)`, listing the line numbers that are not the first occurrence in their component."""
    positions = lookup_join(
        occurrences, broadcast_if_small(roots), ["node"]
    ).selectExpr("coalesce(root, node) AS root", "place")
    first_occurrences = aggregate_by_key(
        positions, "root", F.min("place").alias("first")
    )
    line_numbers = union_by_name(
        occurrences.select("place.*"),
        first_occurrences.selectExpr("first.document", "first.number AS staying"),
    )
    removed = array_except(collect_set("number"), collect_set("staying"))
    return aggregate_by_key(line_numbers, "document", removed.alias("removed")).filter(
        "size(removed) > 0"
    )


def _remove_marked_lines(
    marked: DataFrame, text_column: str, count_column: str | None
) -> DataFrame:
    with_lines = marked.withColumn(
        "lines", when(col("removed").isNotNull(), split("text", "\n"))
    )
    kept_lines = expr(
        "transform(array_except(sequence(0, array_size(lines) - 1), removed), number -> lines[number])"
    )
    row = col("row").withField(
        f"`{text_column}`", coalesce(array_join(kept_lines, "\n"), "text")
    )
    if count_column:
        row = row.withField(
            f"`{count_column}`", coalesce(array_size("removed"), lit(0))
        )
    return with_lines.select(row.alias("row")).select("row.*")
