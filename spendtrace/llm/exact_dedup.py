"""Exact deduplication with a Bloom filter of duplicate fingerprints. Runs no Python on the executors.

Most documents are unique and can be identified as such without a shuffle. The first pass counts how often each
Bloom filter bit is set and keeps the bits set more than once. In the second pass, a row with any bit missing from
that filter is guaranteed to be unique. Only the remaining candidates are shuffled and compared by SHA-256.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from spendtrace.llm.frames import (
    pack_row,
    materialize_compact,
    unpack_row,
    null_to_empty,
)
from spendtrace.operators.joins import lookup_join

MAX_FILTER_WORDS = 2**22
FILTER_BITS_PER_TEXT = 3
# Matches any whitespace run except a single space, which is already normalized.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def fingerprint(text: Column | str) -> Column:
    """Return the hex SHA-256 of the text after collapsing each run of ASCII whitespace to one space."""
    return sha2(regexp_replace(null_to_empty(text), _WHITESPACE_PATTERN, " "), 256)


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Return `(id_column, keep_id, group_size, kept, text_sha256)` for every row; other columns are ignored.

    Texts are grouped by `fingerprint`, so null and empty texts form one group. Exactly one row per group is
    marked `kept`, even if entire rows are duplicated: one with the smallest id (nulls last). Texts are never
    truncated before hashing, and empty input produces an empty result.

    The Bloom filter is broadcast as at most `max_filter_words` 64-bit words. If there are too many duplicate texts
    for that size, false positives cause more unique rows to be shuffled, but the result is unchanged.
    """
    fingerprints = _materialize_fingerprints(docs, id_column, text_column)
    unique, candidates = _split_unique_and_candidates(
        fingerprints,
        _build_duplicate_filter(fingerprints, max_filter_words),
        max_filter_words,
    )
    unique_results = unique.selectExpr(
        "id", "id AS keep_id", "1L AS group_size", "true AS kept", "text_sha256"
    )
    candidate_results = lookup_join(
        candidates, _group_by_fingerprint(candidates), ["text_sha256"], "inner"
    ).selectExpr(
        "id", "keep_id", "group_size", "serial = keep_serial AS kept", "text_sha256"
    )
    return unique_results.unionByName(candidate_results).withColumnRenamed(
        "id", id_column
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, with all their original columns."""
    fingerprints = _materialize_fingerprints(docs, id_column, text_column)
    bloom_filter = _build_duplicate_filter(fingerprints, max_filter_words)
    groups = _group_by_fingerprint(
        _split_unique_and_candidates(fingerprints, bloom_filter, max_filter_words)[1]
    )
    packed = pack_row(docs, id=col(id_column), text_sha256=fingerprint(text_column))
    unique, candidates = _split_unique_and_candidates(
        packed, bloom_filter, max_filter_words
    )
    deduplicated = lookup_join(
        candidates, groups, ["text_sha256"], "left_semi", "id <=> keep_id"
    ).dropDuplicates(["text_sha256"])
    return unpack_row(unique.unionByName(deduplicated))


def _materialize_fingerprints(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Materialize fingerprints so texts are hashed once and `serial`, the tiebreaker for identical rows, is stable."""
    fingerprints = docs.select(
        id_column, fingerprint(text_column), monotonically_increasing_id()
    )
    return materialize_compact(
        fingerprints.toDF("id", "text_sha256", "serial"), "fingerprints"
    )


def _filter_word_index(num_words: int) -> Column:
    """Return the index of the filter word for a fingerprint. Its bits share one word, so one lookup tests them all."""
    return (
        shiftrightunsigned(xxhash64("text_sha256"), 6 * FILTER_BITS_PER_TEXT)
        % num_words
    )


def _filter_bit_masks() -> list[Column]:
    """Return a single-bit mask for each bit that the fingerprint sets in its filter word."""
    return [
        expr(f"shiftleft(1L, int(shiftright(xxhash64(text_sha256), {6 * i}) & 63))")
        for i in range(FILTER_BITS_PER_TEXT)
    ]


def _build_duplicate_filter(fingerprints: DataFrame, num_words: int) -> DataFrame:
    """Build a Bloom filter `(word, repeated)` of the bits set by more than one row.

    The counting filter is distributed and scales with the row count, so unique rows rarely collide. Only the
    few bits set more than once are folded into the final filter of `num_words` words.
    """
    num_counting_words = num_words * (1 + 16 * fingerprints.count() // num_words)
    bits = fingerprints.select(
        _filter_word_index(num_counting_words),
        explode(array_distinct(array(*_filter_bit_masks()))),
    ).toDF("word", "cell")
    repeated_bits = bits.groupBy("word", "cell").count().filter("count > 1")
    bloom_filter = repeated_bits.groupBy((col("word") % num_words).alias("word")).agg(
        bit_or("cell").alias("repeated")
    )
    return materialize_compact(bloom_filter, "repeat-filter")


def _split_unique_and_candidates(
    df: DataFrame, bloom_filter: DataFrame, num_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split the input into rows guaranteed to be unique and candidate duplicates."""
    probed = df.join(
        broadcast(bloom_filter),
        _filter_word_index(num_words).eqNullSafe(col("word")),
        "left",
    )
    mask = reduce(Column.bitwiseOR, _filter_bit_masks())
    is_candidate = coalesce("repeated", lit(0)).bitwiseAND(mask) == mask
    return probed.filter(~is_candidate).select(df.columns), probed.filter(
        is_candidate
    ).select(df.columns)


def _group_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    first_row = F.min(struct(isnull("id"), "id", "serial"))
    return fingerprints.groupBy("text_sha256").agg(
        first_row["id"].alias("keep_id"),
        first_row["serial"].alias("keep_serial"),
        count("*").alias("group_size"),
    )
