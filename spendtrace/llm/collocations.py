"""Mine collocations per language: phrases whose words mostly occur together rather than separately.

All counts come from a single `stripes` table. Its extensions are the candidate phrases, its totals are the counts of
their parts, and its maximum extension counts identify candidates that are only fragments of a longer phrase.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    lit,
    map_values,
    pmod,
    row_number,
    size,
    split,
    struct,
    xxhash64,
)

from spendtrace.llm.frames import null_to_empty
from spendtrace.llm.stripes import BLOOM_FILTER_BYTES, count_stripes
from spendtrace.operators.joins import lookup_join, union_by_name
from spendtrace.operators.ranking import sort_aggregate
from spendtrace.session import get_shuffle_partitions

UNDETERMINED_LANGUAGE = "und"
SCORE_SCALE = 1_000_000
_LISTS_PER_TASK = 256


def mine_collocations(
    docs: DataFrame,
    *,
    text_column: str = "text",
    lang_column: str = "lang",
    max_words: int = 4,
    min_count: int = 30,
    subsumed_percent: int = 80,
    top: int = 2000,
    filter_bytes: int = BLOOM_FILTER_BYTES,
) -> DataFrame:
    """Return the `top` phrases per language from `score_phrases`, with `rank` and the total word count `lang_words`.

    Candidates have two to `max_words` words and occur at least `min_count` times, including overlaps. See
    `count_stripes` for the tokenization rules. Phrases are ranked by score, then count, with ties broken by byte order.

    Texts are not truncated and duplicate rows are counted each time. Null text is treated as empty and a null language
    as `und`. Other columns are ignored. A language without candidates produces no rows, and neither does empty input.
    """
    texts = docs.select(
        coalesce(lang_column, lit(UNDETERMINED_LANGUAGE)), null_to_empty(text_column)
    ).toDF("lang", "text")
    stripes = count_stripes(texts, max_words, min_count, filter_bytes)
    word_totals = (
        stripes.filter("prefix = ''")
        .groupBy("lang")
        .agg(F.sum("total").alias("lang_words"))
    )
    return _top_k_per_language(score_phrases(stripes, subsumed_percent), top).join(
        word_totals, "lang"
    )


def score_phrases(stripes: DataFrame, subsumed_percent: int) -> DataFrame:
    """Return `(lang, phrase, count, left_count, right_count, score)` for each candidate not subsumed by a longer one.

    The score is the minimum Dice coefficient over all two-way splits of the phrase, in integer millionths. Ties go to
    the first split. A longer candidate subsumes a phrase it contains if it has at least `subsumed_percent` of that
    phrase's occurrences.
    """
    prefix_stats = stripes.groupBy("lang", col("prefix").alias("phrase")).agg(
        F.sum("total").alias("total"),
        F.max(array_max(map_values("extensions"))).alias("longer"),
    )
    extensions = stripes.filter("prefix <> ''").select(
        "lang", "prefix", explode("extensions").alias("word", "count")
    )
    candidates = extensions.select(
        "lang", concat_ws(" ", "prefix", "word").alias("phrase"), "count"
    )
    # Checking one-word extensions is enough: any longer phrase contains one, which is at least as frequent.
    left_extensions = candidates.selectExpr(
        "lang", "substring(phrase, instr(phrase, ' ') + 1) AS phrase", "count AS longer"
    )
    unsubsumed = (
        union_by_name(candidates, left_extensions, prefix_stats.drop("total"))
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("count"), F.max("longer").alias("longer"))
        .filter(
            f"100 * {_wide_count_sql('coalesce(longer, 0)')} < {subsumed_percent:d} * {_wide_count_sql('count')}"
        )
    )

    with_length = unsubsumed.withColumn("words", size(split("phrase", " ")))
    splits = with_length.selectExpr("*", "explode(sequence(1, words - 1)) AS cut")
    for side, index_sql in {"left": "cut", "right": "cut - words"}.items():
        totals = prefix_stats.selectExpr(
            "lang", "phrase AS part", f"total AS {side}_count"
        )
        parts = splits.withColumn(
            "part", expr(f"substring_index(phrase, ' ', {index_sql})")
        )
        splits = lookup_join(parts, totals, ["lang", "part"])
    score_sql = f"{2 * SCORE_SCALE} * {_wide_count_sql('count')} div ({_wide_count_sql('left_count')} + right_count) AS score"
    weakest_split = F.min(
        struct(expr(score_sql), "cut", "left_count", "right_count")
    ).alias("weakest")
    return sort_aggregate(splits, ["lang", "phrase", "count"], weakest_split).select(
        "lang",
        "phrase",
        "count",
        "weakest.left_count",
        "weakest.right_count",
        "weakest.score",
    )


def _wide_count_sql(count_sql: str) -> str:
    """Return SQL that casts a count to a decimal, so that its products stay exact beyond 64 bits."""
    return f"CAST({count_sql} AS DECIMAL(19, 0))"


def _top_k_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Select the top phrases in rounds over progressively fewer hash buckets, so no task sorts an entire language."""
    n_buckets = get_shuffle_partitions(scored.sparkSession)
    while True:
        bucket_keys = (
            [pmod(xxhash64("phrase"), lit(n_buckets))] if n_buckets > 1 else []
        )
        window = Window.partitionBy("lang", *bucket_keys).orderBy(
            desc("score"), desc("count"), "phrase"
        )
        scored = scored.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= top
        )
        if n_buckets == 1:
            return scored
        n_buckets = math.ceil(n_buckets / _LISTS_PER_TASK)
