"""Score how well each text compresses under a context-tree weighting (CTW) model of the corpus.

Follows Willems, Shtarkov and Tjalkens ("The context-tree weighting method", 1995). Each byte is modeled as eight
binary decisions. Each decision has a tree of contexts: the empty context, the last byte, the last two, and so on. A
node computes a Krichevsky-Trofimov (KT) estimate from its counts of zeros and ones, which is mixed with that of its
children, weighted by the likelihood of the training texts under each. This averages over all prunings of the tree.

The tree is stored as one table per depth. Counts are aggregated bottom-up, and the mixture is joined top-down.
A node has at most 256 children, so there is no skew, and no part of the model is collected or broadcast.
Every join has a sort-merge hint: counts compress so well that Spark would treat a table of millions of nodes as small.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log, log10

from spendtrace.llm.batches import get_text_buffers
from spendtrace.llm.blocks import (
    BLOCK_BYTES,
    NUMERIC_KEY_BITS,
    KeyedBlocks,
    NumericKeyEncoder,
    assign_blocks,
)
from spendtrace.llm.frames import materialize_compact, null_to_empty
from spendtrace.llm.unigram import compute_unigram_scores
from spendtrace.sources.scratch import release_tables

DEFAULT_DEPTH = 5
MAX_DEPTH = NUMERIC_KEY_BITS // 8 - 1
# This byte never occurs in UTF-8. It marks the end of each text and pads the context before its start.
BOUNDARY_BYTE = 0xFF


def score_texts(
    docs: DataFrame,
    *,
    training: Column | bool = True,
    depth: int = DEFAULT_DEPTH,
    baseline: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `(id_column, training, n_bytes, score, bits_per_byte)` for every row. Other columns are ignored.

    `score` is the log10 probability of the text's bytes and end marker, and `bits_per_byte` is their average code
    length. Null or empty text is scored as just the end marker. The model is fixed before scoring, so identical texts
    get the same score. Duplicate rows each count towards training. With no training texts, every byte costs eight bits.
    Texts are not truncated, and empty input gives empty output.

    Args:
        training: Selects the rows to train on. Null is treated as false.
        depth: Maximum context length in bytes.
        baseline: Whether to also return the columns of `compute_unigram_scores`.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between 0 and {MAX_DEPTH}")
    input_df = docs.select(
        id_column, lit(training).eqNullSafe(True), null_to_empty(text_column)
    )
    blocks = assign_blocks(input_df.toDF("id", "training", "text"), block_bytes)
    ngram_blocks = KeyedBlocks.count(
        blocks, NumericKeyEncoder(lambda texts: extract_byte_ngrams(texts, depth))
    )
    model = _compute_ngram_scores(ngram_blocks, depth)
    sums = materialize_compact(ngram_blocks.sums(model), "text-scores")
    release_tables(ngram_blocks.counts, model)
    scores = sums.select(
        "serial",
        (col("n_keys") - 1).alias("n_bytes"),
        "score",
        (-col("score") * math.log2(10) / col("n_keys")).alias("bits_per_byte"),
    )
    if baseline:
        scores = scores.join(compute_unigram_scores(blocks).hint("merge"), "serial")
    scores_with_ids = (
        blocks.select("serial", "id", "training")
        .join(scores.hint("merge"), "serial")
        .drop("serial")
    )
    return scores_with_ids.withColumnRenamed("id", id_column)


def extract_byte_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Return one integer n-gram per byte and end marker, and each text's offset into them.

    The low byte of an n-gram is the current byte, and the higher bytes are the `depth` bytes that precede it.
    """
    content, offsets = get_text_buffers(texts)
    pad_bytes = 8
    padded = np.insert(content, np.repeat(offsets, pad_bytes), BOUNDARY_BYTE)
    # Sliding view of the eight bytes ending at each position, from the start of the first text onwards.
    windows = np.ndarray(len(padded) - pad_bytes, ">i8", padded, offset=1, strides=(1,))
    ends = offsets[1:] + pad_bytes * np.arange(len(texts))
    ngrams = np.delete(
        windows & 256 ** (depth + 1) - 1,
        (ends[:, None] + np.arange(1, pad_bytes)).ravel(),
    )
    return pa.array(ngrams), offsets + np.arange(len(offsets))


def _compute_ngram_scores(blocks: KeyedBlocks, depth: int) -> DataFrame:
    """Return `(key, score)`, the log10 probability of each n-gram's last byte given the preceding bytes.

    A node id is an n-gram whose last byte is replaced by a leading 1 bit and the bits decided so far. Contexts not
    seen in training are nodes with zero counts, which predict a probability of 0.5, as the method prescribes.
    """
    ngram_counts = blocks.uses()
    decisions = ngram_counts.selectExpr(
        "key", "uses", "explode(sequence(0, 7)) AS place"
    ).selectExpr(
        "key",
        "uses",
        "key & -256 | shiftright(key & 255 | 256, place + 1) AS node",
        "getbit(key, place) AS bit",
    )
    bit_counts = decisions.groupBy("node").agg(
        expr("sum(uses * (1 - bit)) AS zeros"), expr("sum(uses * bit) AS ones")
    )
    leaves = materialize_compact(bit_counts, "contexts")
    levels = [
        leaves.withColumns({"weighted": _log_kt_estimate(), "own_share": lit(1.0)})
    ]
    for context_length in reversed(range(depth)):
        levels.append(
            materialize_compact(
                _aggregate_parent_level(levels[-1], context_length), "contexts"
            )
        )

    # `lean` is P(bit = 1) - 0.5 accumulated over the levels so far, and `rest` is the remaining mixture weight.
    root, *deeper_levels = reversed(levels)
    mixture = _mix_estimates(root.withColumns({"lean": lit(0.0), "rest": lit(1.0)}))
    for context_length, level in enumerate(deeper_levels):
        children = level.withColumn("parent", _ancestor_node(context_length))
        mixture = _mix_estimates(
            children.join(
                mixture.withColumnRenamed("node", "parent").hint("merge"), "parent"
            )
        )
    probabilities = materialize_compact(mixture.drop("rest"), "decisions")
    release_tables(leaves, *levels)
    score = F.sum(log10(0.5 + col("lean") * (2 * col("bit") - 1)))
    scores = (
        decisions.join(probabilities.hint("merge"), "node")
        .groupBy("key")
        .agg(score.cast("float").alias("score"))
    )
    materialized_scores = materialize_compact(scores, "gram-scores")
    release_tables(ngram_counts, probabilities)
    return materialized_scores


def _ancestor_node(context_length: int) -> Column:
    """Return the node id for the same decision with the context truncated to its last `context_length` bytes."""
    return col("node").bitwiseAND(256 ** (context_length + 1) - 1)


def _aggregate_parent_level(children: DataFrame, context_length: int) -> DataFrame:
    """Compute each parent's counts, its `weighted` log probability, and the mixture weight of its own estimate."""
    sums = children.groupBy(_ancestor_node(context_length).alias("node")).sum(
        "zeros", "ones", "weighted"
    )
    nodes = sums.toDF("node", "zeros", "ones", "split").withColumn(
        "own", _log_kt_estimate()
    )
    nodes = nodes.withColumn(
        "both", expr("greatest(own, split) + log1p(exp(-abs(own - split)))")
    )
    own_share_sql = "1 / (1 + exp(split - own)) AS own_share"
    return nodes.selectExpr(
        "node", "zeros", "ones", "both - ln(2) AS weighted", own_share_sql
    )


def _mix_estimates(nodes: DataFrame) -> DataFrame:
    estimate_sql = "(ones - zeros) / (2 * (zeros + ones + 1))"
    return nodes.selectExpr(
        "node",
        f"lean + rest * own_share * {estimate_sql} AS lean",
        "rest * (1 - own_share) AS rest",
    )


def _log_kt_estimate() -> Column:
    """Return the log Krichevsky-Trofimov probability of a sequence with the counts in `zeros` and `ones`."""
    zeros, ones = col("zeros"), col("ones")
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _log_gamma(value: Column) -> Column:
    """Approximate log-gamma using Stirling's series at `value + 6`, where it is accurate to nine decimal places."""
    shifted = value + 6
    series = (
        1 / (12 * shifted)
        - 1 / (360 * shifted * shifted * shifted)
        + 1 / (1260 * shifted * shifted * shifted * shifted * shifted)
    )
    stirling = (
        (shifted - 0.5) * log(shifted) - shifted + 0.5 * math.log(2 * math.pi) + series
    )
    return stirling - log(
        math.prod((value + step for step in range(1, 6)), start=value)
    )
