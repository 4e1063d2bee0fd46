"""Word unigram model, used as a baseline for the scores of a more complex language model."""

from __future__ import annotations

import math

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10

from spendtrace.llm.batches import split_words
from spendtrace.llm.blocks import KeyedBlocks, StringKeyEncoder


def compute_unigram_scores(blocks: DataFrame) -> DataFrame:
    """Return `(serial, n_tokens, n_known, train_tokens, base_score)` for each text in the output of `assign_blocks`.

    Texts are ASCII-lowercased and split on ASCII whitespace, and an end-of-text token is appended. `base_score` is
    the text's log10 probability with add-0.5 smoothing over the training vocabulary plus one unknown token.
    """
    word_blocks = KeyedBlocks.count(
        blocks, StringKeyEncoder(lambda texts: split_words(pc.ascii_lower(texts)))
    )
    vocabulary = word_blocks.uses()
    num_end_tokens = blocks.filter("training").count()
    num_words, num_known_words = vocabulary.agg(
        F.sum("uses"), count_if(col("uses") > 0)
    ).first()
    num_tokens = (num_words or 0) + num_end_tokens
    vocab_size = num_known_words + min(num_end_tokens, 1)
    smoothed_total = num_tokens + 0.5 * (vocab_size + 1)
    word_scores = vocabulary.select(
        "key", log10((col("uses") + 0.5) / smoothed_total), col("uses") > 0
    )
    return word_blocks.sums(word_scores.toDF("key", "score", "known")).select(
        "serial",
        (col("n_keys") + 1).alias("n_tokens"),
        (col("known").cast("long") + min(num_end_tokens, 1)).alias("n_known"),
        lit(num_tokens).cast("long").alias("train_tokens"),
        (col("score") + math.log10((num_end_tokens + 0.5) / smoothed_total)).alias(
            "base_score"
        ),
    )
