"""Evaluation metrics for model predictions."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    count,
    covar_pop,
    floor,
    stddev_pop,
    try_divide,
)

from spendtrace.operators.joins import lookup_join
from spendtrace.sources.files import SharedPath
from spendtrace.sources.scratch import materialize

log = logging.getLogger(__name__)


def write_metrics(
    spark: SparkSession, path: str, metrics: Mapping[str, object]
) -> None:
    """Write a model's metrics or parameters to a JSON file and log them."""
    SharedPath(spark, path).publish_text(json.dumps(metrics, indent=2))
    log.info("%s: %s", path, metrics)


def area_under_roc(
    scored: DataFrame, label_column: str, score_column: str
) -> float | None:
    """Compute the ROC AUC from ranks, counting ties as half. Returns None unless both classes are present."""
    ranked = _rank_columns(
        scored.select(label_column, score_column).dropna(), score_column
    )
    class_stats = {
        row[0]: row[1:]
        for row in ranked.groupBy(label_column)
        .agg(count("*"), avg(score_column))
        .collect()
    }
    if len(class_stats) < 2:
        return None
    (num_negatives, _), (num_positives, mean_rank) = (
        class_stats[False],
        class_stats[True],
    )
    return (mean_rank - num_positives / 2) / num_negatives


def rank_correlation(scored: DataFrame, actual: str, predicted: str) -> float | None:
    """Compute Spearman's correlation, averaging tied ranks. Returns None if either column is constant."""
    ranked = _rank_columns(scored.select(actual, predicted).dropna(), actual, predicted)
    stddev_product = stddev_pop(actual) * stddev_pop(predicted)
    return ranked.agg(try_divide(covar_pop(actual, predicted), stddev_product)).first()[
        0
    ]


def _rank_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Replace each value in the columns with its midrank: the count of smaller values plus half the count of equal ones.

    Distinct values are sorted within narrow logarithmic bins, so only the bin totals go through a single partition.
    """
    ranked = df = materialize(df, "scored")
    for column in columns:
        value_counts = (
            df.groupBy(column).count().withColumn("bin", floor(1000 * asinh(column)))
        )
        bin_sizes = value_counts.groupBy("bin").agg(F.sum("count").alias("size"))
        bin_offsets = bin_sizes.selectExpr(
            "bin", "sum(size) OVER (ORDER BY bin) - size AS start"
        )
        rank_sql = f"start + sum(count) OVER (PARTITION BY bin ORDER BY {column}) - count / 2 AS rank"
        ranks = value_counts.join(bin_offsets, "bin").selectExpr(column, rank_sql)
        ranked = (
            lookup_join(ranked, ranks, [column], "inner")
            .drop(column)
            .withColumnRenamed("rank", column)
        )
    return ranked
