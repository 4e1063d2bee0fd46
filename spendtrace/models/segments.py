"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    datediff,
    get,
    greatest,
    lit,
    log1p,
)

from spendtrace.functions.money import REVENUE_TYPE
from spendtrace.operators.ledger import get_revenue_join_keys

RFM_COLUMNS = ("recency_days", "purchase_days", "value")


def add_rfm_features(
    customers: DataFrame, revenue_lines: DataFrame, as_of_date: date
) -> DataFrame:
    """Add `RFM_COLUMNS` from the output of `ledger.scope_revenue_lines`, dropping customers with no dated line."""
    rfm_features = (
        revenue_lines.filter("invoice_date IS NOT NULL")
        .groupBy(get_revenue_join_keys(revenue_lines))
        .agg(
            greatest(datediff(lit(as_of_date), F.max("invoice_date")), lit(0)).alias(
                "recency_days"
            ),
            count_distinct("invoice_date").alias("purchase_days"),
            coalesce(F.sum("amount"), lit(0)).cast(REVENUE_TYPE).alias("value"),
        )
    )
    return customers.join(rfm_features, get_revenue_join_keys(revenue_lines)).select(
        *customers.columns, *RFM_COLUMNS
    )


def assign_segments(
    customers: DataFrame, num_segments: int, seed: int = 1
) -> DataFrame:
    """Add `segment` by running k-means on the log-transformed, standardised `RFM_COLUMNS`.

    Segments are numbered in ascending order of monetary value, so that labels stay comparable between runs.
    """
    log_features = array(
        *(log1p(greatest(col(name).cast("double"), lit(0.0))) for name in RFM_COLUMNS)
    )
    if len(customers.select(log_features).distinct().take(2)) < 2:
        return customers.withColumn("segment", lit(0))
    vectorized = customers.withColumn("logs", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    model = Pipeline(
        stages=[scaler, KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01)]
    ).fit(vectorized)
    centroid_values = [
        centroid[RFM_COLUMNS.index("value")]
        for centroid in model.stages[-1].clusterCenters()
    ]
    cluster_ranks = lit(np.argsort(np.argsort(centroid_values)).tolist())
    return model.transform(vectorized).select(
        *customers.columns, get(cluster_ranks, "prediction").alias("segment")
    )
