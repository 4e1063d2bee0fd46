"""Channel imputation for leads that have no web session.

Channel shares are estimated hierarchically: for the agency, then per tenant, then per tenant and method. Each level
is shrunk towards its parent using a pseudo-count chosen by leave-one-out likelihood.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
)

from spendtrace.operators.joins import lookup_join
from spendtrace.sources.scratch import materialize

PRIOR_STRENGTHS = (3, 10, 30, 100, 300, 1000, 10_000)


def predict_channel_probabilities(
    training: DataFrame, leads: DataFrame, channels: Sequence[str]
) -> DataFrame:
    """Return one row per lead and `channel`, with the non-zero `probability` that the channel is the last touch."""
    positions = range(len(channels))
    channel_counts = array(
        *(count_if(col("last_touch") == channel) for channel in channels)
    )
    by_method = materialize(
        training.groupBy("tenant_id", "method").agg(channel_counts.alias("counts")),
        "channel-counts",
    )
    pooled_counts = array(
        *(expr(f"coalesce(sum(counts[{position}]), 0)") for position in positions)
    ).alias("counts")

    totals = by_method.agg(pooled_counts).first().counts
    global_shares = lit(
        [(count + 1) / (sum(totals) + len(channels)) for count in totals]
    )
    by_tenant = _shrink_to_prior(
        by_method.groupBy("tenant_id")
        .agg(pooled_counts)
        .withColumn("prior", global_shares),
        "tenant_shares",
    )
    with_prior = by_method.join(
        by_tenant.withColumnRenamed("tenant_shares", "prior"), "tenant_id"
    )

    with_method_shares = lookup_join(
        leads, _shrink_to_prior(with_prior, "method_shares"), ["tenant_id", "method"]
    )
    shares = coalesce("method_shares", "tenant_shares", global_shares)
    probabilities = explode(map_from_arrays(lit(list(channels)), shares)).alias(
        "channel", "probability"
    )
    return lookup_join(with_method_shares, by_tenant, ["tenant_id"]).select(
        *leads.columns, probabilities
    )


def _shrink_to_prior(groups: DataFrame, output_column: str) -> DataFrame:
    """Replace each group's `counts` and `prior` with its observed shares shrunk towards the prior."""
    with_size = groups.withColumn(
        "size", expr("aggregate(counts, 0L, (total, count) -> total + count)")
    )
    nonzero_counts = with_size.selectExpr(
        "size", "inline(arrays_zip(counts, prior))"
    ).filter("counts > 0")
    log_likelihoods = nonzero_counts.selectExpr(
        *(
            f"coalesce(sum(counts * ln((counts - 1 + {k} * prior) / (size - 1 + {k}))), 0)"
            for k in PRIOR_STRENGTHS
        )
    ).first()
    _, best_strength = max(zip(log_likelihoods, PRIOR_STRENGTHS))
    shares_sql = f"zip_with(counts, prior, (count, share) -> (count + {best_strength} * share) / (size + {best_strength}))"
    return with_size.withColumn(output_column, expr(shares_sql)).drop(
        "counts", "prior", "size"
    )
