"""Bootstrap confidence intervals for return on spend."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    xxhash64,
)

from spendtrace.functions.kernels import run_kernel
from spendtrace.functions.money import safe_divide
from spendtrace.operators.joins import lookup_join
from spendtrace.operators.matching import BUYER_KEY
from spendtrace.operators.report import COHORT_KEY, attach_monthly_cost
from spendtrace.sources.scratch import materialize

NUM_REPLICATES = 1000
TAIL_PROBABILITY = 0.05
STRATUM_ROWS = 2000


def bootstrap_roi_intervals(
    conversions: DataFrame, monthly_costs: DataFrame, stratum_rows: int = STRATUM_ROWS
) -> DataFrame:
    """Compute the ROI and its bootstrap 5th and 95th percentiles for each cohort with a positive cost.

    Each replicate resamples the cohort's conversions with replacement, at the original sample size. To parallelize the
    work, each cohort is hash-partitioned into strata of about `stratum_rows` rows, and each stratum generates only the
    draws allocated to it. Seeds are derived from the keys, so task retries are deterministic.
    """
    attributed = conversions.filter("last_touch IS NOT NULL").select(
        *COHORT_KEY,
        coalesce("revenue", lit(0)).alias("revenue"),
        xxhash64(*BUYER_KEY).alias("lot"),
    )
    attributed = materialize(attributed, "cohort-revenue")
    totals = attributed.groupBy(*COHORT_KEY).agg(
        count("*").alias("conversions"), F.sum("revenue").alias("total")
    )
    cohorts = attach_monthly_cost(totals, monthly_costs.filter("cost > 0"), "inner")
    cohort_columns = (*COHORT_KEY, "conversions", "total", "cost")

    stratum_revenues = materialize(
        lookup_join(attributed, cohorts, COHORT_KEY, "inner")
        .groupBy(
            *cohort_columns,
            pmod("lot", ceil(col("conversions") / stratum_rows)).alias("stratum"),
        )
        .agg(sort_array(collect_list(col("revenue").cast("double"))).alias("revenues")),
        "strata",
    )
    row_offset = F.sum("size").over(
        Window.partitionBy(*COHORT_KEY).orderBy("stratum")
    ) - col("size")
    stratum_offsets = stratum_revenues.withColumn("size", size("revenues")).select(
        *COHORT_KEY, "stratum", row_offset.alias("start")
    )
    strata = lookup_join(
        stratum_revenues, stratum_offsets, [*COHORT_KEY, "stratum"], "inner"
    ).repartition(*COHORT_KEY, "stratum")
    resampled_totals = run_kernel(
        _resample_stratum_totals,
        "revenues",
        "start",
        "conversions",
        xxhash64(*COHORT_KEY),
    )
    replicates = (
        strata.select(
            *cohort_columns, posexplode(resampled_totals).alias("replicate", "drawn")
        ).groupBy(*cohort_columns, "replicate")
        # Sum as decimals so that the result does not depend on the order in which strata are aggregated.
        .agg(F.sum(col("drawn").cast("decimal(28,2)")).alias("drawn"))
    )
    low, high = (
        expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY drawn)")
        for quantile in (TAIL_PROBABILITY, 1 - TAIL_PROBABILITY)
    )
    bounds = replicates.groupBy(*cohort_columns).agg(
        low.alias("low"), high.alias("high")
    )
    roi_numerators = {"roi": "total", "roi_low": "low", "roi_high": "high"}
    return bounds.select(
        *COHORT_KEY,
        "conversions",
        *(
            safe_divide(numerator, "cost").alias(name)
            for name, numerator in roi_numerators.items()
        ),
    )


def _resample_stratum_totals(
    revenues: np.ndarray, start: int, conversions: int, cohort: int
) -> np.ndarray:
    """Return the resampled revenue total per replicate for the stratum that begins at row offset `start`.

    If the stratum covers its whole cohort, its totals are already final. Only the two percentiles are then returned,
    to avoid shuffling the other replicates. Recomputing the percentiles on that pair yields the same values.
    """
    seed = cohort % 2**64
    draw_counts = count_draws_before(
        start + len(revenues), conversions, seed
    ) - count_draws_before(start, conversions, seed)
    sample_indices = np.random.default_rng([seed, start]).integers(
        len(revenues), size=draw_counts.sum()
    )
    totals = np.bincount(
        np.repeat(np.arange(NUM_REPLICATES), draw_counts),
        revenues[sample_indices],
        NUM_REPLICATES,
    )
    tail_size = int(NUM_REPLICATES * TAIL_PROBABILITY)
    return (
        np.sort(totals)[[tail_size, -1 - tail_size]]
        if len(revenues) == conversions
        else totals
    )


def count_draws_before(row_index: int, num_rows: int, seed: int) -> np.ndarray:
    """Count, per replicate, how many of `num_rows` uniform draws from `[0, num_rows)` fall below `row_index`.

    The range is repeatedly bisected, and its draws are split by a binomial sample seeded with the range bounds. All
    strata therefore derive the same multinomial sample without coordination.
    """
    low, high = 0, num_rows
    draws_before = np.zeros(NUM_REPLICATES, np.int64)
    draws_in_range = np.full(NUM_REPLICATES, num_rows)
    while low < row_index < high:
        middle = (low + high) // 2
        left_draws = np.random.default_rng([seed, low, high]).binomial(
            draws_in_range, (middle - low) / (high - low)
        )
        if row_index < middle:
            high, draws_in_range = middle, left_draws
        else:
            low = middle
            draws_before = draws_before + left_draws
            draws_in_range = draws_in_range - left_draws
    return draws_before + draws_in_range if row_index == high else draws_before
