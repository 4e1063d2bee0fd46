"""Daily session forecasts: an exponentially smoothed level per series times weekday seasonality per tenant."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, datediff, expr, greatest, lit

from spendtrace.sources.scratch import materialize

DAYS_PER_WEEK = 7
# Prior strength, in sessions, for shrinking a tenant's weekday seasonality towards that of all tenants.
PRIOR_SESSIONS = 2000


def forecast_sessions(
    daily_sessions: DataFrame,
    start: date,
    horizon_days: int,
    half_life_days: float = 28.0,
) -> DataFrame:
    """Return `actual`, `baseline` and `forecast` for each series with history and each horizon day from `start`.

    The level is an exponentially weighted mean over every day since the tenant's first, treating missing days as
    zero. A single aggregation computes all per-series statistics, so no date spine is needed. The baseline is
    seasonal naive: it repeats the last week before `start`.
    """
    decay = 0.5 ** (1 / half_life_days)
    weekdays = range(DAYS_PER_WEEK)
    with_age = daily_sessions.dropna(subset=["tenant_id", "traffic_date"]).withColumns(
        {
            "age": datediff(lit(start), "traffic_date"),
            "sessions": coalesce("sessions", lit(0)),
        }
    )
    actuals_sql = f"collect_list(struct(-age, sessions)) FILTER (WHERE -age BETWEEN -{DAYS_PER_WEEK} AND {horizon_days - 1})"
    weekday_sum_template = (
        "sum(IF(age > 0 AND pmod(-age, {}) = {}, greatest(sessions, 0), 0))"
    )
    summaries = with_age.groupBy("tenant_id", "channel").agg(
        F.max("age").alias("history"),
        expr(
            f"sum(sessions * pow({decay}D, age - 1)) FILTER (WHERE age > 0) AS weighted"
        ),
        expr(f"map_from_entries({actuals_sql}) AS nearby"),
        *(
            expr(weekday_sum_template.format(DAYS_PER_WEEK, d)).alias(f"on_{d}")
            for d in weekdays
        ),
    )
    series = materialize(summaries.filter("history > 0"), "traffic-series")

    global_totals = [
        (total or 0) + 1
        for total in series.agg(*(F.sum(f"on_{d}") for d in weekdays)).first()
    ]
    tenant_window = Window.partitionBy("tenant_id")
    smoothed_totals = [
        F.sum(f"on_{d}").over(tenant_window)
        + PRIOR_SESSIONS * global_totals[d] / sum(global_totals)
        for d in weekdays
    ]
    weight_sum = (
        1
        - F.pow(
            decay, greatest(F.max("history").over(tenant_window), lit(DAYS_PER_WEEK))
        )
    ) / (1 - decay)
    fitted = series.withColumns(
        {
            "level": greatest(col("weighted") / weight_sum, lit(0.0)),
            "pattern": array(*smoothed_totals),
        }
    )
    return fitted.withColumn(
        "day", expr(f"explode(sequence(0, {horizon_days - 1}))")
    ).selectExpr(
        "tenant_id",
        "channel",
        f"date_add(DATE '{start}', day) AS traffic_date",
        "coalesce(try_element_at(nearby, day), 0) AS actual",
        f"coalesce(try_element_at(nearby, day % {DAYS_PER_WEEK} - {DAYS_PER_WEEK}), 0) AS baseline",
        f"level * {DAYS_PER_WEEK} * pattern[day % {DAYS_PER_WEEK}] / aggregate(pattern, 0D, (total, part) -> total + part) AS forecast",
    )
