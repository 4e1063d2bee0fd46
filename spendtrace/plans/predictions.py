"""Machine learning jobs for scoring, forecasting, segmentation, record linkage and budget allocation.

Jobs that take a `folder` save their model or evaluation metrics there and also log them. Each run needs a new folder.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from spendtrace.models import (
    budget,
    customer_value,
    forecast,
    lead_scoring,
    linkage,
    missing_touch,
    segments,
)
from spendtrace.models.media_mix import fit_media_mix
from spendtrace.models.quality import area_under_roc, write_metrics, rank_correlation
from spendtrace.operators import spend, touches
from spendtrace.operators.joins import union_by_name
from spendtrace.operators.leads import IDENTITY_KEY
from spendtrace.plans.costs import ADSTOCK_RETENTION
from spendtrace.plans.flow import Flow
from spendtrace.plans.returns import OBSERVED_ON
from spendtrace.settings import DEFAULT_SETTINGS, Settings
from spendtrace.sources import read_table
from spendtrace.sources.scratch import (
    materialize,
    materialize_concurrently,
    new_scratch_path,
)


class TrainScorePeriods(NamedTuple):
    """Date ranges for training and scoring. The gap between them gives the training labels time to mature."""

    learn_before: date
    score_from: date
    score_through: date

    def split(self, rows: DataFrame, day: str) -> tuple[DataFrame, DataFrame]:
        """Split rows into training and scoring sets by the `day` column, both read from one materialized copy."""
        is_training = col(day) < self.learn_before
        is_scoring = col(day).between(self.score_from, self.score_through)
        examples_df = materialize(rows.filter(is_training | is_scoring), "examples")
        return examples_df.filter(is_training), examples_df.filter(is_scoring)


ENQUIRER_PERIODS = TrainScorePeriods(
    date(2022, 7, 1), date(2022, 8, 1), date(2022, 9, 30)
)
CUSTOMER_PERIODS = TrainScorePeriods(
    date(2022, 4, 1), date(2022, 6, 1), date(2022, 7, 31)
)


def lead_conversion_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    periods: TrainScorePeriods = ENQUIRER_PERIODS,
    within_days: int = 30,
    folder: str | None = None,
) -> DataFrame:
    """Train and save a model that predicts conversion within `within_days`, then reload it to score recent enquirers."""
    flow = Flow.open(spark, data_dir, settings)
    folder = folder or new_scratch_path(spark, "lead-model")
    enquirers = materialize(flow.enquirers, "enquirers")
    journeys = touches.prior_touch(
        enquirers, flow.sources["web_sessions"], settings.session_rules
    )
    features = lead_scoring.build_enquirer_features(
        journeys, flow.sources["web_forms"], within_days, settings
    )
    training_df, scoring_df = periods.split(features, "lead_date")

    lead_scoring.fit(training_df).save(f"{folder}/model")
    predictions = lead_scoring.score(PipelineModel.load(f"{folder}/model"), scoring_df)
    write_metrics(
        spark,
        f"{folder}/quality.json",
        {"area_under_roc": area_under_roc(predictions, "converted", "score")},
    )
    return predictions


def customer_value_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    periods: TrainScorePeriods = CUSTOMER_PERIODS,
    folder: str | None = None,
) -> DataFrame:
    """Predict a new customer's revenue on days 30 to 89 from their first 30 days, to value recent lead cohorts early."""
    folder = folder or new_scratch_path(spark, "customer-value-model")
    histories = customer_value.build_customer_histories(
        read_table(spark, data_dir, "invoices"), settings
    )
    predictions = customer_value.predict_revenue(
        *periods.split(histories, "first_invoice_date")
    )
    metrics = {
        "rank_correlation": rank_correlation(
            predictions, "later_revenue", "predicted_revenue"
        )
    }
    write_metrics(spark, f"{folder}/quality.json", metrics)
    return predictions.select(
        "ledger_id", "contact_id", "early_revenue", "later_revenue", "predicted_revenue"
    )


def media_mix_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    retention: float = ADSTOCK_RETENTION,
) -> DataFrame:
    """Fit one linear model per tenant that regresses new leads on each channel's adstocked daily spend."""
    flow = Flow.open(spark, data_dir, settings)
    return fit_media_mix(
        spend.build_adstock_series(flow.ad_costs, retention), flow.identities, settings
    )


def missing_touch_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    learn_before: date = date(2022, 8, 1),
    folder: str | None = None,
) -> DataFrame:
    """Predict channel probabilities for leads without a session, and for later leads as a holdout set."""
    flow = Flow.open(spark, data_dir, settings)
    folder = folder or new_scratch_path(spark, "missing-touch-model")
    leads = materialize(
        flow.with_last_touch(flow.identities.dropna(subset=["tenant_id", "lead_utc"])),
        "identities",
    )
    is_training = isnotnull("last_touch") & (
        col("lead_utc").cast("date") < learn_before
    )
    channels = settings.last_touch_rules.channels
    predictions = missing_touch.predict_channel_probabilities(
        leads.filter(is_training), leads.filter(~is_training), channels
    )
    metrics_df = predictions.filter("channel = last_touch").selectExpr(
        "count(*) AS leads", "-avg(ln(probability)) AS log_loss"
    )
    write_metrics(spark, f"{folder}/quality.json", metrics_df.first().asDict())
    return predictions.select(*IDENTITY_KEY, "channel", "last_touch", "probability")


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    start: date = date(2022, 10, 1),
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast daily sessions per tenant and channel, alongside actuals and a weekly seasonal naive baseline."""
    return forecast.forecast_sessions(
        Flow.open(spark, data_dir, settings).daily_traffic, start, horizon_days
    )


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    observed_on: date = OBSERVED_ON,
    count: int = 5,
) -> DataFrame:
    """Segment converted ledger customers by recency, frequency and monetary value (RFM), with their last-touch channel."""
    flow = Flow.open(spark, data_dir, settings)
    conversions = flow.with_last_touch(flow.credit(flow.ledger_buyers))
    customers = conversions.selectExpr(
        "tenant_id", "entity_id AS contact_id", "last_touch"
    )
    rfm_features = materialize(
        segments.add_rfm_features(customers, flow.revenue_lines, observed_on),
        "customers",
    )
    return segments.assign_segments(rfm_features, count)


def probabilistic_lead_linkage(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    min_probability: float = 0.5,
    folder: str | None = None,
) -> DataFrame:
    """Fit match weights for partial agreement on phones, emails and dates, and link buyers that exact matching misses."""
    flow = Flow.open(spark, data_dir, settings)
    folder = folder or new_scratch_path(spark, "linkage-model")
    buyer_match_status, enquiries = materialize_concurrently(
        sightings=flow.buyer_sightings,
        enquiries=linkage.get_daily_enquiries(
            linkage.lead_records(flow.sources, settings), settings
        ),
    )
    buyer_values = materialize(
        linkage.buyer_values(flow.sources, buyer_match_status, settings), "buyer-values"
    )
    buyers = materialize(
        linkage.summarize_buyers(buyer_values, buyer_match_status), "buyers"
    )
    candidate_pairs = materialize(
        linkage.compare_candidate_pairs(
            buyer_values, buyers, enquiries, min_probability
        ),
        "compared-pairs",
    )
    weights = linkage.fit_match_weights(
        candidate_pairs, linkage.count_pairs(buyers, enquiries)
    )
    write_metrics(spark, f"{folder}/weights.json", weights._asdict())
    return linkage.predict_links(
        buyer_match_status, candidate_pairs, weights, min_probability
    )


def budget_allocation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    month: date = date(2022, 11, 1),
) -> DataFrame:
    """Fit a diminishing-returns curve per channel and recommend how each tenant should allocate a month's spend.

    Last touches keep their full channel labels here, so that display leads are attributed to display ads and
    organic social leads are not attributed to the professional network.
    """
    flow = Flow.open(spark, data_dir, settings.corrected(full_channel_labels=True))
    lead_columns = ("tenant_id", "client_id", "lead_date")
    outcomes = union_by_name(
        flow.enquirers.selectExpr(*lead_columns, "true AS enquired"),
        flow.conversions.select(*lead_columns, "revenue"),
    )
    history = materialize(
        budget.build_channel_history(
            flow.with_last_touch(outcomes), flow.monthly_costs
        ),
        "channel-history",
    )
    return budget.allocate_budget(
        history, month.replace(day=1), flow.settings.last_touch_rules.channels
    )
