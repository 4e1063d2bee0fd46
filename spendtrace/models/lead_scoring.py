"""Lead scoring: a new enquirer's near-term conversion probability, using only features known at their first lead."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    greatest,
    hour,
    least,
    lit,
    substring,
)

from spendtrace.functions.channels import fill_unknown_channel
from spendtrace.functions.dates import to_local_time
from spendtrace.operators.joins import union_by_name
from spendtrace.operators.leads import form_phone_keys
from spendtrace.settings import Settings

ENQUIRER_KEY = ("tenant_id", "phone")
FEATURES = (
    "tenant_id",
    "method",
    "form_name",
    "number_kind",
    "daypart",
    "closing_channel",
    "engagement",
)
# Inverse variance of the coefficient prior. Shrinks small tenants towards the overall conversion rate.
PRIOR_PRECISION = 4.0
_PROBABILITY_EPSILON = 1e-6


def build_enquirer_features(
    journeys: DataFrame, forms: DataFrame, within_days: int, settings: Settings
) -> DataFrame:
    """Return `ENQUIRER_KEY` with `lead_date`, the `converted` label and the `FEATURES`.

    Args:
        journeys: Enquirers with the columns from `touches.prior_touch`, computed as of the lead.
        forms: Raw form submissions, used to look up the name of the form that started the enquiry.
        within_days: Maximum days from lead to sale for the enquirer to count as converted.
        settings: Agency configuration.
    """
    join_keys = ["phone", "tenant_id", "lead_utc"]
    form_names = (
        form_phone_keys(forms, settings)
        .groupBy(*join_keys)
        .agg(F.min("form_name").alias("form_name"))
    )
    with_features = journeys.join(form_names, join_keys, "left").withColumns(
        {
            "converted": coalesce(col("days_to_sale") <= within_days, lit(False)),
            # The country code plus the next digit distinguishes mobile, landline and malformed numbers.
            "number_kind": substring(
                "phone", 1, len(settings.phone_plan.country_code) + 1
            ),
            "daypart": floor(
                hour(to_local_time("lead_utc", settings.time_zone)) / 3
            ).cast("string"),
            "closing_channel": fill_unknown_channel("prior_touch"),
            "engagement": expr("least(coalesce(prior_touches, 0), 6) / 3"),
        }
    )
    return with_features.select("phone", "lead_date", "converted", *FEATURES)


def fit(training: DataFrame) -> PipelineModel:
    """Fit an L2-regularised logistic regression. Feature hashing handles unseen tenants and forms without a vocabulary."""
    # Add one dummy row per class so that the model can be fitted on an empty or single-class training set.
    dummy_rows = training.sparkSession.range(0, 2, numPartitions=1).select(
        col("id").cast("double").alias("label")
    )
    examples = union_by_name(
        training.withColumn("label", col("converted").cast("double")), dummy_rows
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=2**15
    )
    regression = LogisticRegression(
        regParam=PRIOR_PRECISION / examples.count(), standardization=False, maxIter=20
    )
    return Pipeline(stages=[hasher, regression]).fit(examples)


def score(model: PipelineModel, enquirers: DataFrame) -> DataFrame:
    """Return `ENQUIRER_KEY` with `converted` and a `score` strictly between 0 and 1."""
    probability = vector_to_array(col("probability"))[1]
    clipped = least(
        greatest(probability, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )
    return model.transform(enquirers).select(
        *ENQUIRER_KEY, "converted", clipped.alias("score")
    )
