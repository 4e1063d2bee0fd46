"""Future revenue of new customers, predicted as expected invoice line count times expected amount per line."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    expr,
    greatest,
    lit,
    try_divide,
    when,
)

from spendtrace.functions.money import REVENUE_TYPE
from spendtrace.operators.joins import lookup_join, union_by_name
from spendtrace.operators.keys import CONTACT_KEY
from spendtrace.operators.ledger import INVOICE, is_booked, revenue_invoices
from spendtrace.settings import Settings

EARLY_DAYS = 30
HORIZON_DAYS = 90
PURCHASE_FREQUENCY_COLUMNS = ("early_lines", "purchase_days", "last_purchase_day")
# Prior strength, in invoice lines, for shrinking a customer's average line amount towards the ledger average.
PRIOR_LINES = 0.5
HIGH_ACTIVITY_LINES = 50


def build_customer_histories(invoices: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate invoices to one row per tenant customer.

    Returns `first_invoice_date`, early revenue, the `PURCHASE_FREQUENCY_COLUMNS`, and later revenue and lines.
    Lines are pre-aggregated by day, so each customer's window partition has at most one row per date.
    """
    is_revenue = is_booked(or_null=settings.corrections.count_null_status)
    daily_totals = (
        revenue_invoices(invoices, null_status=True)
        .filter(col("ledger_id") != settings.agency_ledger)
        .dropna(subset=["contact_id", "invoice_date"])
        .groupBy(*CONTACT_KEY, "invoice_date")
        .agg(
            bool_or(col("source") == INVOICE).alias("converts"),
            count_if(is_revenue).alias("lines"),
            F.sum(when(is_revenue, col("amount"))).alias("amount"),
        )
    )
    first_invoice_date = F.min(when(col("converts"), col("invoice_date"))).over(
        Window.partitionBy(*CONTACT_KEY)
    )
    early_filter = f"FILTER (WHERE lines > 0 AND age BETWEEN 0 AND {EARLY_DAYS - 1})"
    later_filter = f"FILTER (WHERE age BETWEEN {EARLY_DAYS} AND {HORIZON_DAYS - 1})"
    aggregations = {
        "early_revenue": f"CAST(sum(amount) {early_filter} AS {REVENUE_TYPE})",
        "early_lines": f"sum(lines) {early_filter}",
        "purchase_days": f"count(*) {early_filter}",
        "last_purchase_day": f"max(age) {early_filter}",
        "later_revenue": f"CAST(sum(amount) {later_filter} AS {REVENUE_TYPE})",
        "later_lines": f"sum(lines) {later_filter}",
    }
    return (
        daily_totals.withColumn("first_invoice_date", first_invoice_date)
        .withColumn("age", datediff("invoice_date", "first_invoice_date"))
        .groupBy(*CONTACT_KEY, "first_invoice_date")
        .agg(
            *(
                expr(f"coalesce({agg_sql}, 0)").alias(name)
                for name, agg_sql in aggregations.items()
            )
        )
    )


def predict_revenue(training: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `predicted_revenue` to customers, based on their early activity and the `training` histories."""
    line_amount = try_divide(col("early_revenue").cast("double"), "early_lines")
    global_avg = training.agg(avg(line_amount)).first()[0] or 0.0
    ledger_avgs = training.groupBy("ledger_id").agg(
        avg(line_amount).alias("typical_line")
    )
    prior = PRIOR_LINES * coalesce("typical_line", lit(global_avg))
    expected_amount = (col("early_revenue") + prior) / (
        col("early_lines") + PRIOR_LINES
    )
    predictions = lookup_join(
        _predict_expected_lines(training, customers), ledger_avgs, ["ledger_id"]
    )
    return predictions.select(
        *customers.columns,
        (col("expected_lines") * expected_amount).alias("predicted_revenue"),
    )


def _predict_expected_lines(training: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `expected_lines`, from a linear regression of later lines on the `PURCHASE_FREQUENCY_COLUMNS`.

    Customers above `HIGH_ACTIVITY_LINES` are down-weighted to count by relative error, so that a catch-all
    contact with millions of lines cannot dominate the fit.
    """
    # Add one all-zero row so that the model can be fitted even when the training set is empty.
    zeros = dict.fromkeys((*PURCHASE_FREQUENCY_COLUMNS, "later_lines"), lit(0))
    dummy_row = training.sparkSession.range(0, 1, numPartitions=1).withColumns(zeros)
    weight = expr(
        f"pow(greatest(early_lines + later_lines, {HIGH_ACTIVITY_LINES}) / {HIGH_ACTIVITY_LINES}, -2)"
    )
    assembler = VectorAssembler(
        inputCols=list(PURCHASE_FREQUENCY_COLUMNS), outputCol="features"
    )
    regression = LinearRegression(
        labelCol="later_lines", weightCol="weight", solver="normal", regParam=0.01
    )
    model = Pipeline(stages=[assembler, regression]).fit(
        union_by_name(training, dummy_row).withColumn("weight", weight)
    )
    return model.transform(customers).withColumn(
        "expected_lines", greatest("prediction", lit(0.0))
    )
