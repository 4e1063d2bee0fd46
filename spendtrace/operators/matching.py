"""Match leads to the buyers they converted into.

Buyers come from two paths, a ledger or an uploaded sales list, and are conformed to a common *buyer
key* schema: `(path, tenant_id, entity_id, sale_date, client_name, revenue, key_type, match_key, copies)`.
A lead matches a buyer key in the same tenant when the keys are equal and the lead's local date is on or
before `sale_date`.

Placeholders such as `000` create hot keys with many leads and many buyers. Only `find_all_matches`, which
returns every pair, performs the many-to-many join. All other operators pre-aggregate one side first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    lag,
    lead,
    least,
    when,
)

from spendtrace.functions.dates import to_local_date, to_micros
from spendtrace.functions.money import safe_divide
from spendtrace.operators.joins import lookup_join, union_by_name
from spendtrace.operators.keys import MATCH_KEY_COLUMNS, extract_lead_match_keys
from spendtrace.operators.leads import CALL_METHOD
from spendtrace.operators.range_join import join_on_date_order
from spendtrace.operators.ranking import (
    ascending_sort_key,
    first_per_group,
    sort_aggregate,
)
from spendtrace.settings import Settings

LEDGER = "ledger"
UPLOAD = "upload"
BUYER_KEY = ("entity_id", "tenant_id", "path")
MATCH_KINDS = ("call_phone", "form_phone", "form_email")

_LEAD_BEFORE_SALE = "lead_date <= sale_date"
_MATCHED_LEAD_COLUMNS = ("phone", "client_id", "method", "lead_utc", "days_to_sale")


def ledger_buyers(customer_keys: DataFrame) -> DataFrame:
    """Map ledger customers to buyer keys. A contact converts once, on its first invoice, with its lifetime revenue."""
    return customer_keys.selectExpr(
        f"'{LEDGER}' AS path",
        "contact_id AS entity_id",
        "first_invoice_date AS sale_date",
        "CAST(NULL AS STRING) AS client_name",
        "revenue",
        *MATCH_KEY_COLUMNS,
        "copies",
    )


def upload_buyers(sale_keys: DataFrame) -> DataFrame:
    """Map uploaded sales to buyer keys. A repeat buyer converts once per sale."""
    return sale_keys.selectExpr(
        f"'{UPLOAD}' AS path",
        "sale_id AS entity_id",
        "sale_date",
        "client_name",
        "revenue",
        *MATCH_KEY_COLUMNS,
        "1L AS copies",
    )


def days_to_sale(matches: DataFrame) -> DataFrame:
    """Add the number of calendar days from `lead_date` to `sale_date`."""
    return matches.withColumn("days_to_sale", datediff("sale_date", "lead_date"))


def find_all_matches(
    buyers: DataFrame, leads: DataFrame, settings: Settings
) -> DataFrame:
    """Return every matching pair of buyer key and lead, with `match_kind` and `days_to_sale`."""
    lead_keys = _with_lead_date(extract_lead_match_keys(leads), settings).withColumn(
        "match_kind", _match_kind()
    )
    return days_to_sale(
        join_on_date_order(
            lead_keys, buyers, MATCH_KEY_COLUMNS, ("lead_date", "sale_date")
        )
    )


def find_contact_matches(
    buyers: DataFrame, leads: DataFrame, settings: Settings
) -> DataFrame:
    """Run `find_all_matches` on ledger buyers and individual leads, returning ledger column names."""
    contact_columns = (
        "tenant_id",
        "entity_id AS contact_id",
        "sale_date AS first_invoice_date",
    )
    matches = find_all_matches(buyers.drop("revenue"), leads, settings)
    return matches.selectExpr(
        *contact_columns, "match_kind", "lead_id", *_MATCHED_LEAD_COLUMNS
    )


def find_sale_matches(
    buyers: DataFrame, identities: DataFrame, settings: Settings
) -> DataFrame:
    """Run `find_all_matches` on uploaded sales and lead identities, returning sales list column names."""
    sale_columns = (
        "tenant_id",
        "entity_id AS sale_id",
        "client_name",
        "sale_date",
        "revenue",
    )
    return find_all_matches(buyers, identities.drop("leads"), settings).selectExpr(
        *sale_columns, "match_kind", *_MATCHED_LEAD_COLUMNS
    )


def join_leads_before_sale(
    buyers: DataFrame, first_leads: DataFrame, settings: Settings
) -> DataFrame:
    """Join buyer keys to matching leads and add `days_to_sale`. Expects leads pre-aggregated to a few rows per key."""
    return days_to_sale(
        lookup_join(
            buyers,
            _with_lead_date(first_leads, settings),
            MATCH_KEY_COLUMNS,
            "inner",
            _LEAD_BEFORE_SALE,
        )
    )


def match_first_leads(
    buyers: DataFrame, leads: DataFrame, settings: Settings, few_buyers: bool = False
) -> DataFrame:
    """Return one row per matched buyer, with its earliest matching lead.

    If any lead for a key precedes a sale, so does the key's earliest lead. Leads are therefore aggregated
    to the earliest per key before the join, and do not need to be deduplicated beforehand.

    Ties are broken by the smallest method, lead id and visitor id, then by the sale's columns. Uploaded
    sales are attributed to an identity rather than a lead, so lead id is not a tiebreaker for them.

    With `few_buyers`, leads are prefiltered by a semi join on the buyer keys. `buyers` is then read twice,
    so it should be materialized.
    """
    lead_keys = extract_lead_match_keys(leads)
    first_leads = sort_aggregate(
        (
            lookup_join(
                lead_keys,
                buyers.select(*MATCH_KEY_COLUMNS),
                MATCH_KEY_COLUMNS,
                "left_semi",
            )
            if few_buyers
            else lead_keys
        ),
        MATCH_KEY_COLUMNS,
        F.min(ascending_sort_key("lead_utc", "method", "lead_id", "client_id")).alias(
            "lead"
        ),
        F.min(ascending_sort_key("lead_utc", "method", "client_id"))["client_id"].alias(
            "identity_client_id"
        ),
    ).selectExpr(
        *MATCH_KEY_COLUMNS,
        "lead.lead_utc",
        "lead.method",
        "lead.lead_id",
        "lead.client_id",
        "identity_client_id",
    )
    candidates = join_leads_before_sale(buyers, first_leads, settings).withColumns(
        {
            "lead_id": expr(f"IF(path = '{LEDGER}', lead_id, NULL)"),
            "client_id": expr(f"IF(path = '{LEDGER}', client_id, identity_client_id)"),
        }
    )
    sort_columns = (
        "lead_utc",
        "method",
        "lead_id",
        "client_id",
        "sale_date",
        "client_name",
        "revenue",
        "lead_date",
    )
    return days_to_sale(first_per_group(candidates, BUYER_KEY, sort_columns))


def match_nearest_leads(
    buyers: DataFrame, leads: DataFrame, lookback_days: int, settings: Settings
) -> DataFrame:
    """Return one row per buyer matched within the lookback window, with its latest matching lead.

    This is an as-of join. Leads are deduplicated to the latest per key and day, each valid until the key's
    next lead date. A buyer key therefore matches at most one row, out of at most one per calendar day.
    """
    sort_columns = ("latest_first", "method", "lead_id", "client_id", "lead_utc")
    lead_keys = _with_lead_date(extract_lead_match_keys(leads), settings).withColumn(
        "latest_first", -to_micros("lead_utc")
    )
    latest_per_day = first_per_group(
        lead_keys, [*MATCH_KEY_COLUMNS, "lead_date"], sort_columns
    )
    lead_intervals = latest_per_day.withColumn(
        "superseded", lead("lead_date").over(_match_key_window("lead_date"))
    )
    join_condition = (
        f"datediff(sale_date, lead_date) BETWEEN 0 AND {lookback_days:d}"
        " AND (superseded IS NULL OR sale_date < superseded)"
    )
    candidates = days_to_sale(
        lookup_join(buyers, lead_intervals, MATCH_KEY_COLUMNS, "inner", join_condition)
    )
    return first_per_group(candidates, BUYER_KEY, [*sort_columns, "days_to_sale"]).drop(
        "latest_first"
    )


def enquirers(buyers: DataFrame, leads: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per tenant and phone, with its first lead and the first sale that any of its leads matches.

    Buyers are deduplicated to distinct sale dates per key, and leads to the earliest per phone and key.
    Each remaining lead then joins only to the first sale date on or after its own date.
    """
    sale_dates = buyers.select(*MATCH_KEY_COLUMNS, "sale_date").dropna().distinct()
    sale_dates = sale_dates.withColumn(
        "previous_sale", lag("sale_date").over(_match_key_window("sale_date"))
    )
    lead_keys = extract_lead_match_keys(leads).filter("phone IS NOT NULL")
    earliest_lead = F.min(ascending_sort_key("lead_utc", "method", "client_id")).alias(
        "lead"
    )
    first_leads = sort_aggregate(
        lead_keys, [*MATCH_KEY_COLUMNS, "phone"], earliest_lead
    ).selectExpr("*", "lead.lead_utc")
    is_next_sale = (
        f"{_LEAD_BEFORE_SALE} AND (previous_sale IS NULL OR previous_sale < lead_date)"
    )
    with_next_sale = lookup_join(
        _with_lead_date(first_leads, settings),
        sale_dates,
        MATCH_KEY_COLUMNS,
        "left",
        is_next_sale,
    )
    aggregations = F.min("lead").alias("lead"), F.min("sale_date").alias("sale_date")
    outcomes = sort_aggregate(
        with_next_sale, ["tenant_id", "phone"], *aggregations
    ).selectExpr(
        "tenant_id",
        "phone",
        "lead.method",
        "lead.client_id",
        "lead.lead_utc",
        "sale_date",
    )
    return days_to_sale(_with_lead_date(outcomes, settings))


def buyer_sightings(
    buyers: DataFrame, sales: DataFrame, leads: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per tenant and buyer, matched or not, with its match status.

    Each `MATCH_KINDS` column is true if the buyer has a match of that kind. `sale_date` is the buyer's latest
    sale date. `lead_date` is the earliest date of any lead that shares a key with the buyer, even if it is
    after `sale_date`. `sales` is the raw sales list, used to include sales that have no usable key.
    """
    first_seen_columns = [
        to_local_date(
            F.min(when(_match_kind() == kind, col("lead_utc"))), settings.time_zone
        ).alias(kind)
        for kind in MATCH_KINDS
    ]
    first_lead_dates = (
        extract_lead_match_keys(leads)
        .groupBy(*MATCH_KEY_COLUMNS)
        .agg(*first_seen_columns)
    )
    all_sales = sales.selectExpr(
        "sale_id AS entity_id", "tenant_id", f"'{UPLOAD}' AS path", "sale_date"
    )
    return (
        union_by_name(
            lookup_join(buyers, first_lead_dates, MATCH_KEY_COLUMNS), all_sales
        )
        .filter("tenant_id IS NOT NULL")
        .groupBy(*BUYER_KEY)
        .agg(
            *(
                expr(f"count_if({kind} <= sale_date) > 0 AS {kind}")
                for kind in MATCH_KINDS
            ),
            expr("count(match_key) > 0 AS has_key"),
            F.max("sale_date").alias("sale_date"),
            F.min("sale_date").alias("first_sale_date"),
            F.min(least(*MATCH_KINDS)).alias("lead_date"),
        )
        .withColumn("matched", expr(" OR ".join(MATCH_KINDS)))
    )


def compute_match_coverage(match_status: DataFrame) -> DataFrame:
    """Aggregate `buyer_sightings` into the match rate and counts by match kind, per tenant and path."""
    counts = match_status.groupBy("tenant_id", "path").agg(
        count("*").alias("buyers"),
        count_if("matched").alias("matched"),
        *(count_if(kind).alias(f"by_{kind}") for kind in MATCH_KINDS),
    )
    return counts.withColumn("match_rate", safe_divide("matched", "buyers"))


def find_unmatched_buyers(match_status: DataFrame) -> DataFrame:
    """Return the unmatched rows of `buyer_sightings`, each with the first `reason` that applies."""
    reason = (
        when(~col("has_key"), "no_key")
        .when(isnull("lead_date"), "no_lead")
        .when(isnull("sale_date"), "undated_sale")
        .otherwise("lead_after_sale")
    )
    unmatched = match_status.filter("NOT matched")
    return unmatched.select(
        "path",
        "tenant_id",
        "entity_id",
        "sale_date",
        "lead_date",
        reason.alias("reason"),
    )


def _with_lead_date(leads: DataFrame, settings: Settings) -> DataFrame:
    return leads.withColumn("lead_date", to_local_date("lead_utc", settings.time_zone))


def _match_kind() -> Column:
    return expr(f"concat(IF(method = '{CALL_METHOD}', 'call_', 'form_'), key_type)")


def _match_key_window(date_column: str) -> WindowSpec:
    return Window.partitionBy(*MATCH_KEY_COLUMNS).orderBy(date_column)
