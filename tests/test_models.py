"""Model tests: holdout accuracy, no data leakage, and sensible output when there is no history."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from spendtrace.models import budget
from spendtrace.plans import predictions
from tests.messy import generate_messy_tables
from tests.support import (
    assert_rows,
    run_sql,
    run_reference_sql,
    to_tuples,
    write_tables,
)


def to_pandas_df(df):
    return df.toArrow().to_pandas()


def read_model_summary(folder, name="quality"):
    return json.loads((folder / f"{name}.json").read_text())


def test_lead_conversion_model_ranks_holdout_leads(spark, sample_dir, tmp_path):
    data_dir = sample_dir("sf0.01")
    scored = to_pandas_df(
        predictions.lead_conversion_model(spark, data_dir, folder=str(tmp_path))
    )

    outcomes = run_reference_sql(data_dir, "enquirer_outcomes").to_pandas()
    holdout = outcomes[outcomes.lead_date.between(date(2022, 8, 1), date(2022, 9, 30))]
    assert Counter(zip(scored.tenant_id, scored.phone, scored.converted)) == Counter(
        zip(holdout.tenant_id, holdout.phone, holdout.days_to_sale <= 30)
    )
    assert scored.score.between(0, 1, inclusive="neither").all()
    pos_scores, neg_scores = (
        scored.score[scored.converted == outcome].to_numpy()
        for outcome in (True, False)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert auc > 0.62
    assert read_model_summary(tmp_path)["area_under_roc"] == pytest.approx(
        auc, abs=1e-3
    )
    assert scored.score.mean() == pytest.approx(scored.converted.mean(), abs=0.05)


def test_lead_conversion_model_does_not_leak_future_events(spark, tmp_path):
    # Synthetic leads: 40 in May, of which only the organic search leads convert, and 2 in August.
    def make_lead(lead_id, time, source):
        form = (
            "T",
            f"F{lead_id}",
            f"04000000{lead_id:02}",
            None,
            "Contact",
            str(lead_id),
            time,
        )
        return form, (str(lead_id), time - timedelta(hours=1), source, source, None)

    def make_sale(lead_id, day):
        return (
            f"S{lead_id}",
            "T",
            None,
            day,
            Decimal(1),
            f"04000000{lead_id:02}",
            None,
            None,
            None,
            None,
        )

    leads = [
        make_lead(
            n, datetime(2022, 5 if n < 40 else 8, 9), "organic" if n % 2 else "email"
        )
        for n in range(42)
    ]
    forms, sessions = map(list, zip(*leads))
    sales = [make_sale(lead_id, date(2022, 5, 20)) for lead_id in range(1, 40, 2)]
    base_tables = {
        "web_forms": forms,
        "web_sessions": sessions,
        "uploaded_sales": sales,
    }
    future_tables = {
        "web_sessions": [
            *sessions,
            ("40", datetime(2022, 8, 10), "organic", "organic", None),
        ],
        "uploaded_sales": [*sales, make_sale(40, date(2022, 8, 20))],
    }

    before_df = predictions.lead_conversion_model(
        spark, write_tables(tmp_path / "known", base_tables)
    )
    after_df = predictions.lead_conversion_model(
        spark, write_tables(tmp_path / "later", base_tables | future_tables)
    )

    email_lead, search_lead = sorted(to_tuples(before_df.select("phone", "score")))
    assert email_lead[1] < 0.5 < search_lead[1]
    assert_rows(
        after_df.select("phone", "score", "converted"),
        [(*email_lead, True), (*search_lead, False)],
    )


def test_customer_value_model_ranks_holdout_customers(spark, sample_dir, tmp_path):
    data_dir = sample_dir("sf0.1")
    result_df = predictions.customer_value_model(spark, data_dir, folder=str(tmp_path))

    revenue_sql = """
        SELECT ledger_id, contact_id,
            coalesce(sum(amount) FILTER (invoice_date - since BETWEEN 0 AND 29), 0),
            coalesce(sum(amount) FILTER (invoice_date - since BETWEEN 30 AND 89), 0)
        FROM (
            SELECT ledger_id, contact_id, min(invoice_date) AS since FROM invoices
            WHERE source = 'Invoices' AND coalesce(status, '') IN ('PAID', 'AUTHORISED', '') GROUP BY ALL
        )
        LEFT JOIN (FROM invoices WHERE source IN ('Invoices', 'Credit Notes') AND status IN ('PAID', 'AUTHORISED', ''))
            USING (ledger_id, contact_id)
        WHERE ledger_id <> 'AGENCY' AND contact_id IS NOT NULL AND since BETWEEN '2022-06-01' AND '2022-07-31'
        GROUP BY ALL
    """
    assert_rows(
        result_df.drop("predicted_revenue"), to_tuples(run_sql(data_dir, revenue_sql))
    )
    scored = to_pandas_df(result_df)
    correlation = (
        scored.later_revenue.astype(float).rank().corr(scored.predicted_revenue.rank())
    )
    assert correlation > 0.25
    assert read_model_summary(tmp_path)["rank_correlation"] == pytest.approx(
        correlation, abs=0.01
    )
    assert scored.predicted_revenue.sum() == pytest.approx(
        float(scored.later_revenue.sum()), rel=0.3
    )


def test_customer_value_model_does_not_leak_target_revenue(spark, tmp_path):
    def make_invoice(contact, month, amount, ledger="L"):
        return (
            ledger,
            contact,
            date(2022, month, 5),
            "Invoices",
            "PAID",
            Decimal(amount),
            None,
        )

    invoices = [
        make_invoice("old", 1, 50),
        make_invoice("old", 3, 70),
        make_invoice("new", 6, 40),
        make_invoice("new", 6, 90, ledger="unseen"),
    ]
    before_df = predictions.customer_value_model(
        spark, write_tables(tmp_path / "known", {"invoices": invoices})
    )
    future_tables = {"invoices": [*invoices, make_invoice("new", 8, 9000)]}
    after_df = predictions.customer_value_model(
        spark, write_tables(tmp_path / "later", future_tables)
    )

    assert (to_pandas_df(before_df).predicted_revenue > 0).all()
    assert_rows(
        after_df.drop("later_revenue"), to_tuples(before_df.drop("later_revenue"))
    )


@pytest.mark.parametrize("dataset", ["messy", "sample"])
def test_media_mix_model_matches_ridge_regression(
    spark, messy_dir, sample_dir, dataset
):
    data_dir = messy_dir if dataset == "messy" else sample_dir("sf0.01")
    identities = (
        run_reference_sql(data_dir, "lead_identities")
        .to_pandas()
        .dropna(subset="lead_local")
    )
    lead_counts = Counter(zip(identities.tenant_id, identities.lead_local.dt.date))
    expected = []
    for tenant, adstock in (
        run_reference_sql(data_dir, "spend_carryover").to_pandas().groupby("tenant_id")
    ):
        features = (
            adstock.pivot(index="cost_date", columns="channel", values="carried") / 100
        ).assign(intercept=1.0)
        penalties = np.eye(features.shape[1])[:-1]
        targets = [lead_counts[tenant, day] for day in features.index] + [0] * len(
            penalties
        )
        coefs = np.linalg.lstsq(np.vstack([features, penalties]), targets)[0]
        expected += [
            (tenant, term, float(coef), len(features))
            for term, coef in zip(features.columns, coefs)
        ]
    assert_rows(predictions.media_mix_model(spark, data_dir), expected)


def test_missing_touch_model_beats_class_prior_baseline(spark, sample_dir, tmp_path):
    data_dir = sample_dir("sf0.1")
    scored = to_pandas_df(
        predictions.missing_touch_model(spark, data_dir, folder=str(tmp_path))
    )

    leads = (
        run_reference_sql(data_dir, "lead_identities")
        .to_pandas()
        .dropna(subset=["tenant_id", "lead_utc"])
    )
    leads = leads.merge(
        run_reference_sql(data_dir, "visitor_last_touch").to_pandas(),
        on="client_id",
        how="left",
    )
    train_mask = leads.last_touch.notna() & (leads.lead_utc < datetime(2022, 8, 1))
    lead_probs = scored.groupby(
        ["tenant_id", "phone", "email", "method", "client_id"], dropna=False
    ).probability
    assert lead_probs.size().tolist() == [6] * (~train_mask).sum()
    assert np.allclose(lead_probs.sum(), 1) and (scored.probability > 0).all()
    true_class = scored[scored.channel == scored.last_touch]
    log_loss = -np.log(true_class.probability).mean()
    assert (
        log_loss
        < -np.log(
            true_class.channel.map(
                leads.last_touch[train_mask].value_counts(normalize=True)
            )
        ).mean()
    )
    assert read_model_summary(tmp_path) == {
        "leads": len(true_class),
        "log_loss": pytest.approx(log_loss),
    }


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    data_dir = sample_dir("sf0.1")
    start = date(2022, 10, 1)
    result_df = predictions.traffic_forecast(spark, data_dir)

    daily = to_tuples(run_reference_sql(data_dir, "daily_traffic_by_channel"))
    sessions = Counter(
        {
            (t, channel, day): count or 0
            for t, day, channel, count in daily
            if t is not None and day
        }
    )
    expected = [
        (
            *series,
            day,
            sessions[*series, day],
            sessions[*series, start + timedelta((day - start).days % 7 - 7)],
        )
        for series in {key[:2] for key in sessions if key[2] < start}
        for day in (start + timedelta(offset) for offset in range(28))
    ]
    assert_rows(result_df.drop("forecast"), expected)
    rows = to_pandas_df(result_df)
    assert (rows.forecast >= 0).all()
    assert ((rows.forecast - rows.actual) ** 2).sum() < 0.7 * (
        (rows.baseline - rows.actual) ** 2
    ).sum()


def test_forecast_does_not_leak_horizon_actuals(spark, tmp_path):
    tables = generate_messy_tables(seed=1)
    spike_rows = [
        (profile, "202210020900", "google", "organic", None, 5000)
        for profile in ("G1", "G2", "G3")
    ]
    spike_tables = {**tables, "site_traffic": [*tables["site_traffic"], *spike_rows]}
    before_df = predictions.traffic_forecast(
        spark, write_tables(tmp_path / "known", tables)
    )
    after_df = predictions.traffic_forecast(
        spark, write_tables(tmp_path / "later", spike_tables)
    )
    assert to_pandas_df(after_df).actual.sum() > to_pandas_df(before_df).actual.sum()
    assert_rows(after_df.drop("actual"), to_tuples(before_df.drop("actual")))


def test_segments_are_compact_and_ordered_by_value(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    result_df = predictions.customer_segments(spark, data_dir)

    invoices_by_contact = (
        run_reference_sql(data_dir, "revenue_invoices")
        .to_pandas()
        .dropna(subset="invoice_date")
        .groupby("contact_id")
    )
    as_of = date(2022, 10, 31)
    rfm = {
        contact: (
            max((as_of - invoices.invoice_date.max()).days, 0),
            invoices.invoice_date.nunique(),
            invoices.amount.sum(),
        )
        for contact, invoices in invoices_by_contact
    }
    expected = [
        (tenant, contact, last_touch, *rfm[contact])
        for path, tenant, contact, *_, last_touch in to_tuples(
            run_reference_sql(data_dir, "attributed_conversions")
        )
        if path == "ledger" and contact in rfm
    ]
    assert_rows(result_df.drop("segment"), expected)

    rows = to_pandas_df(result_df)
    log_rfm = np.log1p(
        rows[["recency_days", "purchase_days", "value"]].astype(float).clip(lower=0)
    )
    features = (log_rfm - log_rfm.mean()) / log_rfm.std()
    centroids = features.groupby(rows.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        centroids.index.tolist() == [0, 1, 2, 3, 4]
        and centroids.value.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == rows.segment).mean() >= 0.97
    assert (
        distances[rows.index, rows.segment].sum()
        <= 0.45 * (features.to_numpy() ** 2).sum()
    )


def test_linkage_finds_true_matches_without_false_positives(spark, tmp_path):
    # Synthetic people: the first 240 buy with an exact or a noisy match key, and 60 more buy without a lead.
    rng = random.Random(7)
    forms = []
    sales = []
    expected_links = set()
    for person in range(660):
        number = f"4{rng.randrange(10**8):08}"
        name = "".join(rng.choices("abcdefghijklmnop", k=9))
        lead_time = datetime(2022, 1, 1) + timedelta(days=rng.randrange(250))
        if person < 600:
            forms.append(
                (
                    "T",
                    f"F{person}",
                    f"0{number}",
                    f"{name}@example.com",
                    "Contact",
                    None,
                    lead_time,
                )
            )
        if 240 <= person < 600:
            continue
        phone, email = [
            (f"0{number}", f"{name}@example.com"),
            (f"0{number}", f"{name}x@example.com"),
            (f"(0{number[:1]}) {number[1:]}", f"{name}@work.example"),
            (None, f"{name.upper()}@example.com "),
            (None, f"{name[1:]}@example.com"),
        ][person % 5]
        sale_date = lead_time.date() + timedelta(days=rng.randrange(1, 30))
        sales.append(
            (
                f"S{person}",
                "T",
                None,
                sale_date,
                Decimal(1),
                phone,
                None,
                None,
                email,
                None,
            )
        )
        if person < 240 and person % 5 >= 2:
            expected_links.add((f"S{person}", f"F{person}"))
    # A placeholder phone number, shared in different formats by 200 forms and 5 unrelated sales, must not match.
    forms += [
        ("T", f"P{n}", "0400000000", None, "Contact", None, datetime(2022, 3, 1))
        for n in range(200)
    ]
    sales += [
        (
            f"P{n}",
            "T",
            None,
            date(2022, 3, 9),
            None,
            "(04) 00000000",
            None,
            None,
            None,
            None,
        )
        for n in range(5)
    ]
    data_dir = write_tables(
        tmp_path / "raw", {"web_forms": forms, "uploaded_sales": sales}
    )

    links_df = predictions.probabilistic_lead_linkage(
        spark, data_dir, folder=str(tmp_path)
    )

    assert_rows(
        links_df.where("probability IS NOT NULL").select("entity_id", "lead_id"),
        expected_links,
    )
    weights = read_model_summary(tmp_path, "weights")["levels"]
    assert (
        weights["phone_agreement"]["same"]
        > 5
        > 0
        > weights["phone_agreement"]["different"]
    )
    assert (
        weights["date_agreement"]["soon_after"]
        > 0
        > weights["date_agreement"]["before"]
    )


def test_budget_recovers_elasticities_and_finds_optimal_allocation(spark):
    rng = np.random.default_rng(2)
    response_curves = {
        "Google Ads": (1.0, 0.7),
        "Facebook Ads": (30.0, 0.3),
        "Shopping": (0.0, 0.5),
    }
    history = []
    for tenant in range(20):
        for month in range(1, 11):
            for channel, (scale, elasticity) in response_curves.items():
                cost = float(rng.uniform(300, 3000))
                lead_count = int(rng.poisson(scale * cost**elasticity))
                history.append(
                    (
                        f"T{tenant}",
                        date(2022, month, 1),
                        channel,
                        cost,
                        lead_count,
                        50.0 * lead_count,
                    )
                )
    history_df = spark.createDataFrame(
        history, ["tenant_id", "month", "channel", "cost", "enquirers", "revenue"]
    )

    allocation = to_pandas_df(
        budget.allocate_budget(
            history_df, date(2022, 11, 1), ["Google Ads", "Facebook Ads"]
        )
    )

    fixed = allocation[allocation.channel == "Shopping"]
    optimized = allocation[allocation.channel != "Shopping"]
    assert dict(zip(optimized.channel, optimized.elasticity)) == {
        "Google Ads": 0.7,
        "Facebook Ads": 0.3,
    }
    assert (
        np.allclose(fixed.proposed_spend, fixed.current_spend)
        and fixed.elasticity.isna().all()
    )
    for _, pair in optimized.groupby("tenant_id"):
        current = pair.current_spend.to_numpy()
        total = pair.current_spend.sum()
        lower = max(current[0] / 2, total - 2 * current[1])
        upper = min(2 * current[0], total - current[1] / 2)
        spend_grid = np.linspace(lower, upper, 9999)
        spend_ratios = np.stack([spend_grid, total - spend_grid], axis=1) / current
        max_revenue = (
            spend_ratios ** pair.elasticity.to_numpy() @ pair.current_revenue.to_numpy()
        ).max()
        assert (
            pair.proposed_spend.sum(),
            pair.expected_revenue.sum(),
        ) == pytest.approx((total, max_revenue), rel=1e-8)


def test_budget_preserves_tenant_spend_and_never_lowers_expected_revenue(
    spark, sample_dir
):
    allocation = to_pandas_df(
        predictions.budget_allocation(spark, sample_dir("sf0.01"))
    )
    totals = allocation.groupby("tenant_id").sum(numeric_only=True)
    assert np.allclose(totals.proposed_spend, totals.current_spend)
    assert (totals.expected_revenue >= totals.current_revenue - 1e-6).all()
    assert totals.expected_revenue.sum() > totals.current_revenue.sum()
    assert (
        (allocation.proposed_spend / allocation.current_spend)
        .between(0.5 - 1e-9, 2 + 1e-9)
        .all()
    )
