"""Hand-worked results on the four-customer bank at the 2024-01-31 reporting date."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.config import RunParams
from ledgerflow.operators import behaviour, quality
from ledgerflow.operators.customer import dormant_accounts
from ledgerflow.plans.marts import MartBuilder
from tests.seed_data import TableSource


@pytest.fixture(scope="module")
def marts(seeds):
    return MartBuilder(TableSource(seeds), RunParams())


def by_id(df, key="customer_id"):
    return {r[key]: r for r in df.collect()}


def test_dimension_profile_and_rollups(marts):
    dim = by_id(marts.dim_customers)
    of = lambda column: [dim[c][column] for c in ("K1", "K2", "K3", "K4")]
    assert of("age") == [40, 25, 64, 49]
    assert of("tenure_years") == [6, 2, 14, 8]
    assert of("generation") == ["GEN_X", "MILLENNIAL", "BABY_BOOMER", "GEN_X"]
    assert [float(v) for v in of("total_balance")] == [50000, 1000, 10000, 0]
    assert of("customer_segment") == ["AFFLUENT", "MASS_MARKET", "MASS_AFFLUENT", "BASIC"]
    assert [float(v) for v in of("total_debt")] == [50000, 950, 1000, 0]
    assert of("avg_credit_utilization")[:3] == pytest.approx([0.25, 0.95, 0.5])
    assert of("risk_tier") == ["LOW_RISK", "MEDIUM_RISK", "LOW_RISK", "LOW_RISK"]
    assert of("total_transactions_3m") == [3, 1, 0, 0]
    assert [float(v) for v in of("total_spending_3m")] == [1000, 60, 0, 0]
    assert [float(v) for v in of("total_income_3m")] == [4500, 0, 0, 0]
    assert dim["K1"].refreshed_at == dt.datetime(2024, 2, 1)


def test_risk_scores(marts):
    risk = by_id(marts.customer_risk_profile)
    # Utilisation and leverage points: 5 + 20, 25 + 20, 10 + 0.
    assert {c: (r.calculated_risk_score, r.calculated_risk_tier) for c, r in risk.items()} == {
        "K1": (25, "LOW"),
        "K2": (45, "MEDIUM"),
        "K3": (10, "VERY_LOW"),
    }
    assert risk["K2"].high_utilization_flag is True
    assert risk["K3"].credit_card_exposure == 0, "the credit-card column matches the literal CREDIT only"


def test_engagement(marts):
    ca = by_id(marts.customer_analytics)
    # Points for frequency, channels, products and recency: 10+10+18+20, 10+10+18+20, 0+10+10+10.
    assert {c: r.engagement_score for c, r in ca.items()} == {"K1": 58, "K2": 58, "K3": 30}
    assert {c: r.engagement_tier for c, r in ca.items()} == {"K1": "MODERATELY_ENGAGED", "K2": "MODERATELY_ENGAGED", "K3": "LOW_ENGAGEMENT"}
    assert ca["K1"].savings_rate_3m == pytest.approx(3500 / 4500, abs=1e-4)
    assert ca["K2"].savings_rate_3m is None
    assert all(r.preferred_channel == "MIXED_CHANNEL" for r in ca.values())


def test_financial_kpis(marts):
    (k,) = marts.financial_kpis.collect()
    assert (float(k.total_deposits), float(k.current_account_balances), float(k.savings_account_balances)) == (61000.0, 9999.99, 51000.01)
    assert float(k.total_loan_portfolio) == 51950.0
    assert k.avg_interest_rate == pytest.approx(0.1)
    assert k.loan_to_deposit_ratio == pytest.approx(51950 / 61000, abs=1e-6)
    assert k.npl_ratio == 0
    assert (k.current_month_transactions, float(k.current_month_inflow), float(k.current_month_outflow)) == (3, 4000.0, 1060.0)
    assert (k.total_customers, k.active_customers, k.total_active_accounts) == (3, 3, 5)
    assert k.accounts_per_customer == pytest.approx(5 / 3, abs=1e-6)
    assert k.report_month == dt.date(2024, 1, 1)


def test_staging_derived_fields(marts):
    alerts = by_id(marts.stg_fraud_alerts, "alert_id")
    assert [alerts[a].resolution_time_hours for a in ("R1", "R2", "R3")] == [1, None, 25]
    kyc = by_id(marts.stg_kyc_aml, "kyc_id")
    assert [kyc[k].days_to_review for k in ("Y1", "Y2", "Y3")] == [0, 29, -31]
    loans = by_id(marts.stg_credit_loans, "loan_id")
    assert [loans[k].months_to_maturity for k in ("L1", "L2", "L3")] == [252, 11, 0]
    assert [loans[k].loan_age_months for k in ("L1", "L2", "L3")] == [48, 1, 23]


def test_loan_ageing_both_week_conventions(seeds):
    for convention, business in (("sunday_one", 22), ("sunday_zero", 21)):
        rows = MartBuilder(TableSource(seeds), RunParams(week_convention=convention)).loan_ageing.collect()
        assert len(rows) == 3
        assert {(r.loan_age_calendar_days, r.loan_age_business_days) for r in rows} == {(30, business)}


def test_weekend_by_convention(seeds):
    for convention, weekend in (("sunday_one", "X2"), ("sunday_zero", "X3")):
        fact = MartBuilder(TableSource(seeds), RunParams(week_convention=convention)).fct_transactions
        assert [r.transaction_id for r in fact.where(F.col("day_type") == "WEEKEND").collect()] == [weekend]


def test_reconciliation_reports_accounts_whose_transactions_do_not_add_up(marts):
    rows = quality.check_balance_reconciliation(marts.stg_transactions, marts.stg_accounts).collect()
    assert {r.account_id: float(r.variance) for r in rows} == {"B1": 6000.0, "B2": 40500.0, "B3": 1059.99}


def test_txn_behaviour(marts):
    got = by_id(behaviour.txn_behavior(marts.fct_transactions, marts.stg_accounts, marts.as_of))
    assert (got["K1"].total_transactions_12m, float(got["K1"].total_spending_12m)) == (3, 1000.0)
    assert (got["K3"].total_transactions_12m, got["K3"].avg_spending_amount) == (2, pytest.approx(250))
    assert got["K3"].days_since_last_transaction == 169


def test_dormant_accounts(marts):
    """A transaction after the reporting date does not wake an account."""
    later = marts.stg_transactions.where("transaction_id = 'X1'").withColumns(
        {"account_id": F.lit("B6"), "transaction_timestamp": F.lit("2024-02-10").cast("timestamp_ntz")}
    )
    rows = dormant_accounts(marts.stg_accounts, marts.stg_transactions.unionByName(later), marts.as_of).collect()
    assert [(r.account_id, r.last_transaction_at, r.days_since_last_transaction) for r in rows] == [("B6", None, None)]
