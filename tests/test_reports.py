"""Reports over a landing folder that holds the four-customer bank made up for the tests.

All figures were worked out by hand from the rows of ``seed_data``.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerflow.operators import quality
from ledgerflow.plans import queries
from ledgerflow.sources.schemas import ACCOUNT_EXTRACTS, ACCOUNTS, CUSTOMER_EXTRACTS, FRAUD_ALERTS
from tests.seed_data import ACCOUNT_ROWS, ALERT_ROWS, CUSTOMER_ROWS


@pytest.fixture(scope="module")
def bank(spark, seeds, tmp_path_factory) -> str:
    """The raw tables as files; in September K2's account B3 still held 50000.00."""
    root = str(tmp_path_factory.mktemp("bank"))
    autumn, winter = dt.date(2023, 9, 1), dt.date(2023, 12, 31)
    rich = (autumn, *ACCOUNT_ROWS[2][:5], D("50000.00"), *ACCOUNT_ROWS[2][6:12], dt.datetime(2023, 9, 1))
    tables = seeds | {
        "customer_extracts": spark.createDataFrame([(winter, *r) for r in CUSTOMER_ROWS], CUSTOMER_EXTRACTS),
        "account_extracts": spark.createDataFrame([rich, *[(winter, *r) for r in ACCOUNT_ROWS]], ACCOUNT_EXTRACTS),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df, *columns) -> dict:
    """First column -> the others, as plain numbers where they are decimals."""
    plain = lambda v: float(v) if isinstance(v, D) else v
    return {r[0]: tuple(map(plain, r[1:])) for r in df.select(*columns).collect()}


def test_behaviour_reports(spark, bank):
    spending = queries.category_spending(spark, bank)
    assert rows(spending, "customer_id", "groceries_spending", "retail_spending", "travel_spending") == {
        "K1": (0, 1000, 0), "K2": (60, 0, 0), "K3": (0, 250, 0)
    }
    timing = queries.timing_patterns(spark, bank)
    assert rows(timing, "customer_id", "weekend_transactions", "morning_transactions", "evening_transactions") == {
        "K1": (1, 1, 1), "K2": (0, 1, 0), "K3": (0, 0, 0)
    }
    # X2 is of exactly 1000.00, which is not above the limit; K3 did nothing in three months.
    assert rows(queries.txn_risk_indicators(spark, bank), "customer_id", "high_value_txn_3m", "atm_withdrawals_3m") == {"K1": (1, 0), "K2": (0, 0)}


def test_product_reports(spark, bank):
    usage = queries.product_usage(spark, bank)
    assert rows(usage, "customer_id", "active_current_accounts", "active_savings_accounts", "savings_account_balance", "newest_account_date") == {
        "K1": (1, 1, 41000, dt.date(2018, 7, 1)),
        "K2": (1, 1, 0.01, dt.date(2022, 6, 6)),
        "K3": (0, 1, 10000, dt.date(2010, 10, 10)),
        "K4": (0, 0, 0, dt.date(2016, 3, 3)),
    }
    exposure = queries.loan_exposure(spark, bank)
    assert rows(exposure, "customer_id", "total_exposure", "npl_exposure", "avg_utilization", "mortgage_exposure", "personal_loan_exposure") == {
        "K1": (50000, 0, 0.25, 50000, 0), "K2": (950, 0, 0.95, 0, 950), "K3": (1000, 0, 0.5, 0, 0)
    }


def test_watchlist_and_queues(spark, bank):
    watched = queries.risk_monitoring_watchlist(spark, bank)
    assert rows(watched, "customer_id", "credit_flag", "kyc_flag", "fraud_flag", "open_alerts", "max_aml_risk_score") == {
        "K2": (False, False, True, 1, 50), "K3": (False, True, False, 0, 80)
    }
    due = queries.kyc_review_queue(spark, bank)
    assert rows(due, "kyc_id", "days_to_review", "pep_flag", "unverified_checks") == {"Y1": (0, False, 0), "Y3": (-31, True, 1)}
    alerts = queries.fraud_alert_summary(spark, bank)
    assert rows(alerts, "alert_type", "alerts", "open_alerts", "false_positive_share", "max_resolution_hours") == {
        "AMOUNT": (1, 0, 1, 1), "MERCHANT": (1, 1, 0, None), "VELOCITY": (1, 0, 1, 25)
    }


def test_key_reports(spark, seeds):
    """An alert without id on an unknown transaction, and an account of an unknown customer."""
    alert = spark.createDataFrame([(None, "X99", *ALERT_ROWS[0][2:])], FRAUD_ALERTS)
    account = spark.createDataFrame([("B9", "K99", *ACCOUNT_ROWS[0][2:])], ACCOUNTS)
    broken = seeds | {"fraud_alerts": seeds["fraud_alerts"].union(alert), "accounts": seeds["accounts"].union(account)}
    assert quality.null_key_report(seeds).count() == quality.orphan_key_report(seeds).count() == 0
    nulls = [tuple(r)[:2] for r in quality.null_key_report(broken).collect()]
    assert nulls == [("fraud_alerts", "alert_id")]
    orphans = {(r.relationship, r.row_id, r.missing_key) for r in quality.orphan_key_report(broken).collect()}
    assert ("accounts.customer_id", "B9", "K99") in orphans and len(orphans) == 1


def test_late_arrivals(spark, bank):
    late = queries.late_arriving_transactions(spark, bank)
    assert rows(late, "event_month", "late_rows", "late_amount", "max_delay_days") == {
        dt.date(2023, 12, 1): (1, 500, 27), dt.date(2023, 8, 1): (2, 10500, 153)
    }


def test_export_redacts_personal_fields(spark, bank):
    export = queries.masked_customer_export(spark, bank)
    assert rows(export, "customer_id", "age", "city", "total_balance")["K1"] == (40, "TESTHAM", 50000)
    personal = {v for r in export.select(*queries.EXPORT_MASKED).collect() for v in r}
    assert personal == {"***MASKED***"}
