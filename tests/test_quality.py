"""Every check kind catches a planted violation; suites store rows and summarise."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import quality
from ledgerflow.sources.schemas import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from ledgerflow.sources.store import TableStore

LOAD = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def small(spark):
    # Made-up rows with one planted problem of each kind.
    customers = spark.createDataFrame(
        [
            ("C1", "A", "B", "dup@example.test", None, None, None, None, None, None, None, dt.date(2020, 1, 1), "ACTIVE", "LOW", LOAD, LOAD),
            ("C1", "A", "B", "dup@example.test", None, None, None, None, None, None, None, dt.date(2020, 1, 1), "ACTIVE", "LOW", LOAD, LOAD),
            ("C2", "A", "B", " DUP@example.test\n", None, None, None, None, None, None, None, None, "ACTIVE", "LOW", LOAD, LOAD),
            ("C3", "A", "B", None, None, None, None, None, None, None, None, dt.date(2020, 1, 1), "ACTIVE", "LOW", LOAD, LOAD),
        ],
        CUSTOMERS,
    )
    accounts = spark.createDataFrame(
        [
            ("A1", "C1", "1", "CURRENT", "ACTIVE", D("-5.00"), "GBP", dt.date(2020, 1, 1), None, None, None, LOAD, LOAD),
            ("A2", "C9", "2", "CURRENT", "ACTIVE", None, "GBP", None, None, None, None, LOAD, LOAD),
            ("A3", None, "3", "SAVINGS", "ACTIVE", D("5.00"), "GBP", dt.date(2020, 1, 1), None, None, None, LOAD, LOAD),
        ],
        ACCOUNTS,
    )
    txns = spark.createDataFrame(
        [
            ("T1", "A1", "DEBIT", D("-1.00"), "GBP", LOAD, None, None, None, None, None, LOAD),
            ("T1", "A1", "DEBIT", D("-2.00"), "GBP", LOAD, None, None, None, None, None, dt.datetime(2024, 1, 2)),
            ("T2", "A404", "DEBIT", None, "GBP", None, None, None, None, None, None, LOAD),
        ],
        TRANSACTIONS,
    )
    return {"customers": customers, "accounts": accounts, "transactions": txns}


def test_generic_checks(spark, small):
    c, a = small["customers"], small["accounts"]
    assert [r.customer_id for r in quality.check_unique(c, "customer_id").collect()] == ["C1"]
    assert quality.check_unique(c, "email").count() == 1, "e-mails compare as stored"
    assert quality.check_not_null(c, "customer_since").count() == 1
    orphans = quality.check_relationships(a, "customer_id", c, "customer_id").collect()
    assert [r.account_id for r in orphans] == ["A2"], "NULL keys are not orphans"
    assert quality.check_accepted_values(a, "account_type", ["CURRENT"]).count() == 1
    assert quality.check_accepted_range(a, "balance", low=0).count() == 1, "NULL passes"
    assert quality.check_expression(a, F.col("balance") < 0).count() == 1, "NULL passes"


def test_business_rules(spark, small):
    from ledgerflow.operators.staging import stg_accounts, stg_transactions

    stg_a = stg_accounts(small["accounts"])
    assert [r.account_id for r in quality.check_positive_balances(stg_a).collect()] == ["A1"]
    rich = stg_a.unionByName(
        stg_accounts(
            spark.createDataFrame(
                [("A5", "C1", "5", "CURRENT", "ACTIVE", D("150.00"), "GBP", dt.date(2020, 1, 1), None, None, None, LOAD, LOAD)],
                ACCOUNTS,
            )
        )
    )
    feed = small["transactions"].unionByName(
        spark.createDataFrame([("T9", "A5", "CREDIT", D("49.99"), "GBP", LOAD, None, None, None, None, None, LOAD)], TRANSACTIONS)
    )
    rows = quality.check_balance_reconciliation(stg_transactions(feed), rich).collect()
    assert [(r.account_id, r.variance) for r in rows] == [("A5", D("100.01"))]
    assert quality.check_balance_reconciliation(stg_transactions(feed), rich, tolerance=101).count() == 0


def test_suite_stores_rows_and_summarises(spark, small):
    store = TableStore.for_run(spark, "test-quality")
    tables = {**small, "credit_loans": small["accounts"].limit(0).selectExpr("account_id AS loan_id", "customer_id",
              "balance AS outstanding_balance"), "fraud_alerts": small["customers"].limit(0).selectExpr(
              "customer_id AS alert_id", "customer_id"), "kyc_aml": small["customers"].limit(0).selectExpr(
              "customer_id AS kyc_id", "customer_id")}
    summary = {r.test_name: r for r in quality.run_tests(spark, quality.source_tests(), tables, store).collect()}
    assert len(summary) == 28
    assert summary["unique_customers_customer_id"].failures == 1
    assert summary["not_null_accounts_customer_id"].failures == 1
    assert summary["relationships_transactions_account_id"].failures == 1
    assert summary["unique_transactions_transaction_id"].status == "error"
    assert summary["not_null_kyc_aml_kyc_id"].status == "pass"
    stored = store.read(quality.FAILURES_TABLE)
    assert stored.where(F.col("test_name") == "not_null_transactions_amount").count() == 1


def test_row_level_tests_of_a_table_share_one_scan(spark, small):
    store = TableStore.for_run(spark, "test-quality")
    accounts = store.replace("accounts", small["accounts"])
    tests = [t for t in quality.source_tests() if t.table == "accounts" and t.kind == "not_null"]
    tests += [quality.accepted_values_test("accounts", "account_type", ["CURRENT"]), quality.range_test("accounts", "balance", low=0)]
    found = quality.violation_rows(tests, {"accounts": accounts})
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation ") == 1
    assert sorted((r.test_name, r.row.split('"')[3]) for r in found.collect()) == [
        ("accepted_range_accounts_balance", "A1"),
        ("accepted_values_accounts_account_type", "A3"),
        ("not_null_accounts_balance", "A2"),
        ("not_null_accounts_customer_id", "A3"),
        ("not_null_accounts_opened_date", "A2"),
    ]


def test_reports(spark, small):
    emails = quality.duplicate_email_report(small["customers"]).collect()
    assert [(r.email, r.customers, r.customer_ids) for r in emails] == [("dup@example.test", 2, ["C1", "C2"])]
    raw = {**small, "credit_loans": small["accounts"].limit(0).withColumnRenamed("account_id", "loan_id"),
           "fraud_alerts": small["accounts"].limit(0).withColumnRenamed("account_id", "alert_id"),
           "kyc_aml": small["accounts"].limit(0).withColumnRenamed("account_id", "kyc_id")}
    dups = {(r.table_name, r.key_value): (r.row_count, r.distinct_rows) for r in quality.duplicate_key_report(raw).collect()}
    assert dups == {("customers", "C1"): (2, 1), ("transactions", "T1"): (2, 2)}
    repeated = quality.repeated_transaction_ids(small["transactions"]).collect()
    assert [(r.transaction_id, r.deliveries, r.amount_changed, r.date_changed) for r in repeated] == [("T1", 2, True, False)]
