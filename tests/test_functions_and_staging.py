"""Expressions and cleaning jobs on both sides of every boundary, with dirty values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import dates, masking, text
from ledgerflow.operators import staging
from ledgerflow.sources.schemas import ACCOUNTS, CUSTOMERS, FRAUD_ALERTS, KYC_AML, TRANSACTIONS

AS_OF = dt.date(2024, 1, 31)
LOAD = dt.datetime(2024, 1, 1)


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first().v


def test_boundary_differences(spark):
    ts = F.lit("2024-01-15 10:35:00").cast("timestamp_ntz")
    later = F.lit("2024-01-15 15:30:00").cast("timestamp_ntz")
    assert one(spark, dates.hours_crossed(ts, later)) == 5
    assert one(spark, dates.months_crossed(F.lit(dt.date(2023, 12, 31)), F.lit(dt.date(2024, 1, 1)))) == 1
    assert one(spark, dates.years_crossed(F.lit(dt.date(2023, 12, 31)), F.lit(dt.date(2024, 1, 1)))) == 1
    # Sunday to the next day crosses one Monday-week boundary only under the Monday convention.
    sunday, monday = F.lit(dt.date(2024, 1, 7)), F.lit(dt.date(2024, 1, 8))
    assert one(spark, dates.weeks_crossed(sunday, monday)) == 0
    assert one(spark, dates.weeks_crossed(sunday, monday, "sunday_zero")) == 1


@pytest.mark.parametrize(
    "start,end,expected",
    [
        ("2024-01-07", "2024-01-07", -1),  # Sunday to Sunday: the -1 quirk
        ("2024-01-08", "2024-01-12", 4),  # Monday to Friday
        ("2024-01-06", "2024-01-13", 4),  # Saturday to Saturday
        ("2024-01-01", "2024-01-31", 22),
    ],
)
def test_business_days(spark, start, end, expected):
    s, e = F.lit(dt.date.fromisoformat(start)), F.lit(dt.date.fromisoformat(end))
    assert one(spark, dates.business_days(s, e)) == expected


def test_add_months_clamps_like_spark(spark):
    for day, months in ((dt.date(2024, 1, 31), -3), (dt.date(2024, 2, 29), -12), (dt.date(2024, 3, 31), -1)):
        assert dates.add_months(day, months) == one(spark, F.add_months(F.lit(day), months))


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("Ana.B@Example.COM", "ana.b@example.com"),
        (" ana@example.com", None),  # padded values fail the whole-value match
        ("ana@example.com\n", None),  # a trailing newline fails
        ("ana at example.com", None),
        ("ana@example.c", None),  # one-letter top-level domain
        (None, None),
    ],
)
def test_email_validation(spark, raw, expected):
    assert one(spark, text.clean_email(F.lit(raw).cast("string"))) == expected


def test_phone_and_norm(spark):
    assert one(spark, text.phone_digits(F.lit("+44 (20) 7946-0958"))) == "+442079460958"
    assert one(spark, text.norm(F.lit("  straße "))) == "STRASSE"
    assert one(spark, text.norm(F.lit("\tx"))) == "\tX", "only spaces are trimmed"


def test_surrogate_key_collisions(spark):
    ab_c = one(spark, masking.surrogate_key([F.lit("ab"), F.lit("c")]))
    a_bc = one(spark, masking.surrogate_key([F.lit("a"), F.lit("bc")]))
    assert ab_c == a_bc
    null_key = one(spark, masking.surrogate_key([F.lit(None).cast("string"), F.lit("x")]))
    empty_key = one(spark, masking.surrogate_key([F.lit(""), F.lit("x")]))
    assert null_key == empty_key
    import hashlib

    assert ab_c == hashlib.md5(b"abc").hexdigest()


def customer(cid, dob, country="United Kingdom", email="x@example.test", status="ACTIVE"):
    # Made-up customer row for the test.
    return (cid, " ann ", "straße", email, "07700 900000", dob, "1 a st", None, " town ", "ab1 2cd", country,
            dt.date(2020, 6, 1), status, " low ", LOAD, LOAD)


def test_stg_customers_boundaries(spark):
    rows = [
        customer("C1", dt.date(2006, 1, 31)),  # exactly 18 on the reporting date: kept
        customer("C2", dt.date(2006, 2, 1)),  # one day short: nulled
        customer("C3", dt.date(1919, 12, 31), country=None),
        customer("C4", dt.date(1920, 1, 1)),
        customer("C5", None),
        customer("C6", dt.date(2030, 1, 1)),  # future birth date
    ]
    out = {r.customer_id: r for r in staging.stg_customers(spark.createDataFrame(rows, CUSTOMERS), AS_OF).collect()}
    assert out["C1"].date_of_birth == dt.date(2006, 1, 31)
    assert out["C2"].date_of_birth is None and out["C2"].age == 18
    assert out["C3"].date_of_birth is None and out["C3"].country == "GB"
    assert out["C4"].date_of_birth == dt.date(1920, 1, 1)
    assert out["C5"].age is None
    assert out["C6"].date_of_birth is None and out["C6"].age == -6
    assert out["C1"].first_name == "ANN" and out["C1"].last_name == "STRASSE" and out["C1"].city == "TOWN"
    assert out["C1"].customer_hash is None and out["C1"].masked_first_name == " ann "
    masked = staging.stg_customers(spark.createDataFrame(rows[:1], CUSTOMERS), AS_OF, mask=True).first()
    import hashlib

    assert masked.customer_hash == hashlib.sha256(" ann straßex@example.test".encode()).hexdigest()
    assert (masked.masked_first_name, masked.masked_email) == ("MASKED", "masked@email.com")
    assert masked.first_name == "ANN", "masking adds columns and leaves the cleaned values"


def account(aid, balance, status="ACTIVE", closed=None, owner="C1", kind="current", limit=D("100.00"), rate=D("0.0100")):
    return (aid, owner, "00012345", kind, status, balance, "gbp", dt.date(2020, 1, 1), closed, rate, limit, LOAD, LOAD)


def test_stg_accounts_tiers_and_flags(spark):
    rows = [
        account("A1", D("-0.01")),
        account("A2", D("0.00")),
        account("A3", D("1000.00")),
        account("A4", D("1000.01")),
        account("A5", D("10000.00")),
        account("A6", D("10000.01")),
        account("A7", None, limit=None, rate=None),
        account("A8", D("5.00"), status=" active "),
        account("A9", D("5.00"), closed=dt.date(2024, 2, 10)),
        account("A10", D("5.00"), owner=None),
    ]
    out = {r.account_id: r for r in staging.stg_accounts(spark.createDataFrame(rows, ACCOUNTS), AS_OF).collect()}
    assert "A10" not in out
    tiers = [out[f"A{i}"].balance_tier for i in range(1, 8)]
    assert tiers == ["OVERDRAWN", "ZERO_BALANCE", "LOW_BALANCE", "MEDIUM_BALANCE", "MEDIUM_BALANCE", "HIGH_BALANCE", None]
    assert out["A7"].overdraft_limit == 0 and out["A7"].interest_rate == 0 and out["A7"].has_overdraft is False
    assert out["A8"].account_status == "ACTIVE" and out["A8"].is_active is False
    assert out["A9"].is_active is False and out["A9"].account_age_days == (dt.date(2024, 2, 10) - dt.date(2020, 1, 1)).days
    assert out["A1"].account_type == "CURRENT" and out["A1"].currency == "GBP"


def test_stg_transactions_cleaning_and_latest_delivery(spark):
    t = dt.datetime
    rows = [
        ("T1", "A1", "credit", D("-10.00"), "gbp", t(2024, 1, 5, 9), " desc ", " shop ", " groceries", "R", None, t(2024, 1, 6, 2)),
        ("T1", "A1", "credit", D("-12.00"), "gbp", t(2024, 2, 5, 9), " desc ", " shop ", " groceries", "R", None, t(2024, 2, 6, 2)),
        ("T1", "A1", "credit", D("-12.00"), "gbp", t(2024, 2, 5, 9), " desc ", " shop ", " groceries", "R", None, t(2024, 2, 6, 2)),
        ("T2", "A1", None, D("0.00"), "GBP", t(2024, 1, 5, 9), None, None, None, "R", None, t(2024, 1, 6, 2)),
        ("T3", None, "DEBIT", D("-1.00"), "GBP", t(2024, 1, 5, 9), None, None, None, "R", None, t(2024, 1, 6, 2)),
        ("T4", "A1", "DEBIT", None, "GBP", t(2024, 1, 5, 9), None, None, None, "R", None, t(2024, 1, 6, 2)),
        ("T5", "A1", "DEBIT", D("-1.00"), "GBP", None, None, None, None, "R", None, t(2024, 1, 6, 2)),
        # A later correction that lacks its amount is dropped; the earlier delivery stays.
        ("T6", "A1", "DEBIT", D("-3.00"), "GBP", t(2024, 1, 5, 9), None, None, None, "R", None, t(2024, 1, 6, 2)),
        ("T6", "A1", "DEBIT", None, "GBP", t(2024, 1, 5, 9), None, None, None, "R", None, t(2024, 1, 9, 2)),
    ]
    out = {r.transaction_id: r for r in staging.stg_transactions(spark.createDataFrame(rows, TRANSACTIONS)).collect()}
    assert set(out) == {"T1", "T2", "T6"}
    t1 = out["T1"]
    assert t1.amount == D("-12.00") and t1.transaction_direction == "DEBIT" and t1.transaction_type == "CREDIT"
    assert (t1.merchant_category, t1.description, t1.merchant_name, t1.currency) == ("GROCERIES", "desc", "shop", "GBP")
    assert out["T2"].transaction_direction == "ZERO"
    assert out["T6"].amount == D("-3.00")


def test_stg_fraud_alerts_outcomes(spark):
    t = dt.datetime
    rows = [
        ("F1", None, "C1", None, " velocity", "low", t(2024, 1, 1, 10, 35), " d ", " ACTIVE ", " n ", t(2024, 1, 1, 15, 30), None, LOAD, LOAD),
        ("F2", None, "C1", None, "x", "y", t(2024, 1, 2, 23, 0), None, "RESOLVED", None, t(2024, 1, 1, 22, 0), False, LOAD, LOAD),
        ("F3", None, "C1", None, "x", "y", t(2024, 1, 2), None, "ACTIVE", None, None, True, LOAD, LOAD),
        ("F4", None, "C1", None, "x", "y", t(2024, 1, 2), None, None, None, None, None, LOAD, LOAD),
        ("F5", None, None, None, "x", "y", t(2024, 1, 2), None, "ACTIVE", None, None, None, LOAD, LOAD),
    ]
    out = {r.alert_id: r for r in staging.stg_fraud_alerts(spark.createDataFrame(rows, FRAUD_ALERTS)).collect()}
    assert "F5" not in out
    assert out["F1"].resolution_time_hours == 5 and out["F1"].investigation_outcome == "PENDING_REVIEW"
    assert out["F1"].alert_status == "ACTIVE" and out["F1"].false_positive_flag is False
    assert out["F2"].resolution_time_hours == -25 and out["F2"].investigation_outcome == "INVESTIGATED_CLEAN"
    assert out["F3"].investigation_outcome == "FALSE_POSITIVE" and out["F3"].resolution_time_hours is None
    assert out["F4"].investigation_outcome == "PENDING_REVIEW"


def test_stg_kyc_tiers_and_review(spark):
    def kyc(kid, level, pep, next_review):
        return (kid, "C1", " completed ", None, 50, level, None, next_review, "verified", None, "pending", None, pep, " flagged", None, LOAD, LOAD)

    rows = [
        kyc("K1", "LOW", True, AS_OF),
        kyc("K2", " high", False, None),
        kyc("K3", "MEDIUM", None, dt.date(2024, 2, 1)),
        kyc("K4", "medium", False, dt.date(2024, 1, 1)),
    ]
    out = {r.kyc_id: r for r in staging.stg_kyc_aml(spark.createDataFrame(rows, KYC_AML), AS_OF).collect()}
    assert [out[k].overall_risk_tier for k in ("K1", "K2", "K3", "K4")] == ["HIGH", "LOW", "MEDIUM", "LOW"]
    assert out["K1"].review_due is True and out["K1"].days_to_review == 0
    assert out["K2"].review_due is False and out["K2"].days_to_review is None
    assert out["K3"].days_to_review == 1 and out["K4"].days_to_review == -30
    assert out["K2"].aml_risk_level == "HIGH" and out["K1"].kyc_status == "COMPLETED"
    assert out["K3"].pep_flag is False and out["K1"].source_of_funds_verified is False
