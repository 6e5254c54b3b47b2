"""Cleaning jobs: one projection per raw table.

Each job is a single ``select`` over the raw columns. Where a cleaned column
reuses a raw name, later expressions in the same projection still see the
*raw* value (``is_active`` tests the untrimmed status, ``age`` the
unvalidated birth date), exactly as one SQL select list would; chaining
``withColumn`` would change those results.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_AS_OF
from ledgerflow.functions.dates import add_months, hours_crossed, months_crossed, years_crossed
from ledgerflow.functions.logic import flag, ladder
from ledgerflow.functions.masking import identity_hash
from ledgerflow.functions.text import clean_email, norm, phone_digits
from ledgerflow.operators.dedup import latest_per_key
from ledgerflow.sources.schemas import TRANSACTIONS

EARLIEST_BIRTH_DATE = dt.date(1920, 1, 1)
ADULT_AGE_MONTHS = 18 * 12

# Constants that replace personal fields in the masking columns.
MASKED_NAME = "MASKED"
MASKED_EMAIL = "masked@email.com"

STG_TRANSACTION_COLUMNS = (
    "transaction_id",
    "account_id",
    "transaction_timestamp",
    "transaction_type",
    "amount",
    "currency",
    "balance_after_transaction",
    "description",
    "merchant_name",
    "merchant_category",
    "reference_number",
    "transaction_direction",
    "absolute_amount",
    "created_at",
)


def _typed_zero(column: str, data_type: str) -> Column:
    return F.coalesce(F.col(column), F.lit(Decimal(0)).cast(data_type)).cast(data_type)


def stg_customers(
    raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF, mask: bool = False, passthrough: Sequence[str] = ()
) -> DataFrame:
    """Standardised customer master; one row per raw row (repeats stay).

    Codes and address text are trimmed and upper-cased, e-mails validated,
    phones reduced to digits and '+', implausible birth dates nulled; age
    and tenure are calendar-year differences at ``as_of``. With ``mask`` on,
    a SHA-256 of the raw name and e-mail and constant masked columns are
    added; clear values are left in place (use ``mask_columns`` to redact).
    ``passthrough`` columns (such as an extract date) lead the output as is.
    """
    latest_birth = add_months(as_of, -ADULT_AGE_MONTHS)
    dob = F.col("date_of_birth")
    if mask:
        masking = [
            identity_hash(["first_name", "last_name", "email"]).alias("customer_hash"),
            F.lit(MASKED_NAME).alias("masked_first_name"),
            F.lit(MASKED_NAME).alias("masked_last_name"),
            F.lit(MASKED_EMAIL).alias("masked_email"),
        ]
    else:
        masking = [
            F.lit(None).cast("string").alias("customer_hash"),
            F.col("first_name").alias("masked_first_name"),
            F.col("last_name").alias("masked_last_name"),
            F.col("email").alias("masked_email"),
        ]
    return raw.select(
        *passthrough,
        "customer_id",
        norm("first_name").alias("first_name"),
        norm("last_name").alias("last_name"),
        clean_email("email").alias("email"),
        phone_digits("phone_number").alias("phone_number"),
        F.when(dob.between(F.lit(EARLIEST_BIRTH_DATE), F.lit(latest_birth)), dob).alias("date_of_birth"),
        norm("address_line_1").alias("address_line_1"),
        norm("address_line_2").alias("address_line_2"),
        norm("city").alias("city"),
        norm("postal_code").alias("postal_code"),
        F.coalesce(norm("country"), F.lit("GB")).alias("country"),
        "customer_since",
        norm("customer_status").alias("customer_status"),
        norm("risk_rating").alias("risk_rating"),
        years_crossed(dob, F.lit(as_of)).alias("age"),
        years_crossed("customer_since", F.lit(as_of)).alias("tenure_years"),
        *masking,
        "created_at",
        "updated_at",
    )


def balance_tier(balance: Column) -> Column:
    """OVERDRAWN / ZERO_BALANCE / LOW / MEDIUM / HIGH; NULL balance stays NULL."""
    return ladder(
        [
            (balance < 0, "OVERDRAWN"),
            (balance == 0, "ZERO_BALANCE"),
            (balance <= 1000, "LOW_BALANCE"),
            (balance <= 10000, "MEDIUM_BALANCE"),
            (balance > 10000, "HIGH_BALANCE"),
        ]
    )


def stg_accounts(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF, passthrough: Sequence[str] = ()) -> DataFrame:
    """Owned accounts with standardised codes, defaults and lifecycle fields.

    ``is_active`` needs the raw status to be exactly ACTIVE and no close
    date, so ' active ' is cleaned to ACTIVE yet is not active.
    """
    return raw.where(F.col("customer_id").isNotNull()).select(
        *passthrough,
        "account_id",
        "customer_id",
        norm("account_type").alias("account_type"),
        "account_number",
        norm("currency").alias("currency"),
        "balance",
        _typed_zero("overdraft_limit", "decimal(18,2)").alias("overdraft_limit"),
        _typed_zero("interest_rate", "decimal(9,4)").alias("interest_rate"),
        norm("account_status").alias("account_status"),
        "opened_date",
        "closed_date",
        balance_tier(F.col("balance")).alias("balance_tier"),
        flag(F.col("overdraft_limit") > 0).alias("has_overdraft"),
        F.datediff(F.coalesce(F.col("closed_date"), F.lit(as_of)), F.col("opened_date")).alias("account_age_days"),
        flag((F.col("account_status") == "ACTIVE") & F.col("closed_date").isNull()).alias("is_active"),
        "created_at",
        "updated_at",
    )


def transaction_direction(amount: Column) -> Column:
    """CREDIT, DEBIT or ZERO from the sign alone, whatever the stated type."""
    return F.when(amount > 0, "CREDIT").when(amount < 0, "DEBIT").otherwise("ZERO")


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Row-level cleaning of the transaction feed (no de-duplication).

    Rows without account, event time or amount are dropped. Columns the feed
    gains beyond its declared list are carried through unchanged, so a new
    source column reaches the staged table.
    """
    extra = [c for c in raw.columns if c not in TRANSACTIONS.fieldNames()]
    return raw.where(
        F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull() & F.col("amount").isNotNull()
    ).select(
        "transaction_id",
        "account_id",
        F.col("transaction_date").alias("transaction_timestamp"),
        norm("transaction_type").alias("transaction_type"),
        "amount",
        norm("currency").alias("currency"),
        "balance_after_transaction",
        F.trim(F.col("description")).alias("description"),
        F.trim(F.col("merchant_name")).alias("merchant_name"),
        norm("merchant_category").alias("merchant_category"),
        "reference_number",
        transaction_direction(F.col("amount")).alias("transaction_direction"),
        F.abs(F.col("amount")).alias("absolute_amount"),
        "created_at",
        *extra,
    )


def stg_transactions(raw: DataFrame) -> DataFrame:
    """Full refresh of the staged feed: cleaned rows, latest delivery per id."""
    return latest_per_key(clean_transactions(raw), ["transaction_id"], "created_at")


def stg_credit_loans(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Owned loans with standardised codes, months to maturity and loan age."""
    today = F.lit(as_of)
    return raw.where(F.col("customer_id").isNotNull()).select(
        "loan_id",
        "customer_id",
        norm("loan_type").alias("loan_type"),
        "loan_amount",
        "outstanding_balance",
        "interest_rate",
        "loan_term_months",
        "monthly_payment",
        F.col("start_date").alias("origination_date"),
        "maturity_date",
        norm("loan_status").alias("loan_status"),
        norm("collateral_type").alias("collateral_type"),
        "collateral_value",
        F.when(F.col("maturity_date") > today, months_crossed(today, "maturity_date"))
        .otherwise(0)
        .alias("months_to_maturity"),
        F.when(F.col("start_date") <= today, months_crossed("start_date", today)).otherwise(0).alias("loan_age_months"),
        "created_at",
        "updated_at",
    )


def investigation_outcome(false_positive: Column, raw_status: Column) -> Column:
    return ladder(
        [
            (false_positive, "FALSE_POSITIVE"),
            (raw_status == "RESOLVED", "INVESTIGATED_CLEAN"),
            (raw_status == "ACTIVE", "UNDER_INVESTIGATION"),
        ],
        "PENDING_REVIEW",
    )


def stg_fraud_alerts(raw: DataFrame) -> DataFrame:
    """Alerts with an owner, standardised codes, resolution hours and outcome."""
    return raw.where(F.col("customer_id").isNotNull()).select(
        "alert_id",
        "customer_id",
        "transaction_id",
        "account_id",
        norm("alert_type").alias("alert_type"),
        norm("alert_severity").alias("alert_severity"),
        norm("alert_status").alias("alert_status"),
        "alert_date",
        F.trim(F.col("alert_description")).alias("alert_description"),
        F.trim(F.col("investigation_notes")).alias("investigation_notes"),
        "resolved_date",
        F.coalesce(F.col("false_positive"), F.lit(False)).alias("false_positive_flag"),
        F.when(F.col("resolved_date").isNotNull(), hours_crossed("alert_date", "resolved_date")).alias(
            "resolution_time_hours"
        ),
        investigation_outcome(F.col("false_positive"), F.col("alert_status")).alias("investigation_outcome"),
        "created_at",
        "updated_at",
    )


def overall_risk_tier(pep: Column, raw_level: Column) -> Column:
    return ladder([(pep, "HIGH"), (raw_level == "HIGH", "HIGH"), (raw_level == "MEDIUM", "MEDIUM")], "LOW")


def stg_kyc_aml(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """KYC/AML reviews with standardised statuses, review schedule and risk tier."""
    today = F.lit(as_of)
    return raw.where(F.col("customer_id").isNotNull()).select(
        "kyc_id",
        "customer_id",
        norm("kyc_status").alias("kyc_status"),
        "kyc_completion_date",
        "aml_risk_score",
        norm("aml_risk_level").alias("aml_risk_level"),
        "last_review_date",
        "next_review_date",
        norm("document_verification_status").alias("document_verification_status"),
        norm("identity_verification_status").alias("identity_verification_status"),
        norm("address_verification_status").alias("address_verification_status"),
        F.coalesce(F.col("source_of_funds_verified"), F.lit(False)).alias("source_of_funds_verified"),
        F.coalesce(F.col("politically_exposed_person"), F.lit(False)).alias("pep_flag"),
        norm("sanctions_screening_status").alias("sanctions_screening_status"),
        F.coalesce(F.col("enhanced_due_diligence_required"), F.lit(False)).alias("enhanced_due_diligence_required"),
        flag(F.col("next_review_date") <= today).alias("review_due"),
        F.datediff(F.col("next_review_date"), today).alias("days_to_review"),
        overall_risk_tier(F.col("politically_exposed_person"), F.col("aml_risk_level")).alias("overall_risk_tier"),
        "created_at",
        "updated_at",
    )
