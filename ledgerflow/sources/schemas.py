"""Declared column lists and types of the raw banking tables.

Money is ``decimal(18,2)``, rates ``decimal(9,4)``, timestamps carry no
zone. Every column is nullable; the data-quality jobs enforce constraints.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
RATE = DecimalType(9, 4)
TEXT = StringType()
DAY = DateType()
TS = TimestampNTZType()
INT = IntegerType()
BOOL = BooleanType()


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CUSTOMER_FIELDS = (
    ("customer_id", TEXT),
    ("first_name", TEXT),
    ("last_name", TEXT),
    ("email", TEXT),
    ("phone_number", TEXT),
    ("date_of_birth", DAY),
    ("address_line_1", TEXT),
    ("address_line_2", TEXT),
    ("city", TEXT),
    ("postal_code", TEXT),
    ("country", TEXT),
    ("customer_since", DAY),
    ("customer_status", TEXT),
    ("risk_rating", TEXT),
    ("created_at", TS),
    ("updated_at", TS),
)

ACCOUNT_FIELDS = (
    ("account_id", TEXT),
    ("customer_id", TEXT),
    ("account_number", TEXT),
    ("account_type", TEXT),
    ("account_status", TEXT),
    ("balance", MONEY),
    ("currency", TEXT),
    ("opened_date", DAY),
    ("closed_date", DAY),
    ("interest_rate", RATE),
    ("overdraft_limit", MONEY),
    ("created_at", TS),
    ("updated_at", TS),
)

CUSTOMERS = _schema(*CUSTOMER_FIELDS)
ACCOUNTS = _schema(*ACCOUNT_FIELDS)

TRANSACTIONS = _schema(
    ("transaction_id", TEXT),
    ("account_id", TEXT),
    ("transaction_type", TEXT),
    ("amount", MONEY),
    ("currency", TEXT),
    ("transaction_date", TS),
    ("description", TEXT),
    ("merchant_name", TEXT),
    ("merchant_category", TEXT),
    ("reference_number", TEXT),
    ("balance_after_transaction", MONEY),
    ("created_at", TS),
)

CREDIT_LOANS = _schema(
    ("loan_id", TEXT),
    ("customer_id", TEXT),
    ("loan_type", TEXT),
    ("loan_amount", MONEY),
    ("outstanding_balance", MONEY),
    ("interest_rate", RATE),
    ("loan_term_months", INT),
    ("monthly_payment", MONEY),
    ("start_date", DAY),
    ("maturity_date", DAY),
    ("loan_status", TEXT),
    ("collateral_type", TEXT),
    ("collateral_value", MONEY),
    ("created_at", TS),
    ("updated_at", TS),
)

FRAUD_ALERTS = _schema(
    ("alert_id", TEXT),
    ("transaction_id", TEXT),
    ("customer_id", TEXT),
    ("account_id", TEXT),
    ("alert_type", TEXT),
    ("alert_severity", TEXT),
    ("alert_date", TS),
    ("alert_description", TEXT),
    ("alert_status", TEXT),
    ("investigation_notes", TEXT),
    ("resolved_date", TS),
    ("false_positive", BOOL),
    ("created_at", TS),
    ("updated_at", TS),
)

KYC_AML = _schema(
    ("kyc_id", TEXT),
    ("customer_id", TEXT),
    ("kyc_status", TEXT),
    ("kyc_completion_date", DAY),
    ("aml_risk_score", INT),
    ("aml_risk_level", TEXT),
    ("last_review_date", DAY),
    ("next_review_date", DAY),
    ("document_verification_status", TEXT),
    ("identity_verification_status", TEXT),
    ("address_verification_status", TEXT),
    ("source_of_funds_verified", BOOL),
    ("politically_exposed_person", BOOL),
    ("sanctions_screening_status", TEXT),
    ("enhanced_due_diligence_required", BOOL),
    ("created_at", TS),
    ("updated_at", TS),
)

CUSTOMER_EXTRACTS = _schema(("extract_date", DAY), *CUSTOMER_FIELDS)
ACCOUNT_EXTRACTS = _schema(("extract_date", DAY), *ACCOUNT_FIELDS)

RAW_SCHEMAS: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "accounts": ACCOUNTS,
    "transactions": TRANSACTIONS,
    "credit_loans": CREDIT_LOANS,
    "fraud_alerts": FRAUD_ALERTS,
    "kyc_aml": KYC_AML,
    "customer_extracts": CUSTOMER_EXTRACTS,
    "account_extracts": ACCOUNT_EXTRACTS,
}

# The six operational sources the cleaning jobs and source tests read.
SOURCE_TABLES = ("customers", "accounts", "transactions", "credit_loans", "fraud_alerts", "kyc_aml")
# Daily change extracts feeding the history snapshots.
EXTRACT_TABLES = ("customer_extracts", "account_extracts")
