"""A four-customer bank made up for the tests, with values on the limits of the rules.

The figures asserted in the tests were worked out by hand from these rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ledgerflow.sources.schemas import ACCOUNTS, CREDIT_LOANS, CUSTOMERS, FRAUD_ALERTS, KYC_AML, TRANSACTIONS

LOAD = dt.datetime(2024, 1, 1)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def t(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# Made-up customers: K1 to K3 are active, K4 has left.
CUSTOMER_ROWS = [
    ("K1", "Ona", "Birch", "ona@example.test", "+44 20 0000 0011", d("1984-02-10"), "1 Made Up Way", None,
     "Testham", "ZZ9 1AA", "United Kingdom", d("2018-06-01"), "ACTIVE", "LOW", LOAD, LOAD),
    ("K2", "Pim", "Cedar", "pim@example.test", "+44 20 0000 0012", d("1999-08-08"), "2 Made Up Way", None,
     "Testham", "ZZ9 1AB", "United Kingdom", d("2022-05-05"), "ACTIVE", "MEDIUM", LOAD, LOAD),
    ("K3", "Ray", "Elm", "ray@example.test", "+44 20 0000 0013", d("1960-01-01"), "3 Made Up Way", "Top floor",
     "Testham", "ZZ9 1AC", "United Kingdom", d("2010-10-10"), "ACTIVE", "HIGH", LOAD, LOAD),
    ("K4", "Sia", "Fir", "sia@example.test", "+44 20 0000 0014", d("1975-12-31"), "4 Made Up Way", None,
     "Testham", "ZZ9 1AD", "United Kingdom", d("2016-03-03"), "INACTIVE", "LOW", LOAD, LOAD),
]

# Balances per customer stand on the segment limits: 50000.00, 1000.00 and 10000.00.
ACCOUNT_ROWS = [
    ("B1", "K1", "00000011", "CURRENT", "ACTIVE", D("9000.00"), "GBP", d("2018-06-01"), None, D("0.0000"), D("0.00"), LOAD, LOAD),
    ("B2", "K1", "00000012", "SAVINGS", "ACTIVE", D("41000.00"), "GBP", d("2018-07-01"), None, D("0.0200"), D("0.00"), LOAD, LOAD),
    ("B3", "K2", "00000013", "CURRENT", "ACTIVE", D("999.99"), "GBP", d("2022-05-05"), None, D("0.0000"), D("100.00"), LOAD, LOAD),
    ("B4", "K3", "00000014", "SAVINGS", "ACTIVE", D("10000.00"), "GBP", d("2010-10-10"), None, D("0.0200"), D("0.00"), LOAD, LOAD),
    ("B5", "K4", "00000015", "CURRENT", "CLOSED", D("0.00"), "GBP", d("2016-03-03"), d("2023-03-01"), D("0.0000"), D("0.00"), LOAD, LOAD),
    ("B6", "K2", "00000016", "SAVINGS", "ACTIVE", D("0.01"), "GBP", d("2022-06-06"), None, D("0.0200"), D("0.00"), LOAD, LOAD),
]

# X2 falls on a Saturday and X3 on a Monday; X5 and X6 add up to the balance of B4.
TRANSACTION_ROWS = [
    ("X1", "B1", "CREDIT", D("4000.00"), "GBP", t("2024-01-03 09:15:00"), "Pay", "Works", "Salary", "P1", None, LOAD),
    ("X2", "B1", "DEBIT", D("-1000.00"), "GBP", t("2024-01-06 19:00:00"), "Sofa", "Shop", "Retail", "P2", None, LOAD),
    ("X3", "B3", "DEBIT", D("-60.00"), "GBP", t("2024-01-22 08:00:00"), "Food", "Market", "Groceries", "P3", None, LOAD),
    ("X4", "B2", "CREDIT", D("500.00"), "GBP", t("2023-12-05 12:00:00"), "Saved", "Own", "Transfer", "P4", None, LOAD),
    ("X5", "B4", "DEBIT", D("-250.00"), "GBP", t("2023-08-15 12:00:00"), "Gift", "Shop", "Retail", "P5", None, LOAD),
    ("X6", "B4", "CREDIT", D("10250.00"), "GBP", t("2023-08-01 12:00:00"), "Moved in", "Own", "Transfer", "P6", None, LOAD),
]

LOAN_ROWS = [
    ("L1", "K1", "MORTGAGE", D("200000.00"), D("50000.00"), D("0.0300"), 300, D("900.00"), d("2020-01-31"), d("2045-01-31"), "ACTIVE", "PROPERTY", D("400000.00"), LOAD, LOAD),
    ("L2", "K2", "PERSONAL", D("1000.00"), D("950.00"), D("0.0900"), 12, D("90.00"), d("2023-12-31"), d("2024-12-31"), "ACTIVE", "NONE", D("0.00"), LOAD, LOAD),
    ("L3", "K3", "CREDIT_CARD", D("2000.00"), D("1000.00"), D("0.1800"), 0, D("0.00"), d("2022-02-01"), None, "ACTIVE", "NONE", D("0.00"), LOAD, LOAD),
]

# Times from alert to resolution: two minutes over a full hour, open, and a day and forty minutes.
ALERT_ROWS = [
    ("R1", "X2", "K1", "B1", "AMOUNT", "HIGH", t("2024-01-06 19:59:00"), "Large", "RESOLVED", "Fine", t("2024-01-06 20:01:00"), True, LOAD, LOAD),
    ("R2", "X3", "K2", "B3", "MERCHANT", "LOW", t("2024-01-22 08:05:00"), "New shop", "ACTIVE", "Open", None, False, LOAD, LOAD),
    ("R3", None, "K3", None, "VELOCITY", "MEDIUM", t("2024-01-10 23:30:00"), "Many", "RESOLVED", "Fine", t("2024-01-12 00:10:00"), True, LOAD, LOAD),
]

# Next reviews: on the reporting date, on a leap day, and overdue.
KYC_ROWS = [
    ("Y1", "K1", "COMPLETED", d("2018-06-02"), 10, "LOW", d("2023-01-31"), d("2024-01-31"), "VERIFIED", "VERIFIED", "VERIFIED", True, False, "CLEARED", False, LOAD, LOAD),
    ("Y2", "K2", "COMPLETED", d("2022-05-06"), 50, "MEDIUM", d("2023-02-28"), d("2024-02-29"), "VERIFIED", "VERIFIED", "VERIFIED", True, False, "CLEARED", False, LOAD, LOAD),
    ("Y3", "K3", "COMPLETED", d("2010-10-11"), 80, "HIGH", d("2022-12-31"), d("2023-12-31"), "VERIFIED", "VERIFIED", "PENDING", True, True, "FLAGGED", True, LOAD, LOAD),
]


def seed_tables(spark) -> dict:
    return {
        "customers": spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS),
        "accounts": spark.createDataFrame(ACCOUNT_ROWS, ACCOUNTS),
        "transactions": spark.createDataFrame(TRANSACTION_ROWS, TRANSACTIONS),
        "credit_loans": spark.createDataFrame(LOAN_ROWS, CREDIT_LOANS),
        "fraud_alerts": spark.createDataFrame(ALERT_ROWS, FRAUD_ALERTS),
        "kyc_aml": spark.createDataFrame(KYC_ROWS, KYC_AML),
    }


class TableSource:
    """Stand-in for a raw-table reader over in-memory DataFrames."""

    def __init__(self, tables: dict):
        self._tables = tables

    def table(self, name: str):
        return self._tables[name]

    def __getattr__(self, name: str):
        if name.startswith("_"):
            raise AttributeError(name)
        return self._tables[name]
