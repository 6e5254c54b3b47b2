"""The transaction fact: staged transactions with owner, account and labels.

Context is assembled on the small side first: accounts (one row per id)
left-joined to the dimension's labels gives one row of context per account.
The feed then meets that context in a single join on ``account_id``, so
transactions are shuffled once. Adaptive execution broadcasts the context
when its measured size is under the broadcast threshold and otherwise splits
the partition of a hot account across tasks (skew join).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_AS_OF, default_run_ts
from ledgerflow.functions.dates import add_months, is_weekend_day, midnight, month_start, ts_literal
from ledgerflow.functions.logic import ladder

FACT_COLUMNS = (
    "transaction_id",
    "account_id",
    "customer_id",
    "transaction_timestamp",
    "transaction_year",
    "transaction_month",
    "transaction_quarter",
    "transaction_day_of_week",
    "transaction_hour",
    "transaction_type",
    "amount",
    "absolute_amount",
    "currency",
    "balance_after_transaction",
    "description",
    "transaction_direction",
    "merchant_name",
    "merchant_category",
    "reference_number",
    "account_type",
    "customer_segment",
    "generation",
    "risk_tier",
    "day_type",
    "time_of_day",
    "recency_bucket",
    "created_at",
    "refreshed_at",
)

# Storage layout of the fact: one folder per event year and month.
FACT_PARTITIONS = ("transaction_year", "transaction_month")


def day_type(ts: Column, convention: str = "sunday_one") -> Column:
    return F.when(is_weekend_day(ts, convention), "WEEKEND").otherwise("WEEKDAY")


def time_of_day(ts: Column) -> Column:
    hour = F.hour(ts)
    return ladder(
        [(hour.between(6, 11), "MORNING"), (hour.between(12, 17), "AFTERNOON"), (hour.between(18, 21), "EVENING")],
        "NIGHT",
    )


def recency_bucket(ts: Column, as_of: dt.date) -> Column:
    """CURRENT_MONTH / LAST_MONTH / LAST_3_MONTHS / LAST_YEAR / OLDER at ``as_of``."""
    m = month_start(as_of)
    return ladder(
        [
            (ts >= midnight(m), "CURRENT_MONTH"),
            (ts >= midnight(add_months(m, -1)), "LAST_MONTH"),
            (ts >= midnight(add_months(m, -3)), "LAST_3_MONTHS"),
            (ts >= midnight(add_months(as_of, -12)), "LAST_YEAR"),
        ],
        "OLDER",
    )


def with_time_labels(stg_txns: DataFrame, convention: str = "sunday_one") -> DataFrame:
    """Staged transactions with the fact's day type and time of day."""
    ts = F.col("transaction_timestamp")
    return stg_txns.withColumns({"day_type": day_type(ts, convention), "time_of_day": time_of_day(ts)})


def account_context(stg_accounts: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per account: owner, type and the owner's dimension labels.

    Repeated stored rows are copies, so collapsing them loses nothing. The
    labels are unique per customer, which lets Spark drop their join (and the
    whole dimension) wherever no label is read.
    """
    accounts = stg_accounts.select("account_id", "customer_id", "account_type").dropDuplicates()
    labels = dim.select("customer_id", "customer_segment", "generation", "risk_tier").dropDuplicates(["customer_id"])
    return accounts.join(labels, "customer_id", "left")


def enrich_transactions(
    stg_txns: DataFrame,
    context: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime | None = None,
    convention: str = "sunday_one",
) -> DataFrame:
    """Fact rows for staged transactions whose account is known."""
    ts = F.col("transaction_timestamp")
    dow = F.dayofweek(ts) if convention == "sunday_one" else F.dayofweek(ts) - 1
    joined = stg_txns.join(context, "account_id", "inner")
    return joined.select(
        "transaction_id",
        "account_id",
        "customer_id",
        "transaction_timestamp",
        F.year(ts).alias("transaction_year"),
        F.month(ts).alias("transaction_month"),
        F.quarter(ts).alias("transaction_quarter"),
        dow.alias("transaction_day_of_week"),
        F.hour(ts).alias("transaction_hour"),
        "transaction_type",
        "amount",
        "absolute_amount",
        "currency",
        "balance_after_transaction",
        "description",
        "transaction_direction",
        "merchant_name",
        "merchant_category",
        "reference_number",
        "account_type",
        "customer_segment",
        "generation",
        "risk_tier",
        day_type(ts, convention).alias("day_type"),
        time_of_day(ts).alias("time_of_day"),
        recency_bucket(ts, as_of).alias("recency_bucket"),
        "created_at",
        ts_literal(run_ts or default_run_ts(as_of)).alias("refreshed_at"),
    )


def fct_transactions(
    stg_txns: DataFrame,
    stg_accounts: DataFrame,
    dim: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime | None = None,
    convention: str = "sunday_one",
) -> DataFrame:
    """The full fact from staged transactions, accounts and the dimension."""
    return enrich_transactions(stg_txns, account_context(stg_accounts, dim), as_of, run_ts, convention)
