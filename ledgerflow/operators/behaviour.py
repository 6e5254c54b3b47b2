"""Per-customer transaction behaviour over trailing periods.

All measures of a period come from one pass: the transactions (a stored fact, or
the staged feed with its time labels, which saves shuffling single
transactions to their accounts) are filtered to the longest period, aggregated per account with conditional aggregates for the
shorter periods (map-side combined, so a hot account is cheap), joined to
account ownership, scaled by how often each ownership row is stored, and
summed per customer. The customer is the account's current owner.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_AS_OF
from ledgerflow.functions.dates import add_months, midnight, on_or_after
from ledgerflow.operators.customer import MONEY_SUM, fact_owners


def _debit():
    return F.col("transaction_direction") == "DEBIT"


def _credit():
    return F.col("transaction_direction") == "CREDIT"


def _amount():
    return F.col("absolute_amount")


def _ts():
    return F.col("transaction_timestamp")


# Merchant categories of the engagement mart, as cleaned (upper-case, trimmed)
# category values, with the output column each one feeds.
SPENDING_CATEGORIES = {
    "groceries_spending": "GROCERIES",
    "dining_spending": "FOOD & DRINK",
    "retail_spending": "RETAIL",
    "utilities_spending": "UTILITIES",
    "fuel_spending": "FUEL",
    "travel_spending": "TRAVEL",
}

BEHAVIOUR_COLUMNS = (
    "customer_id",
    "total_transactions_12m",
    "transactions_3m",
    "transactions_1m",
    "total_spending_12m",
    "spending_3m",
    "total_income_12m",
    "income_3m",
    "avg_spending_amount",
    "last_transaction_date",
    "days_since_last_transaction",
)
TIMING_COLUMNS = ("customer_id", "weekend_transactions", "morning_transactions", "evening_transactions")
CATEGORY_COLUMNS = ("customer_id", *SPENDING_CATEGORIES)

_COUNTS = (
    "total_transactions_12m",
    "transactions_3m",
    "transactions_1m",
    "debit_count",
    "weekend_transactions",
    "morning_transactions",
    "evening_transactions",
)
_SUMS = (
    "total_spending_12m",
    "spending_3m",
    "total_income_12m",
    "income_3m",
    "debit_total",
    *SPENDING_CATEGORIES,
)


def _sum_where(cond, value=None):
    return F.sum(F.when(cond, _amount() if value is None else value).otherwise(0))


def account_activity_12m(fct: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per account: 12/3/1-month counts and sums, categories, timing, last time."""
    since3 = midnight(add_months(as_of, -3))
    since1 = midnight(add_months(as_of, -1))
    recent3 = _ts() >= since3
    category = F.col("merchant_category")
    return (
        fct.where(on_or_after(fct.columns, "transaction_timestamp", add_months(as_of, -12)))
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("total_transactions_12m"),
            F.count_if(recent3).alias("transactions_3m"),
            F.count_if(_ts() >= since1).alias("transactions_1m"),
            _sum_where(_debit()).alias("total_spending_12m"),
            _sum_where(_debit() & recent3).alias("spending_3m"),
            _sum_where(_credit()).alias("total_income_12m"),
            _sum_where(_credit() & recent3).alias("income_3m"),
            F.sum(F.when(_debit(), _amount())).alias("debit_total"),
            F.count_if(_debit()).alias("debit_count"),
            *[_sum_where(_debit() & (category == value)).alias(name) for name, value in SPENDING_CATEGORIES.items()],
            F.count_if(F.col("day_type") == "WEEKEND").alias("weekend_transactions"),
            F.count_if(F.col("time_of_day") == "MORNING").alias("morning_transactions"),
            F.count_if(F.col("time_of_day") == "EVENING").alias("evening_transactions"),
            F.max(_ts()).alias("last_transaction_date"),
        )
    )


def customer_activity_12m(fct: DataFrame, stg_accounts: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every 12-month behaviour measure per customer (owner of the account)."""
    per_account = account_activity_12m(fct, as_of)
    copies = F.col("copies")
    summed = (
        per_account.join(fact_owners(fct, stg_accounts), "account_id")
        .groupBy("customer_id")
        .agg(
            *[F.sum(F.col(c) * copies).alias(c) for c in _COUNTS],
            *[F.sum(F.col(c) * copies).cast(MONEY_SUM).alias(c) for c in _SUMS],
            F.max("last_transaction_date").alias("last_transaction_date"),
        )
    )
    return summed.select(
        "*",
        F.when(F.col("debit_count") > 0, F.col("debit_total") / F.col("debit_count"))
        .cast("double")
        .alias("avg_spending_amount"),
        F.datediff(F.lit(as_of), F.col("last_transaction_date")).alias("days_since_last_transaction"),
    )


def txn_behavior(fct: DataFrame, stg_accounts: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return customer_activity_12m(fct, stg_accounts, as_of).select(*BEHAVIOUR_COLUMNS)


def category_spending(fct: DataFrame, stg_accounts: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return customer_activity_12m(fct, stg_accounts, as_of).select(*CATEGORY_COLUMNS)


def timing_patterns(fct: DataFrame, stg_accounts: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return customer_activity_12m(fct, stg_accounts, as_of).select(*TIMING_COLUMNS)


def txn_risk_indicators(fct: DataFrame, stg_accounts: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per customer over three months: high-value count and ATM withdrawals.

    The data has no location or channel, so international, unusual-hour and
    large-withdrawal counts are 0 and one country is assumed.
    """
    per_account = (
        fct.where(on_or_after(fct.columns, "transaction_timestamp", add_months(as_of, -3)))
        .groupBy("account_id")
        .agg(
            F.count_if(_amount() > 1000).alias("high_value"),
            _sum_where(_debit() & (F.col("merchant_category") == "ATM")).alias("atm"),
        )
    )
    copies = F.col("copies")
    return (
        per_account.join(fact_owners(fct, stg_accounts), "account_id")
        .groupBy("customer_id")
        .agg(
            F.lit(0).alias("international_txn_3m"),
            F.lit(0).alias("unusual_hour_txn_3m"),
            F.lit(0).alias("large_withdrawal_3m"),
            F.sum(F.col("high_value") * copies).alias("high_value_txn_3m"),
            F.coalesce(F.sum(F.col("atm") * copies), F.lit(0)).cast(MONEY_SUM).alias("atm_withdrawals_3m"),
            F.lit(1).alias("countries_transacted_3m"),
        )
        .select(
            "customer_id",
            "high_value_txn_3m",
            "atm_withdrawals_3m",
            "international_txn_3m",
            "unusual_hour_txn_3m",
            "large_withdrawal_3m",
            "countries_transacted_3m",
        )
    )
