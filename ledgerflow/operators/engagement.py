"""Customer engagement mart: behaviour, product usage, score, lifecycle, cross-sell."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_AS_OF, default_run_ts
from ledgerflow.functions.dates import ts_literal
from ledgerflow.functions.logic import count_where, ladder, zero_if_null
from ledgerflow.operators.behaviour import SPENDING_CATEGORIES, customer_activity_12m
from ledgerflow.operators.customer import MONEY_SUM

PRODUCT_COLUMNS = (
    "customer_id",
    "active_current_accounts",
    "active_savings_accounts",
    "active_credit_accounts",
    "current_account_balance",
    "savings_account_balance",
    "newest_account_date",
    "oldest_account_date",
)


def product_usage(stg_accounts: DataFrame) -> DataFrame:
    """Per owner: active accounts by type, active balances, opening dates."""
    active = F.col("is_active")
    kind = F.col("account_type")
    balance = F.col("balance")
    return stg_accounts.groupBy("customer_id").agg(
        count_where(active & (kind == "CURRENT")).alias("active_current_accounts"),
        count_where(active & (kind == "SAVINGS")).alias("active_savings_accounts"),
        count_where(active & (kind == "CREDIT")).alias("active_credit_accounts"),
        zero_if_null(F.sum(F.when(active & (kind == "CURRENT"), balance)), MONEY_SUM).alias("current_account_balance"),
        zero_if_null(F.sum(F.when(active & (kind == "SAVINGS"), balance)), MONEY_SUM).alias("savings_account_balance"),
        F.max("opened_date").alias("newest_account_date"),
        F.min("opened_date").alias("oldest_account_date"),
    )


def engagement_score(txns_3m: Column, channels_used: Column, current: Column, savings: Column, credit: Column, idle_days: Column) -> Column:
    """Points for frequency, channel diversity, products and recency, clamped to 0..100."""
    frequency = ladder(
        [(txns_3m >= 30, 30), (txns_3m >= 20, 25), (txns_3m >= 10, 20), (txns_3m >= 5, 15), (txns_3m >= 1, 10)], 0
    )
    diversity = ladder([(channels_used >= 3, 20), (channels_used >= 2, 15)], 10)
    products = current * 8 + savings * 10 + credit * 7
    recency = ladder([(idle_days <= 7, 25), (idle_days <= 30, 20), (idle_days <= 90, 15), (idle_days <= 180, 10)], 0)
    return F.least(F.lit(100), F.greatest(F.lit(0), frequency + diversity + products + recency)).cast("int")


def engagement_tier(score: Column) -> Column:
    return ladder(
        [(score >= 80, "HIGHLY_ENGAGED"), (score >= 60, "ENGAGED"), (score >= 40, "MODERATELY_ENGAGED"), (score >= 20, "LOW_ENGAGEMENT")],
        "DISENGAGED",
    )


def preferred_channel(mobile: Column, online: Column, branch: Column) -> Column:
    return ladder(
        [(mobile >= 0.5, "MOBILE_FIRST"), (online >= 0.5, "DIGITAL_FIRST"), (branch >= 0.3, "BRANCH_PREFERRED")],
        "MIXED_CHANNEL",
    )


def lifecycle_stage(tenure: Column, score: Column, balance: Column, idle_days: Column) -> Column:
    return ladder(
        [
            (tenure < 1, "NEW_CUSTOMER"),
            ((tenure < 3) & (score >= 60), "GROWING_CUSTOMER"),
            ((tenure >= 3) & (score >= 70), "LOYAL_CUSTOMER"),
            ((tenure >= 5) & (balance >= 50000), "VIP_CUSTOMER"),
            (idle_days > 90, "AT_RISK"),
            (score < 30, "DORMANT"),
        ],
        "STABLE_CUSTOMER",
    )


def cross_sell_opportunity(savings_accounts: Column, savings_rate: Column, credit_accounts: Column, spending_12m: Column, travel: Column) -> Column:
    return ladder(
        [
            ((savings_accounts == 0) & (savings_rate > 0.1), "SAVINGS_OPPORTUNITY"),
            ((credit_accounts == 0) & (spending_12m > 20000), "CREDIT_CARD_OPPORTUNITY"),
            ((travel > 5000) & (credit_accounts == 0), "TRAVEL_CARD_OPPORTUNITY"),
        ],
        "NO_IMMEDIATE_OPPORTUNITY",
    )


ANALYTICS_COLUMNS = (
    "customer_id",
    "customer_segment",
    "generation",
    "age",
    "tenure_years",
    "customer_status",
    "total_balance",
    "engagement_score",
    "engagement_tier",
    "total_transactions_12m",
    "transactions_3m",
    "transactions_1m",
    "days_since_last_transaction",
    "total_spending_12m",
    "spending_3m",
    "total_income_12m",
    "income_3m",
    "avg_spending_amount",
    "savings_rate_3m",
    "preferred_channel",
    "mobile_channel_preference",
    "online_channel_preference",
    "branch_channel_preference",
    *SPENDING_CATEGORIES,
    "active_current_accounts",
    "active_savings_accounts",
    "active_credit_accounts",
    "current_account_balance",
    "savings_account_balance",
    "lifecycle_stage",
    "cross_sell_opportunity",
    "refreshed_at",
)


def customer_engagement(fct: DataFrame, stg_accounts: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Scored behaviour for customers with a transaction in the last 12 months.

    The score is computed here, before the mart's outer join, so customers
    without activity keep a NULL score rather than a clamped 0. The feed has
    no channel column: channel counts are 0 and shares are 0.
    """
    activity = customer_activity_12m(fct, stg_accounts, as_of)
    usage = product_usage(stg_accounts)
    joined = activity.join(usage, "customer_id", "left")
    income3, spend3 = F.col("income_3m"), F.col("spending_3m")
    no_channel = F.lit(0.0)
    return joined.select(
        "*",
        F.when((income3 > 0) & (spend3 > 0), (income3 - spend3) / income3).cast("double").alias("savings_rate_3m"),
        no_channel.alias("mobile_channel_preference"),
        no_channel.alias("online_channel_preference"),
        no_channel.alias("branch_channel_preference"),
        engagement_score(
            F.col("transactions_3m"),
            F.lit(0),
            F.col("active_current_accounts"),
            F.col("active_savings_accounts"),
            F.col("active_credit_accounts"),
            F.col("days_since_last_transaction"),
        ).alias("engagement_score"),
    )


def customer_analytics(
    dim: DataFrame,
    engagement: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """One row per ACTIVE dimension row with engagement measures and labels."""
    base = dim.where(F.col("customer_status") == "ACTIVE").select(
        "customer_id", "customer_segment", "generation", "age", "tenure_years", "customer_status", "total_balance"
    )
    joined = base.join(engagement, "customer_id", "left")
    score = F.col("engagement_score")
    return joined.select(
        "*",
        engagement_tier(score).alias("engagement_tier"),
        preferred_channel(
            F.col("mobile_channel_preference"), F.col("online_channel_preference"), F.col("branch_channel_preference")
        ).alias("preferred_channel"),
        lifecycle_stage(F.col("tenure_years"), score, F.col("total_balance"), F.col("days_since_last_transaction")).alias(
            "lifecycle_stage"
        ),
        cross_sell_opportunity(
            F.col("active_savings_accounts"),
            F.col("savings_rate_3m"),
            F.col("active_credit_accounts"),
            F.col("total_spending_12m"),
            F.col("travel_spending"),
        ).alias("cross_sell_opportunity"),
        ts_literal(run_ts or default_run_ts(as_of)).alias("refreshed_at"),
    ).select(*ANALYTICS_COLUMNS)
