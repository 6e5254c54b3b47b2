"""Credit-risk marts: loan exposure, the scorecard profile and watch lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_AS_OF, default_run_ts
from ledgerflow.functions.dates import ts_literal
from ledgerflow.functions.logic import count_where, flag, ladder, ratio_or, zero_if_null
from ledgerflow.operators.customer import MONEY_SUM, loan_utilisation, open_loans

# Loan types broken out in the exposure columns. The credit-card column
# matches the literal type CREDIT, so CREDIT_CARD loans are not counted in it.
EXPOSURE_TYPES = {
    "mortgage_exposure": "MORTGAGE",
    "credit_card_exposure": "CREDIT",
    "personal_loan_exposure": "PERSONAL",
}

# Monitoring categories that put a customer on the credit watch list.
WATCH_CATEGORIES = ("EXISTING_NPL", "IMMEDIATE_ATTENTION", "ENHANCED_MONITORING")
# Investigation outcomes of alerts that are still open.
OPEN_OUTCOMES = ("UNDER_INVESTIGATION", "PENDING_REVIEW")


def loan_exposure(stg_loans: DataFrame) -> DataFrame:
    """Per borrower over open loans: exposure, non-performing share, utilisation."""
    status = F.col("loan_status")
    outstanding = F.col("outstanding_balance")
    kind = F.col("loan_type")
    return (
        open_loans(stg_loans)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_credit_products"),
            F.sum(outstanding).alias("total_exposure"),
            F.sum(F.when(status != "ACTIVE", outstanding).otherwise(0)).cast(MONEY_SUM).alias("npl_exposure"),
            F.avg(loan_utilisation(outstanding, F.col("loan_amount"))).cast("double").alias("avg_utilization"),
            *[
                F.sum(F.when(kind == value, outstanding).otherwise(0)).cast(MONEY_SUM).alias(name)
                for name, value in EXPOSURE_TYPES.items()
            ],
            F.lit(0).alias("max_dpd"),
            F.lit(0).alias("severe_delinquency_exposure"),
        )
    )


def risk_score(
    utilisation: Column,
    days_past_due: Column,
    debt_to_asset: Column,
    international: Column,
    unusual_hour: Column,
    large_withdrawals: Column,
    countries: Column,
    age: Column,
    tenure: Column,
) -> Column:
    """Points scorecard; each ladder's NULL input falls to its last step."""
    utilisation_pts = ladder(
        [(utilisation > 0.9, 25), (utilisation > 0.7, 20), (utilisation > 0.5, 15), (utilisation > 0.3, 10)], 5
    )
    delinquency_pts = ladder(
        [(days_past_due > 90, 30), (days_past_due > 60, 25), (days_past_due > 30, 20), (days_past_due > 0, 15)], 0
    )
    leverage_pts = ladder(
        [(debt_to_asset > 0.8, 20), (debt_to_asset > 0.6, 15), (debt_to_asset > 0.4, 10), (debt_to_asset > 0.2, 5)], 0
    )
    behaviour_pts = (
        F.when(international > 10, 5).otherwise(0)
        + F.when(unusual_hour > 5, 3).otherwise(0)
        + F.when(large_withdrawals > 2, 4).otherwise(0)
        + F.when(countries > 3, 3).otherwise(0)
    )
    profile_pts = ladder(
        [((age < 25) & (tenure < 1), 10), ((age < 30) & (tenure < 2), 7), (tenure < 1, 5)],
        0,
    )
    return (utilisation_pts + delinquency_pts + leverage_pts + behaviour_pts + profile_pts).cast("int")


def risk_score_tier(score: Column) -> Column:
    return ladder([(score >= 70, "VERY_HIGH"), (score >= 50, "HIGH"), (score >= 30, "MEDIUM"), (score >= 15, "LOW")], "VERY_LOW")


def monitoring_category(npl_exposure: Column, score: Column) -> Column:
    return ladder(
        [
            (npl_exposure > 0, "EXISTING_NPL"),
            (score >= 70, "IMMEDIATE_ATTENTION"),
            (score >= 50, "ENHANCED_MONITORING"),
            (score >= 30, "STANDARD_MONITORING"),
        ],
        "LOW_RISK",
    )


RISK_PROFILE_COLUMNS = (
    "customer_id",
    "customer_segment",
    "age",
    "tenure_years",
    "risk_tier",
    "total_balance",
    "total_credit_exposure",
    "npl_exposure",
    "avg_credit_utilization",
    "debt_to_asset_ratio",
    "max_days_past_due",
    "mortgage_exposure",
    "credit_card_exposure",
    "personal_loan_exposure",
    "international_txn_3m",
    "unusual_hour_txn_3m",
    "large_withdrawal_3m",
    "high_value_txn_3m",
    "atm_withdrawals_3m",
    "countries_transacted_3m",
    "calculated_risk_score",
    "calculated_risk_tier",
    "monitoring_category",
    "high_utilization_flag",
    "delinquent_flag",
    "high_international_activity_flag",
    "high_leverage_flag",
    "refreshed_at",
)


def customer_risk_profile(
    dim: DataFrame,
    exposure: DataFrame,
    indicators: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Scorecard profile for every ACTIVE row of the dimension."""
    base = dim.where(F.col("customer_status") == "ACTIVE").select(
        "customer_id",
        "customer_segment",
        "age",
        "tenure_years",
        "risk_tier",
        "total_balance",
        "avg_credit_utilization",
        ratio_or(F.col("total_debt"), F.col("total_balance"), None).cast("double").alias("debt_to_asset_ratio"),
    )
    joined = base.join(exposure, "customer_id", "left").join(indicators, "customer_id", "left")
    measures = joined.select(
        "customer_id",
        "customer_segment",
        "age",
        "tenure_years",
        "risk_tier",
        "total_balance",
        zero_if_null(F.col("total_exposure"), MONEY_SUM).alias("total_credit_exposure"),
        zero_if_null(F.col("npl_exposure"), MONEY_SUM).alias("npl_exposure"),
        "avg_credit_utilization",
        "debt_to_asset_ratio",
        zero_if_null(F.col("max_dpd"), "int").alias("max_days_past_due"),
        *[zero_if_null(F.col(c), MONEY_SUM).alias(c) for c in EXPOSURE_TYPES],
        zero_if_null(F.col("international_txn_3m"), "int").alias("international_txn_3m"),
        zero_if_null(F.col("unusual_hour_txn_3m"), "int").alias("unusual_hour_txn_3m"),
        zero_if_null(F.col("large_withdrawal_3m"), "int").alias("large_withdrawal_3m"),
        zero_if_null(F.col("high_value_txn_3m"), "bigint").alias("high_value_txn_3m"),
        zero_if_null(F.col("atm_withdrawals_3m"), MONEY_SUM).alias("atm_withdrawals_3m"),
        F.coalesce(F.col("countries_transacted_3m"), F.lit(1)).alias("countries_transacted_3m"),
    )
    score = risk_score(
        F.col("avg_credit_utilization"),
        F.col("max_days_past_due"),
        F.col("debt_to_asset_ratio"),
        F.col("international_txn_3m"),
        F.col("unusual_hour_txn_3m"),
        F.col("large_withdrawal_3m"),
        F.col("countries_transacted_3m"),
        F.col("age"),
        F.col("tenure_years"),
    )
    scored = measures.select("*", score.alias("calculated_risk_score"))
    s = F.col("calculated_risk_score")
    return scored.select(
        "*",
        risk_score_tier(s).alias("calculated_risk_tier"),
        monitoring_category(F.col("npl_exposure"), s).alias("monitoring_category"),
        flag(F.col("avg_credit_utilization") > 0.8).alias("high_utilization_flag"),
        flag(F.col("max_days_past_due") > 30).alias("delinquent_flag"),
        flag(F.col("international_txn_3m") > 10).alias("high_international_activity_flag"),
        flag(F.col("debt_to_asset_ratio") > 0.6).alias("high_leverage_flag"),
        ts_literal(run_ts or default_run_ts(as_of)).alias("refreshed_at"),
    ).select(*RISK_PROFILE_COLUMNS)


def risk_monitoring_watchlist(risk_profile: DataFrame, stg_kyc: DataFrame, stg_alerts: DataFrame) -> DataFrame:
    """Customers flagged by credit monitoring, KYC/AML tier or an open alert.

    Each source is reduced to one row per customer before the three are
    combined, so the full outer joins are one-to-one.
    """
    credit = (
        risk_profile.groupBy("customer_id")
        .agg(F.max(F.col("monitoring_category").isin(*WATCH_CATEGORIES)).alias("credit_flag"))
    )
    kyc = stg_kyc.groupBy("customer_id").agg(
        F.max((F.col("overall_risk_tier") == "HIGH") | (F.col("sanctions_screening_status") == "FLAGGED")).alias("kyc_flag"),
        F.max("aml_risk_score").alias("max_aml_risk_score"),
    )
    alerts = stg_alerts.groupBy("customer_id").agg(
        count_where(F.col("investigation_outcome").isin(*OPEN_OUTCOMES)).alias("open_alerts")
    )
    combined = credit.join(kyc, "customer_id", "full").join(alerts, "customer_id", "full")
    out = combined.select(
        "customer_id",
        flag(F.col("credit_flag")).alias("credit_flag"),
        flag(F.col("kyc_flag")).alias("kyc_flag"),
        flag(F.col("open_alerts") > 0).alias("fraud_flag"),
        zero_if_null(F.col("open_alerts"), "bigint").alias("open_alerts"),
        "max_aml_risk_score",
    )
    return out.where(F.col("credit_flag") | F.col("kyc_flag") | F.col("fraud_flag"))


def kyc_review_queue(stg_kyc: DataFrame) -> DataFrame:
    """Reviews due or overdue at the reporting date with verification gaps."""
    gaps = sum(
        F.when(F.coalesce(F.col(c) == "VERIFIED", F.lit(False)), 0).otherwise(1)
        for c in ("document_verification_status", "identity_verification_status", "address_verification_status")
    )
    return stg_kyc.where(F.col("review_due")).select(
        "kyc_id",
        "customer_id",
        "next_review_date",
        "days_to_review",
        "overall_risk_tier",
        "pep_flag",
        gaps.cast("int").alias("unverified_checks"),
    )


def fraud_alert_summary(stg_alerts: DataFrame) -> DataFrame:
    """Alert workload per cleaned type and severity."""
    alerts = F.count(F.lit(1))
    return stg_alerts.groupBy("alert_type", "alert_severity").agg(
        alerts.alias("alerts"),
        count_where(F.col("investigation_outcome").isin(*OPEN_OUTCOMES)).alias("open_alerts"),
        (count_where(F.col("false_positive_flag")) / alerts).cast("double").alias("false_positive_share"),
        F.avg("resolution_time_hours").cast("double").alias("avg_resolution_hours"),
        F.max("resolution_time_hours").alias("max_resolution_hours"),
    )
