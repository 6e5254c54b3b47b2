"""Case files of open fraud alerts for investigators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN_OUTCOMES = ("UNDER_INVESTIGATION", "PENDING_REVIEW")
#: Alerts of other severities come last.
SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
TIERS = ("LOW", "MEDIUM", "HIGH")


def activity_before(disputed: DataFrame, stg_transactions: DataFrame) -> DataFrame:
    """For each disputed transaction: its amount, and what its account did in the 24 hours up to it.

    Transactions meet on account and day, of which 24 hours touch two, so a
    busy account is spread over its days.
    """
    wanted = disputed.select("transaction_id").where("transaction_id is not null").distinct()
    own = stg_transactions.join(wanted, "transaction_id", "left_semi").select(
        F.col("transaction_id").alias("disputed_id"), "account_id", F.col("transaction_timestamp").alias("until"), F.col("amount").alias("transaction_amount")
    )
    day = F.to_date("until")
    windows = own.withColumn("day", F.explode(F.array(day, F.date_sub(day, 1))))
    moves = stg_transactions.select("account_id", F.to_date("transaction_timestamp").alias("day"), "transaction_timestamp", "transaction_direction", "absolute_amount")
    inside = (F.col("transaction_timestamp") <= F.col("until")) & (F.col("transaction_timestamp") > F.col("until") - F.expr("interval 24 hours"))
    outflow = F.sum(F.when(F.col("transaction_direction") == "DEBIT", F.col("absolute_amount")))
    return (
        windows.join(moves, ["account_id", "day"])
        .where(inside)
        .groupBy(F.col("disputed_id").alias("transaction_id"))
        .agg(
            F.first("transaction_amount").alias("transaction_amount"),
            F.count("*").alias("transactions_24h"),
            F.coalesce(outflow, F.lit(0)).cast("decimal(28,2)").alias("outflow_24h"),
        )
    )


def earlier_alerts(stg_fraud_alerts: DataFrame) -> DataFrame:
    """Per customer and alert date: how many alerts came earlier, and how many of them were false."""
    per_date = stg_fraud_alerts.where("alert_date is not null").groupBy("customer_id", "alert_date")
    sums = per_date.agg(F.count("*").alias("n"), F.count_if("false_positive_flag").alias("n_false"))
    before = Window.partitionBy("customer_id").orderBy("alert_date").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(
        "customer_id",
        "alert_date",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier_alerts"),
        F.coalesce(F.sum("n_false").over(before), F.lit(0)).alias("earlier_false_positives"),
    )


def with_priority(cases: DataFrame) -> DataFrame:
    """Number all cases by severity, date and id, without sorting them in one place.

    Cases are numbered within each severity and day; only the sizes of these groups are summed up in order.
    """
    severity = F.coalesce(F.array_position(F.array(*map(F.lit, SEVERITIES)), F.col("alert_severity")), F.lit(0))
    ranked = cases.withColumns({"_rank": F.when(severity > 0, severity).otherwise(len(SEVERITIES) + 1), "_day": F.coalesce(F.to_date("alert_date"), F.lit("9999-12-31").cast("date"))})
    earlier = Window.orderBy("_rank", "_day").rowsBetween(Window.unboundedPreceding, -1)
    before = ranked.groupBy("_rank", "_day").count().select("_rank", "_day", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_rank", "_day").orderBy(F.asc_nulls_last("alert_date"), "alert_id")
    numbered = ranked.withColumn("_place", F.row_number().over(within)).join(before, ["_rank", "_day"])
    return numbered.withColumn("priority", F.col("_place") + F.col("_before")).drop("_rank", "_day", "_place", "_before")


def fraud_case_files(stg_fraud_alerts: DataFrame, stg_transactions: DataFrame, customer_risk_profile: DataFrame, stg_kyc_aml: DataFrame) -> DataFrame:
    """One row per open alert: the disputed transaction, what happened around it, and the customer's record."""
    cases = stg_fraud_alerts.where(F.col("investigation_outcome").isin(*OPEN_OUTCOMES))
    credit = customer_risk_profile.groupBy("customer_id").agg(F.max("calculated_risk_tier").alias("credit_tier"))  # repeated rows agree
    tiers = F.array(*map(F.lit, TIERS))
    highest = F.max(F.array_position(tiers, F.col("overall_risk_tier"))).cast("int")
    kyc = stg_kyc_aml.groupBy("customer_id").agg(F.element_at(tiers, highest).alias("kyc_tier"))
    known = (
        cases.join(activity_before(cases, stg_transactions), "transaction_id", "left")
        .join(earlier_alerts(stg_fraud_alerts), ["customer_id", "alert_date"], "left")
        .join(credit, "customer_id", "left")
        .join(kyc, "customer_id", "left")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("earlier_alerts", "earlier_false_positives")]
    return with_priority(known).select(
        "alert_id",
        F.col("priority").cast("long").alias("priority"),
        "customer_id",
        "alert_type",
        "alert_severity",
        "alert_date",
        "transaction_amount",
        "transactions_24h",
        "outflow_24h",
        *counts,
        "credit_tier",
        "kyc_tier",
    )
