"""Figures of the executive customer dashboard, with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALL = "ALL"


def customer_dashboard(dim_customers: DataFrame, customer_analytics: DataFrame, customer_risk_profile: DataFrame) -> DataFrame:
    """Active customers by segment and generation, by each alone, and in total.

    Customers delivered repeatedly count once.
    """
    once = lambda df, *columns: df.select("customer_id", *columns).dropDuplicates(["customer_id"])
    active = once(dim_customers.where("customer_status = 'ACTIVE'"), "customer_segment", "generation", "total_balance")
    analytics = once(customer_analytics, "engagement_score", "lifecycle_stage", "cross_sell_opportunity")
    risk = once(customer_risk_profile, "calculated_risk_tier", "npl_exposure")
    joined = active.join(analytics, "customer_id", "left").join(risk, "customer_id", "left")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)").alias(c)
    label = lambda c: F.when(F.grouping(c) == 1, ALL).otherwise(F.col(c)).alias(f"{c}_label")
    figures = joined.cube("customer_segment", "generation").agg(
        label("customer_segment"),
        label("generation"),
        F.count("*").alias("customers"),
        total("total_balance"),
        F.avg("engagement_score").cast("double").alias("avg_engagement_score"),
        F.count_if(F.col("calculated_risk_tier").isin("HIGH", "VERY_HIGH")).alias("high_risk_customers"),
        total("npl_exposure"),
        F.count_if(F.col("lifecycle_stage").isin("AT_RISK", "DORMANT")).alias("at_risk_customers"),
        F.count_if(F.col("cross_sell_opportunity") != "NO_IMMEDIATE_OPPORTUNITY").alias("opportunity_customers"),
    )
    return figures.drop("customer_segment", "generation").withColumnsRenamed({"customer_segment_label": "customer_segment", "generation_label": "generation"})
