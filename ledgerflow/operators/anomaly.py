"""Transactions that are unusual for their account or their customer.

Three signals:

* size: how far a transaction's absolute amount lies above the other
  transactions of its account, and of its customer, in standard deviations.
  The transaction itself is left out of its profile, so a single large payment
  cannot hide behind the spread it causes. The deviation is corrected for the
  number of others (Student's t as a normal deviate): few others are weaker
  evidence, and no length of history is excluded by a cut-off;
* burst: how many transactions the account made in the same clock hour;
* alert: whether the fraud team raised an alert on the transaction, kept
  alongside so the flags can be compared with confirmed cases.

All profiles derive from one aggregate of the feed per account and hour
(combined before the shuffle), which then meets the transactions in one join.
An account without an owner is compared with itself only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.logic import flag

# A transaction this many standard deviations above its profile is unusual.
Z_THRESHOLD = 3.0
# Transactions of one account within one clock hour that make a burst.
BURST_SIZE = 5
# Smallest spread assumed, as a share of the mean: equal amounts do not make small changes unusual.
LEAST_SPREAD = 0.05


def deviation_from_others(size: Column, n: Column, total: Column, squares: Column) -> Column:
    """Normal deviate of ``size`` against the other values of a group; NULL with fewer than two others.

    ``n``, ``total`` and ``squares`` are the count, sum and sum of squares of the group with ``size``.
    """
    others = n - 1
    mean = (total - size) / others
    spread = F.greatest((squares - size * size - others * mean * mean) / (others - 1), F.pow(mean * LEAST_SPREAD, 2), F.lit(1e-4))
    t = (size - mean) / F.sqrt(spread * (1 + 1 / others))
    free = others - 1
    deviate = (8 * free + 1) / (8 * free + 3) * F.sqrt(free * F.log1p(t * t / free))
    return F.when(n > 2, F.signum(t) * deviate)


def _profiles(txns: DataFrame, owners: DataFrame) -> DataFrame:
    """Per account and hour: its transactions, and count, sum and squares of the account and the customer."""
    size = F.col("absolute_amount").cast("double")
    hourly = txns.groupBy("account_id", "_hour").agg(
        F.count(F.lit(1)).alias("hourly_count"), F.sum(size).alias("_total"), F.sum(size * size).alias("_squares")
    )
    party = F.coalesce(F.concat(F.lit("c"), "customer_id"), F.concat(F.lit("a"), "account_id"))
    groups = {"account": Window.partitionBy("account_id"), "customer": Window.partitionBy("_party")}
    sums = {
        f"_{group}_{name}": F.sum(column).over(window)
        for group, window in groups.items()
        for name, column in (("n", "hourly_count"), ("total", "_total"), ("squares", "_squares"))
    }
    return hourly.join(owners, "account_id").withColumn("_party", party).withColumns(sums).drop("_party", "_total", "_squares")


def score_transactions(
    stg_txns: DataFrame,
    stg_accounts: DataFrame,
    stg_alerts: DataFrame,
    z_threshold: float = Z_THRESHOLD,
    burst_size: int = BURST_SIZE,
) -> DataFrame:
    """Every staged transaction of a known account with its anomaly signals."""
    owners = stg_accounts.select("account_id", "customer_id").dropDuplicates(["account_id"])
    hour = F.date_trunc("hour", F.col("transaction_timestamp").cast("timestamp"))
    txns = stg_txns.select("transaction_id", "account_id", "transaction_timestamp", "absolute_amount").withColumn("_hour", hour)
    alerted = (
        stg_alerts.where(F.col("transaction_id").isNotNull())
        .select("transaction_id")
        .distinct()
        .withColumn("has_fraud_alert", F.lit(True))
    )
    scored = txns.join(_profiles(txns, owners), ["account_id", "_hour"]).join(alerted, "transaction_id", "left")
    size = F.col("absolute_amount").cast("double")
    account_z, customer_z = (
        deviation_from_others(size, *(F.col(f"_{group}_{name}") for name in ("n", "total", "squares")))
        for group in ("account", "customer")
    )
    scored = scored.withColumns({"account_zscore": account_z, "customer_zscore": customer_z})
    outlier = flag(F.col("account_zscore") > z_threshold) | flag(F.col("customer_zscore") > z_threshold)
    burst = F.col("hourly_count") >= burst_size
    return scored.select(
        "transaction_id",
        "account_id",
        "customer_id",
        "transaction_timestamp",
        "absolute_amount",
        F.col("_account_n").alias("account_txn_count"),
        (F.col("_account_total") / F.col("_account_n")).alias("account_mean_amount"),
        "account_zscore",
        "customer_zscore",
        "hourly_count",
        outlier.alias("is_amount_outlier"),
        burst.alias("is_burst"),
        (outlier | burst).alias("is_anomaly"),
        F.coalesce(F.col("has_fraud_alert"), F.lit(False)).alias("has_fraud_alert"),
    )


def transaction_anomalies(stg_txns: DataFrame, stg_accounts: DataFrame, stg_alerts: DataFrame, **kwargs) -> DataFrame:
    """Only the flagged transactions, with their signals."""
    return score_transactions(stg_txns, stg_accounts, stg_alerts, **kwargs).where(F.col("is_anomaly"))
