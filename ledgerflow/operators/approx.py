"""Approximate aggregates for dashboards over the whole feed.

Both use Spark's mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx``), which combine
partially on the map side, so a hot month or category never gathers its
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 1% keeps every
# month well within a 5% error budget.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)


def approx_monthly_active_accounts(fct: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per event month: exact row count and estimated distinct accounts."""
    n = F.count(F.lit(1))
    return fct.groupBy(F.trunc("transaction_timestamp", "month").alias("transaction_month")).agg(
        n.alias("transaction_count"),
        F.least(F.approx_count_distinct("account_id", rsd), n).alias("approx_active_accounts"),
    )


def approx_amount_quantiles(stg_txns: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per cleaned merchant category: count and approximate p50, p90, p99 of size."""
    q = F.percentile_approx(F.col("absolute_amount"), list(QUANTILES), accuracy)
    return (
        stg_txns.groupBy("merchant_category")
        .agg(F.count(F.lit(1)).alias("transactions"), q.alias("_q"))
        .select(
            "merchant_category",
            "transactions",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )
