"""Approximate aggregates within their error budgets; anomaly flags against a direct computation."""

from __future__ import annotations

import datetime as dt
import math
import os
import statistics

import pytest
from pyspark.sql import functions as F

from ledgerflow.config import RunParams
from ledgerflow.operators import anomaly, approx
from ledgerflow.plans.marts import MartBuilder
from ledgerflow.sources.raw import RawSources


@pytest.fixture(scope="module")
def marts(spark, data_root):
    return MartBuilder(RawSources(spark, os.path.join(data_root, "sf0.01")), RunParams())


def test_distinct_accounts_within_five_percent(marts):
    fct = marts.fct_transactions
    exact = {
        r[0]: r[1]
        for r in fct.groupBy(F.trunc("transaction_timestamp", "month")).agg(F.count_distinct("account_id")).collect()
    }
    got = approx.approx_monthly_active_accounts(fct).collect()
    assert {r.transaction_month for r in got} == set(exact)
    for r in got:
        assert abs(r.approx_active_accounts - exact[r.transaction_month]) <= 0.05 * exact[r.transaction_month]
        assert r.approx_active_accounts <= r.transaction_count
        if exact[r.transaction_month] == 1:
            assert r.approx_active_accounts == 1


def test_quantile_ranks_within_one_percent(marts):
    stg = marts.stg_transactions
    values: dict = {}
    for r in stg.select("merchant_category", "absolute_amount").collect():
        values.setdefault(r[0], []).append(float(r[1]))
    for r in approx.approx_amount_quantiles(stg).collect():
        group = sorted(values[r.merchant_category])
        n = len(group)
        assert r.transactions == n
        assert r.p50 <= r.p90 <= r.p99
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(group) if v == got]
            assert ranks, f"{got} is not a value of the group"
            assert min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n)


def test_anomaly_scores_leave_the_transaction_out(marts):
    scored = anomaly.score_transactions(marts.stg_transactions, marts.stg_accounts, marts.stg_fraud_alerts)
    rows = scored.collect()
    by_account: dict = {}
    for r in rows:
        by_account.setdefault(r.account_id, []).append(float(r.absolute_amount))
    for r in rows[:1000]:
        others, size = list(by_account[r.account_id]), float(r.absolute_amount)
        others.remove(size)
        assert r.account_txn_count == len(others) + 1
        if len(others) < 2:
            assert r.account_zscore is None
            continue
        mean, free = statistics.mean(others), len(others) - 1
        spread = max(statistics.stdev(others), anomaly.LEAST_SPREAD * mean, 0.01)
        t = (size - mean) / (spread * math.sqrt(1 + 1 / len(others)))
        z = math.copysign((8 * free + 1) / (8 * free + 3) * math.sqrt(free * math.log1p(t * t / free)), t)
        assert r.account_zscore == pytest.approx(z, rel=1e-4, abs=1e-4)
        assert r.is_anomaly == (r.is_amount_outlier or r.is_burst)


def test_outlier_in_a_short_history_is_flagged(spark):
    """Six made-up transactions, one of them far above the others."""
    sizes = [20.0, 25.0, 22.0, 30.0, 900.0, 27.0]
    txns = spark.createDataFrame([(f"T{k}", "A", dt.datetime(2024, 1, 1 + k), s) for k, s in enumerate(sizes)], "transaction_id string, account_id string, transaction_timestamp timestamp_ntz, absolute_amount double")
    accounts = spark.createDataFrame([("A", None)], "account_id string, customer_id string")
    alerts = spark.createDataFrame([], "transaction_id string")
    assert [r.transaction_id for r in anomaly.transaction_anomalies(txns, accounts, alerts).collect()] == ["T4"]
