"""Physical plans: no Python in the hot path, no cartesian products, filters and columns pushed to the scan."""

from __future__ import annotations

import os

import pytest

from ledgerflow.config import RunParams
from ledgerflow.operators import behaviour, customer, finance
from ledgerflow.plans.marts import MartBuilder
from ledgerflow.sources.raw import RawSources


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def marts(spark, data_root):
    return MartBuilder(RawSources(spark, os.path.join(data_root, "sf0.001")), RunParams())


def test_marts_have_no_python_or_cartesian_steps(marts):
    for name in ("dim_customers", "fct_transactions", "financial_kpis", "customer_risk_profile", "customer_analytics"):
        text = plan(getattr(marts, name))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text, f"{name} plan contains {bad}"


def test_cleaning_filters_and_pruning_reach_the_feed_scan(marts):
    rollup = customer.customer_txn_rollup_3m(marts.stg_transactions, marts.stg_accounts, marts.as_of)
    text = plan(rollup)
    feed_scans = [line for line in text.splitlines() if "FileScan parquet" in line and "transaction_id" in line]
    for line in feed_scans:
        pushed = line.split("PushedFilters: [", 1)[1].split("]", 1)[0]
        for required in ("IsNotNull(account_id)", "IsNotNull(transaction_date)", "IsNotNull(amount)"):
            assert required in pushed
    assert feed_scans and all("description" not in line for line in feed_scans), "wide text columns are pruned"


def test_trailing_period_prunes_stored_fact_partitions(spark, marts):
    from ledgerflow.operators.fact import FACT_PARTITIONS
    from ledgerflow.sources.store import TableStore

    stored = TableStore.for_run(spark, "test-plan").replace("fct", marts.fct_transactions, FACT_PARTITIONS)
    text = plan(behaviour.txn_behavior(stored, marts.stg_accounts, marts.as_of))
    assert "PartitionFilters: [" in text and "transaction_year" in text.split("PartitionFilters: [", 1)[1].split("]")[0]


def test_scan_reads_only_needed_columns(marts):
    text = plan(finance.deposit_totals(marts.stg_accounts))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    read = [c.split("#")[0] for c in scan.split("FileScan parquet [", 1)[1].split("]", 1)[0].split(",")]
    assert read == ["customer_id", "account_type", "account_status", "balance", "closed_date"]


def test_measures_without_labels_never_read_customers(marts):
    for df in (
        finance.monthly_transaction_volumes(marts.fct_transactions, marts.as_of),
        finance.current_month_flows(marts.fct_transactions, marts.as_of),
        behaviour.txn_behavior(marts.fct_transactions, marts.stg_accounts, marts.as_of),
    ):
        text = plan(df)
        assert "customers.parquet" not in text and "credit_loans.parquet" not in text


def test_transactions_are_aggregated_before_they_are_shuffled_by_account(marts):
    for df in (
        behaviour.txn_behavior(marts.account_moves, marts.stg_accounts, marts.as_of),
        marts.txn_risk_indicators,
        finance.monthly_transaction_volumes(marts.stg_transactions, marts.as_of, marts.stg_accounts),
    ):
        steps = [line.lstrip(" :+-*(0123456789)") for line in plan(df).splitlines()]
        shuffled = [below for step, below in zip(steps, steps[1:]) if "Exchange hashpartitioning(" in step and "account_id#" in step.split("),")[0]]
        assert shuffled and all(below.startswith("HashAggregate") for below in shuffled)
