"""Erasing customers from every stored table, on the four-customer bank made up for the tests."""

from __future__ import annotations

import datetime as dt
from ledgerflow.operators.erasure import erased_rows, without_rows
from ledgerflow.plans.erasure import PENDING, erase_customers
from ledgerflow.sources.schemas import ACCOUNT_EXTRACTS, ACCOUNTS, CUSTOMER_EXTRACTS, TRANSACTIONS
from ledgerflow.sources.store import TableStore
from tests.seed_data import ACCOUNT_ROWS, CUSTOMER_ROWS, TRANSACTION_ROWS, TableSource


def bank(spark, seeds) -> TableSource:
    """K2 once held B4, which K3 owns today; X5 is stored twice and X7 has no account."""
    day = dt.date(2023, 12, 31)
    once = ("B4", "K2", *ACCOUNT_ROWS[3][2:])
    moves = [*TRANSACTION_ROWS, TRANSACTION_ROWS[4], ("X7", None, *TRANSACTION_ROWS[0][2:])]
    return TableSource(
        {
            **seeds,
            "accounts": spark.createDataFrame([*ACCOUNT_ROWS, ACCOUNT_ROWS[0]], ACCOUNTS),
            "transactions": spark.createDataFrame(moves, TRANSACTIONS),
            "customer_extracts": spark.createDataFrame([(day, *r) for r in CUSTOMER_ROWS], CUSTOMER_EXTRACTS),
            "account_extracts": spark.createDataFrame([(day, *r) for r in [*ACCOUNT_ROWS[:3], once]], ACCOUNT_EXTRACTS),
        }
    )


def test_a_stopped_erasure_is_finished_by_the_next(spark, seeds):
    store = TableStore.for_run(spark, "test-erasure")
    source = bank(spark, seeds)
    for name in ("accounts", "account_extracts", "transactions", "fraud_alerts"):
        store.replace(f"raw/{name}", source.table(name))
    # As after a stop: the ids are written down, and nothing ties X2 to its owner any more.
    store.replace(PENDING, spark.createDataFrame([("transaction_id", "X2")], "key string, id string"))
    store.replace("test_failures/core", spark.createDataFrame([], "test_name string, row string"), ["test_name"])
    nobody = spark.createDataFrame([], "customer_id string")
    removed = {r.table_name: r.rows_removed for r in erase_customers(store, nobody).collect()}
    assert removed == {"raw/accounts": 0, "raw/account_extracts": 0, "raw/transactions": 1, "raw/fraud_alerts": 1}
    assert store.read(PENDING).count() == 0


def test_whole_rows_are_matched_once_whatever_ids_they_hold(spark):
    columns = "transaction_id string, account_id string, customer_id string, note string"
    rows = [("X1", "B1", "K1", "a"), ("X1", "B1", "K1", "a"), ("X2", None, "K1", "b"), (None, "B2", "K2", "c"), ("X3", "B2", None, "d"), (None, None, None, "e")]
    table = spark.createDataFrame(rows, columns)
    keys = spark.createDataFrame([("customer_id", "K1"), ("account_id", "B1"), ("transaction_id", "X1"), ("transaction_id", "X3")], "key string, id string")
    erased = erased_rows(table, keys).persist()
    assert sum(r.rows for r in erased.collect()) == 4
    kept = without_rows(table, erased)
    assert sorted(r.note for r in kept.collect()) == ["c", "e"]
    assert kept._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0].count("Join") == 1
    erased.unpersist()
