"""Data-protection requests: erase customers from every table of a store.

Raw copies, staged tables, histories, marts and stored test failures are
all covered, because every table of the store is looked at. A table is
rewritten only if it holds an erased id.

The ids are written down before the first table changes and struck out after
the last, so a run that stops midway is finished by the next one, although the
tables that tied accounts to their owners may be gone by then.

A rewritten table's old generation is removed if this process wrote it.
``TableStore.superseded`` lists the others: whoever owns the store has to
remove those too before the request is fulfilled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.erasure import erased_keys, erased_rows, held_keys, without_rows
from ledgerflow.plans.refresh import RAW_AREA
from ledgerflow.sources.store import TableStore

PENDING = "pending_erasure"
REPORT = "table_name string, rows_before long, rows_removed long, rows_kept long"


def erase_customers(store: TableStore, customers: DataFrame) -> DataFrame:
    """Erase the ``customer_id`` values of ``customers``; one row per table with files and what was removed from it."""
    raw = lambda name: store.read(f"{RAW_AREA}/{name}")
    owners = [raw(name).select("account_id", "customer_id") for name in ("accounts", "account_extracts")]
    keys = erased_keys(customers, owners[0].unionByName(owners[1]), raw("transactions"))
    if store.exists(PENDING):
        keys = keys.unionByName(store.read(PENDING)).distinct()
    keys = store.replace(PENDING, keys)

    report = []
    for name in store.tables():
        if name == PENDING or not store.has_files(name):
            continue
        table, removed = store.read(name), 0
        before = table.count()
        if held_keys(table):
            erased = erased_rows(table, keys).persist()
            removed = erased.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
            if removed:
                store.replace(name, without_rows(table, erased), store.partitioning(name))
            erased.unpersist()
        report.append((name, before, removed, before - removed))
    store.replace(PENDING, keys.limit(0))
    return store.spark.createDataFrame(report, REPORT)
