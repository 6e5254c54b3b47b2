"""The table store: generations, reading back, and removing only its own folders."""

from __future__ import annotations

import os

from ledgerflow.sources.store import TableStore


def test_replace_switches_generation_and_cleans_only_its_own(spark):
    store = TableStore.for_run(spark, "test-store")
    store.replace("t", spark.range(3))
    first = store.location("t")
    store.replace("t", spark.range(5))
    assert store.read("t").count() == 5
    assert not os.path.exists(first.replace("file:", "")), "a generation made by this store is removed"

    # A second store over the same folder did not make the current generation,
    # so replacing the table keeps it on disk.
    other = TableStore(spark, store.root)
    kept = other.location("t")
    other.replace("t", spark.range(7))
    assert other.read("t").count() == 7
    assert os.path.exists(kept.replace("file:", ""))


def test_empty_partitioned_table_reads_back(spark):
    store = TableStore.for_run(spark, "test-store")
    empty = spark.range(0).selectExpr("id", "id % 2 AS part")
    assert store.replace("e", empty, ["part"]).count() == 0
