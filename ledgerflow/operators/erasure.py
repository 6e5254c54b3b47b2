"""Erasing customers: which ids go with them, and which rows hold one of these ids.

A customer takes along every account that any account row gives to them, and
every transaction of these accounts. Ids are compared as stored; a NULL id
matches nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ("customer_id", "account_id", "transaction_id")
#: Column in which stored test failures keep the violating row as JSON.
FAILED_ROW = "row"


def erased_keys(customers: DataFrame, account_rows: DataFrame, transactions: DataFrame) -> DataFrame:
    """All ids to erase with ``customers``, as rows (key, id)."""
    accounts = account_rows.join(customers.select("customer_id").distinct(), "customer_id", "left_semi").select("account_id").distinct()
    moves = transactions.join(accounts, "account_id", "left_semi").select("transaction_id")
    parts = zip(KEYS, (customers, accounts, moves), strict=True)
    keys = reduce(DataFrame.unionByName, [ids.select(F.lit(key).alias("key"), F.col(key).alias("id")) for key, ids in parts])
    return keys.where("id IS NOT NULL").distinct()


def held_keys(table: DataFrame) -> dict[str, Column]:
    """The ids that rows of a table can hold, in columns of their own or in a stored failure."""
    if FAILED_ROW in table.columns:
        return {key: F.get_json_object(FAILED_ROW, f"$.{key}") for key in KEYS}
    return {key: F.col(key) for key in KEYS if key in table.columns}


def erased_rows(table: DataFrame, keys: DataFrame) -> DataFrame:
    """The ids of rows of ``table`` that hold one of the erased ``keys``, and how many ``rows`` hold the same ids.

    Only the ids of the table are matched, not its whole rows.
    """
    held = held_keys(table)
    ids, erased = table.select(*[column.alias(key) for key, column in held.items()]), F.lit(False)
    for key in held:
        gone = keys.where(F.col("key") == key).select(F.col("id").alias(key), F.lit(True).alias(f"{key}_erased"))
        ids, erased = ids.join(gone, key, "left"), erased | F.col(f"{key}_erased").isNotNull()
    return ids.where(erased).groupBy(*held).agg(F.count(F.lit(1)).alias("rows"))


def without_rows(table: DataFrame, erased: DataFrame) -> DataFrame:
    """The rows of ``table`` whose ids are not among ``erased`` ones, unchanged and with their repeats."""
    held = held_keys(table)
    gone = erased.select(*[F.col(key).alias(f"erased_{key}") for key in held])
    return table.join(gone, reduce(Column.__and__, [column.eqNullSafe(F.col(f"erased_{key}")) for key, column in held.items()]), "left_anti")
