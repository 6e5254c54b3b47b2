"""Streaming loads: stop and restart, replayed batches, and equality with batch results."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from ledgerflow.functions.dates import add_months
from ledgerflow.streaming import transactions as streams


def land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_current_month_view_on_empty_month(spark):
    empty = spark.createDataFrame(
        [],
        "transaction_year int, transaction_month int, event_date date, account_id string, transactions bigint, "
        "outflow decimal(28,2), inflow decimal(28,2), total_amount decimal(28,2)",
    )
    row = streams.current_month_flows_view(empty, dt.date(2024, 1, 31)).first()
    assert tuple(row) == (0, None, None)
