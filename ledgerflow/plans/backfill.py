"""Rebuilding the monthly finance report for past month-ends.

Each month-end is a full build of the KPI row at that reporting date
(staging, dimension and fact recomputed with that ``as_of``); the row
replaces its month in the KPI history table, partitioned by report month,
so a backfill can be rerun or extended one month at a time. The staged
transaction feed does not depend on the reporting date, so it is cleaned
and de-duplicated once, stored, and shared by every month's build.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerflow.config import RunParams
from ledgerflow.operators.staging import stg_transactions
from ledgerflow.plans.marts import MartBuilder
from ledgerflow.sources.raw import RawSources
from ledgerflow.sources.store import TableStore

KPI_HISTORY = "kpi_history"
STAGED_FEED = "backfill_staged_transactions"


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Last days of every month from ``first``'s month to ``last``'s month."""
    out = []
    year, month = first.year, first.month
    while (year, month) <= (last.year, last.month):
        out.append(dt.date(year, month, calendar.monthrange(year, month)[1]))
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return out


def backfill_kpis(raw: RawSources, store: TableStore, dates: Sequence[dt.date], base: RunParams | None = None) -> DataFrame:
    """Write the KPI row of each reporting date into the history; return the history."""
    base = base or RunParams()
    staged = store.replace(STAGED_FEED, stg_transactions(raw.transactions))
    for as_of in dates:
        params = RunParams(as_of=as_of, mask=base.mask, week_convention=base.week_convention)
        marts = MartBuilder(raw, params)
        marts.stg_transactions = staged
        store.overwrite_partitions(KPI_HISTORY, marts.financial_kpis, ["report_month"])
    return store.read(KPI_HISTORY)
