"""Structured Streaming loads of the transaction feed.

The feed arrives as parquet files in a landing folder. A streaming query
reads new files (``maxFilesPerTrigger`` bounds a micro-batch), and a
``foreachBatch`` handler applies the same keyed, partition-scoped upserts as
the nightly loader. Progress lives in the query's checkpoint, so a stopped
query resumes with the next unprocessed files; a replayed micro-batch is
harmless because every upsert keeps the delivery with the greatest
``created_at`` (a replay carries equal timestamps and changes nothing).

Corrections retract: the fact stores one row per transaction, and the daily
per-account aggregate that feeds the flow and volume views is recomputed
from the fact for exactly the months a micro-batch touched, including the
month a corrected transaction left. No lateness cut-off applies; a row that
arrives months late simply touches an old month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import RunParams
from ledgerflow.operators.customer import MONEY_SUM
from ledgerflow.operators.fact import FACT_PARTITIONS
from ledgerflow.plans.incremental import partition_filter
from ledgerflow.plans.loads import fact_rows, fact_table, staged_rows, staged_table
from ledgerflow.sources.schemas import TRANSACTIONS
from ledgerflow.sources.store import TableStore

DAILY_FLOWS = "daily_account_flows"
CHANGING_MONTHS = "daily_account_flows_changing"
DEFAULT_FILES_PER_TRIGGER = 4


def feed_stream(spark: SparkSession, landing: str, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """The raw feed as a stream of newly landed files, read with the declared schema."""
    return spark.readStream.schema(TRANSACTIONS).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)


def _daily_flows(fact: DataFrame) -> DataFrame:
    amount = F.col("absolute_amount")
    direction = F.col("transaction_direction")
    return fact.groupBy(*FACT_PARTITIONS, F.to_date("transaction_timestamp").alias("event_date"), "account_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.when(direction == "DEBIT", amount).otherwise(0)).cast(MONEY_SUM).alias("outflow"),
        F.sum(F.when(direction == "CREDIT", amount).otherwise(0)).cast(MONEY_SUM).alias("inflow"),
        F.sum(amount).cast(MONEY_SUM).alias("total_amount"),
    )


class DailyFlowState:
    """Per (event day, account) counts and sums, stored by event month."""

    def __init__(self, store: TableStore):
        self.store = store

    def read(self) -> DataFrame:
        return self.store.read(DAILY_FLOWS)

    def changing(self, batch_id: int) -> list[tuple]:
        """The months noted for this batch, if it has been tried before."""
        if not self.store.exists(CHANGING_MONTHS):
            return []
        noted = self.store.read(CHANGING_MONTHS).where(F.col("batch_id") == batch_id)
        return [tuple(r) for r in noted.select(*FACT_PARTITIONS).collect()]

    def note(self, batch_id: int, months: list[tuple]) -> None:
        """Record the months a batch changes, before the fact is written."""
        schema = "batch_id long, " + ", ".join(f"{c} int" for c in FACT_PARTITIONS)
        rows = self.store.spark.createDataFrame([(batch_id, *m) for m in months], schema)
        self.store.replace(CHANGING_MONTHS, rows)

    def refresh(self, fact: DataFrame, touched: list[tuple]) -> None:
        """Recompute the touched months from the fact (idempotent)."""
        if not touched:
            return
        if not self.store.exists(DAILY_FLOWS):
            self.store.replace(DAILY_FLOWS, _daily_flows(fact), FACT_PARTITIONS)
            return
        fresh = _daily_flows(fact.where(partition_filter(FACT_PARTITIONS, touched)))
        present = {tuple(r) for r in fresh.select(*FACT_PARTITIONS).distinct().collect()}
        if present != set(touched):
            self.store.replace(DAILY_FLOWS, _daily_flows(fact), FACT_PARTITIONS)
        else:
            self.store.overwrite_partitions(DAILY_FLOWS, fresh, FACT_PARTITIONS)


class StagedSink:
    """``foreachBatch`` handler: clean a micro-batch and upsert it into the staged table."""

    def __init__(self, store: TableStore):
        self.staged = staged_table(store)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.staged.merge(staged_rows(batch))


class FactSink(StagedSink):
    """``foreachBatch`` handler maintaining staged table, fact and daily flows."""

    def __init__(self, store: TableStore, context: DataFrame, params: RunParams | None = None):
        super().__init__(store)
        self.fact = fact_table(store)
        self.flows = DailyFlowState(store)
        self.prepare = fact_rows(context, params or RunParams())

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        cleaned = staged_rows(batch).persist()
        try:
            matched = self.staged.merge(cleaned, note_matched=True).matched
            # Months that an unfinished attempt at this batch has changed in the fact.
            started = self.flows.changing(batch_id)
            report = self.fact.merge(
                self.prepare(cleaned),
                cleaned.select("transaction_id", "created_at"),
                lambda months: self.flows.note(batch_id, sorted({*months, *started})),
                among=matched,
            )
            months = sorted({*report.touched, *started})
            if months:
                self.flows.refresh(self.fact.read(), months)
        finally:
            cleaned.unpersist()


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, name: str | None = None) -> None:
    """Process every available file, then stop; the checkpoint records progress."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer.trigger(availableNow=True).start().awaitTermination()


def current_month_flows_view(flows: DataFrame, as_of: dt.date) -> DataFrame:
    """Count, outflow and inflow since the first day of ``as_of``'s month."""
    since = as_of.replace(day=1)
    return flows.where(F.col("event_date") >= F.lit(since)).agg(
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("bigint").alias("current_month_transactions"),
        F.sum("outflow").cast(MONEY_SUM).alias("current_month_outflow"),
        F.sum("inflow").cast(MONEY_SUM).alias("current_month_inflow"),
    )


def monthly_volumes_view(flows: DataFrame, since: dt.date) -> DataFrame:
    """Monthly count, outflow, inflow, mean size and exact distinct accounts from ``since``."""
    n = F.sum("transactions")
    return (
        flows.where(F.col("event_date") >= F.lit(since))
        .groupBy(F.trunc("event_date", "month").alias("transaction_month"))
        .agg(
            n.alias("transaction_count"),
            F.sum("outflow").cast(MONEY_SUM).alias("total_outflow"),
            F.sum("inflow").cast(MONEY_SUM).alias("total_inflow"),
            (F.sum("total_amount") / n).cast("double").alias("avg_transaction_amount"),
            F.count_distinct("account_id").alias("active_accounts"),
        )
    )
