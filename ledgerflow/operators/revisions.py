"""How reported monthly flows changed as late and corrected transactions came in.

A transaction has two times: the month it happened in and the month its bank first knew of it, or of
its correction. Every version counts from its own load month until the next
version replaces it, so one pass over the versions yields all past states of the report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FIGURES = ("transactions", "inflow", "outflow")


def _month(column: str | Column) -> Column:
    return F.trunc(column, "month")


def _changes(cleaned: DataFrame) -> DataFrame:
    """What each version adds to its event month when loaded, and takes away when it is replaced."""
    versions = Window.partitionBy("transaction_id").orderBy("created_at")
    placed = cleaned.select("transaction_id", "created_at", _month("transaction_timestamp").alias("event_month"), _month("created_at").alias("since"), "transaction_direction", "absolute_amount")
    latest = placed.withColumn("until", F.lead("since").over(versions)).where("until is null or until > since")
    change = F.explode(F.array(F.struct(F.col("since").alias("month"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign"))))
    rows = latest.withColumn("change", change).where("change.month is not null")
    flow = lambda direction: F.sum(F.when(F.col("transaction_direction") == direction, F.col("absolute_amount") * F.col("change.sign")).otherwise(0))
    # A state is reported from the event month on; what was known earlier counts then.
    known = F.greatest("change.month", "event_month").alias("known_month")
    return rows.groupBy("event_month", known).agg(F.sum("change.sign").alias("transactions"), flow("CREDIT").alias("inflow"), flow("DEBIT").alias("outflow"))


def reported_flow_revisions(cleaned: DataFrame, raw: DataFrame) -> DataFrame:
    """Flows of each event month as known at the end of each later month, and their change from the month before.

    ``cleaned`` holds all delivered versions of the transactions; the report ends with the last load in ``raw``.
    """
    changes = _changes(cleaned)
    last = F.lit(raw.agg(F.max("created_at").cast("date")).first()[0]).cast("date")
    months = changes.select("event_month").distinct().where(F.col("event_month") <= last)
    every = months.select("event_month", F.explode(F.sequence("event_month", _month(last), F.expr("interval 1 month"))).alias("known_month"))
    so_far = Window.partitionBy("event_month").orderBy("known_month")
    filled = every.join(changes, ["event_month", "known_month"], "left")
    known = filled.select("event_month", "known_month", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in _FIGURES])
    flows = [F.col(c).cast("decimal(28,2)").alias(c) for c in _FIGURES[1:]]
    revised = known.select("event_month", "known_month", F.col("transactions").cast("long").alias("transactions"), *flows)
    revisions = [(F.col(c) - F.lag(c).over(so_far)).cast("decimal(29,2)").alias(f"{c}_revision") for c in _FIGURES[1:]]
    return revised.select("*", *revisions).where("transactions > 0")
