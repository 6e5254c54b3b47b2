"""Keeping the latest row per key in one scan.

Spark keeps only the first row of each key in every partition before the
shuffle (a window group limit), so a hot key or a mass of re-delivered copies
costs one row per partition, and the input is read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_by``.

    Rows equal in ``keys`` and ``order_by`` must be copies of each other (the
    feed's promise); one of them is kept.
    """
    newest = Window.partitionBy(*keys).orderBy(F.desc_nulls_last(order_by))
    return df.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank")
