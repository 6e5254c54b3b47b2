"""Latest-row de-duplication with a hot key and a mass of copies."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow.operators.dedup import latest_per_key


def test_hot_group_of_copies_collapses(spark):
    copies = spark.range(30000).select(F.lit("HOT").alias("k"), F.lit(1).alias("v"), F.lit("same").alias("note"))
    others = spark.createDataFrame([("A", 1, "old"), ("A", 2, "new"), ("B", 5, "only")], "k string, v int, note string")
    rows = sorted(tuple(r) for r in latest_per_key(copies.unionByName(others), ["k"], "v").collect())
    assert rows == [("A", 2, "new"), ("B", 5, "only"), ("HOT", 1, "same")]


def test_copies_are_limited_before_the_shuffle(spark):
    df = spark.createDataFrame([("A", 1, "x")], "k string, v int, note string")
    plan = latest_per_key(df, ["k"], "v")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :], "a group limit stands below the exchange"
