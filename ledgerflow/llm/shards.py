"""Sharding by balanced label propagation: linked documents together, shards even.

Documents with the same link value (the hash of their text, say) are linked.
They start in shards drawn by hash. In each round, the members of a group learn
how many neighbours each shard has and move to the shard that has most and still has
room; when more want to move than fit, a share of them does. Members of
one group in one shard move alike, so rounds work on a table with their number and
never on single documents: a group with a third of all documents has as many rows
in it as there are shards.

In the end every shard gets the same number of rows, give or take one: where a shard
has too many, documents without neighbours leave it first. They take the
places that are free elsewhere, one by one, by arithmetic on their slots.

A null link is a value like others. Repeated rows are rows of their own. Other columns
pass through; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.workspace import Workspace

ROUNDS = 6


def _unit(*what: Column | str) -> Column:
    """A number from 0 to 1 (exclusive) that depends on the given values only."""
    return F.pmod(F.xxhash64(*what), F.lit(1 << 40)) / float(1 << 40)


def propagate(state: DataFrame, shards: int, capacity: int, work: Workspace, rounds: int = ROUNDS) -> DataFrame:
    """Move groups of linked documents together: ``state`` has ``link``, ``shard`` and the number ``n``."""
    all_shards = state.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    for step in range(rounds):
        load = state.groupBy("shard").agg(F.sum("n").alias("load"))
        room = F.broadcast(all_shards.join(load, "shard", "left").select("shard", (capacity - F.coalesce("load", F.lit(0))).alias("room")))  # one row per shard
        wish = F.struct(F.col("room") > 0, "n", F.xxhash64("link", "shard"))
        nearest = state.join(room, "shard").groupBy("link").agg(F.max_by("shard", wish).alias("to"))
        wishes = work.save(state.join(nearest, "link"), f"wishes{step}")
        away = F.col("shard") != F.col("to")
        demand = wishes.where(away).groupBy("to").agg(F.sum("n").alias("demand"))
        share = demand.join(room.withColumnRenamed("shard", "to"), "to").select("to", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("room") / F.col("demand"))).alias("share"))
        moved = F.when(away, F.floor(F.col("n") * F.coalesce("share", F.lit(0.0)) + _unit(F.lit(step), "link", "shard"))).otherwise(0)
        sized = wishes.join(F.broadcast(share), "to", "left").withColumn("moved", F.least("n", moved))
        parts = F.inline(F.array(F.struct("shard", (F.col("n") - F.col("moved")).alias("n")), F.struct(F.col("to").alias("shard"), F.col("moved").alias("n"))))
        state = work.save(sized.select("link", parts).where("n > 0").groupBy("link", "shard").agg(F.sum("n").alias("n")), f"state{step}")
        work.drop(f"wishes{step}", f"state{step - 1}")
    return state


def _number(placed: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0, linked ones first; rows are counted by input partition."""
    keys = ["shard", "single", "part"]
    counts = placed.groupBy(*keys).count()
    until = Window.partitionBy("shard").orderBy("single", "part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*keys, F.coalesce(F.sum("count").over(until), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy("row"))
    return placed.withColumn("inside", inside).join(before, keys).withColumn("slot", F.col("before") + F.col("inside") - 1)


def assign_shards(docs: DataFrame, link_col: str, shards: int = 40) -> DataFrame:
    """Add ``shard`` and ``slot`` (from 0, without gaps) to the columns of ``docs``.

    Give keys and sizes rather than texts: all columns are moved with their rows.
    """
    work = Workspace(docs.sparkSession, "shards")
    names = [f"c{k}" for k in range(len(docs.columns))]  # the input may have columns named like the new ones
    own = dict(zip(names, docs.columns, strict=True))
    numbered = docs.toDF(*names).withColumns({"row": F.monotonically_increasing_id(), "link": F.xxhash64(F.col(names[docs.columns.index(link_col)]))})
    rows = work.save(numbered.withColumns({"part": F.shiftright("row", 33), "drawn": F.pmod(F.xxhash64(F.lit("start"), "row"), F.lit(shards)).cast("int")}), "rows")
    total = rows.count()

    members = work.save(rows.groupBy("link", F.col("drawn").alias("shard")).agg(F.count("*").alias("n")), "members")
    linked = members.groupBy("link").agg(F.sum("n").alias("size")).where("size > 1")
    state = propagate(members.join(linked.select("link"), "link"), shards, -(-total // shards), work)

    # Where a group is in several shards, its documents are dealt out by hash in these shares.
    until = Window.partitionBy("link").orderBy("shard")
    dealt = state.select("link", "shard", (F.sum("n").over(until) / F.sum("n").over(Window.partitionBy("link"))).alias("until"))
    dealt = dealt.groupBy("link").agg(F.array_sort(F.collect_list(F.struct("until", "shard"))).alias("dealt"))  # at most one entry per shard
    chosen = F.filter("dealt", lambda d: d["until"] > _unit(F.lit("deal"), "row"))[0]["shard"]
    placed = rows.join(dealt, "link", "left").select(*names, "row", "part", F.coalesce(chosen, "drawn").alias("shard"), F.col("dealt").isNull().alias("single"))
    placed = work.save(placed, "placed")

    has = dict(placed.groupBy("shard").count().toLocalIterator())  # one number per shard
    has = [has.get(s, 0) for s in range(shards)]
    wanted = [total // shards + (s < total % shards) for s in range(shards)]
    surplus = [0, *accumulate(max(0, h - w) for h, w in zip(has, wanted, strict=True))]
    free = [0, *accumulate(max(0, w - h) for h, w in zip(has, wanted, strict=True))]
    by_shard = lambda values: F.array(*[F.lit(v).cast("long") for v in values])[F.col("shard")]
    over = F.col("slot") >= by_shard(wanted)
    places = F.array(*[F.struct(F.lit(free[s + 1]).cast("long").alias("until"), F.lit(s).alias("shard"), F.lit(has[s] - free[s]).cast("long").alias("shift")) for s in range(shards)])
    turn = by_shard(surplus[:-1]) + F.col("slot") - by_shard(wanted)
    settled = _number(placed).withColumn("turn", F.when(over, turn)).withColumn("place", F.when(over, F.filter(places, lambda p: p["until"] > F.col("turn"))[0]))
    shard, slot = F.coalesce("place.shard", "shard"), F.coalesce(F.col("place.shift") + F.col("turn"), "slot")
    return settled.select(*[F.col(n).alias(c) for n, c in own.items()], shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))
