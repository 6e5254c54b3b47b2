"""Connected groups: of a link table, and of members of lists that are compared as far as needed."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.workspace import Workspace


#: How many times more members of a list are compared with all others in each round.
GROWTH = 64


def _rank(column: str):
    return F.struct(F.xxhash64(column).alias("rank"), F.col(column).alias("node"))


def linked_groups(links: DataFrame) -> DataFrame:
    """Map every node of the links ``(a, b)`` to one node of its group: columns ``node``, ``root``.

    In each round every node joins the neighbour with the smallest random
    rank (or stays, if its own is smallest), and links between joined nodes
    disappear. Ranks are the same in all rounds, so a star is one node after two of
    them; in groups of any other shape, at least the nodes of locally highest
    rank go. Minima are combined before the shuffle, so a node with very many
    links is no hot spot. The steps of all rounds are put together at the end. Links
    with a null end and links of a node with itself are ignored; repeated
    links change nothing.
    """
    work = Workspace(links.sparkSession, "groups")
    ends = links.where("a <> b").select("a", "b")
    edges = work.save(ends.union(ends.select("b", "a")).distinct(), "edges0")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        nearest = edges.groupBy("a").agg(F.min(_rank("b")).alias("best"))
        hops = work.save(nearest.select(F.col("a").alias("node"), F.least("best", _rank("a"))["node"].alias("root")), "hops")
        rounds.append(hops)
        left, right = (hops.select(F.col("node").alias(c), F.col("root").alias(f"to_{c}")) for c in ("a", "b"))
        joined = edges.join(left, "a").join(right, "b").where("to_a <> to_b")
        edges = work.save(joined.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), f"edges{len(rounds)}")
        work.drop(f"edges{len(rounds) - 1}")
    for k, hops in enumerate(reversed(rounds)):
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = hops.join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root")) if k else hops
    return roots


def groups_within_lists(lists: DataFrame, linked: Callable[[DataFrame], DataFrame], possible: Column | None = None) -> DataFrame:
    """Connected groups (``node``, ``root``) where only members of a common list can be linked.

    ``lists`` has the columns ``list`` and ``id``; ``linked`` keeps the pairs ``(a, b)`` that are links.
    ``possible`` is a cheap condition on the other columns of two members, the second with the prefix ``other_``.

    First each member meets one member of its longest list, which joins a mass of similar ones at the
    cost of one comparison each, however many lists they share. Then each list is compared with one
    of its members. Members that have met all others leave the list, and ever more
    are taken at once, until the rest of every list is of one group. No link is missed.
    """
    work = Workspace(lists.sparkSession, "lists")
    details = [c for c in lists.columns if c != "list"]
    links: list[DataFrame] = []
    roots = lists.select(F.col("id").alias("node"), F.col("id").alias("root")).limit(0)
    longest = lists.join(lists.groupBy("list").count(), "list").groupBy("id").agg(F.max(F.struct("count", "list"))["list"].alias("list"))
    rest = lists.withColumn("group", F.col("id"))
    for turn in count():
        leaders = GROWTH ** max(turn - 1, 0)
        spread = rest.groupBy("list").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high").select("list")
        draw = Window.partitionBy("list").orderBy(F.xxhash64(F.lit(turn), "id"), "id")
        chosen = rest.join(spread, "list").withColumn("nth", F.row_number().over(draw)).where(F.col("nth") <= leaders).drop("nth")
        chosen = work.save(chosen, "chosen")
        if chosen.isEmpty():
            break
        others = chosen.select("list", *[F.col(c).alias(f"other_{c}") for c in [*details, "group"]])
        meeting = rest if turn else rest.join(longest, ["list", "id"], "left_semi")
        met = meeting.join(others, "list").where(F.col("group") != F.col("other_group"))
        met = met if possible is None else met.where(possible)
        pairs = work.save(met.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct(), "pairs")
        if not pairs.isEmpty():
            links.append(work.save(linked(pairs), "links"))
            roots = work.save(linked_groups(reduce(DataFrame.union, links)), "roots")
        left = rest.join(chosen.select("list").distinct(), "list", "left_semi")
        if turn:
            left = left.join(chosen.select("list", "id"), ["list", "id"], "left_anti")
        grouped = left.join(roots.withColumnRenamed("node", "id"), "id", "left").select("list", *details, F.coalesce("root", "id").alias("group"))
        rest = work.save(grouped, f"rest{turn}")
        work.drop("pairs", "chosen", f"rest{turn - 1}")
    work.drop("links")
    return roots
