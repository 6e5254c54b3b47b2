"""Customers connected by shared contact details, directly or through others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.store import TableStore


def _draw(column: str) -> Column:
    """A random but fixed rank of a node, smallest first."""
    return F.struct(F.xxhash64(column).alias("rank"), F.col(column).alias("node"))


def connected_groups(links: DataFrame, store: TableStore) -> DataFrame:
    """Map every node of the links ``(a, b)`` to one node of its group: columns ``node``, ``root``.

    Each round joins every node with its neighbour of smallest random rank and keeps the links
    between what was joined, so chains of any length end after few rounds.
    A node with very many links costs a minimum that is combined before the shuffle.
    The rounds are stored, which keeps plans short and survives lost executors.
    """
    ends = links.where("a <> b").select("a", "b")
    open_links = store.replace("links_0", ends.union(ends.select("b", "a")).distinct())
    steps: list[DataFrame] = []
    while not open_links.isEmpty():
        nearest = open_links.groupBy("a").agg(F.min(_draw("b")).alias("nearest"))
        step = nearest.select(F.col("a").alias("node"), F.least("nearest", _draw("a"))["node"].alias("root"))
        steps.append(store.replace(f"step_{len(steps)}", step))
        a, b = (steps[-1].select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")) for end in "ab")
        moved = open_links.join(a, "a").join(b, "b").where("a_root <> b_root")
        open_links = store.replace(f"links_{len(steps)}", moved.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct())
    roots = open_links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    for step in reversed(steps):
        onward = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = step.join(onward, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return roots


def contact_links(stg_customers: DataFrame) -> DataFrame:
    """Links ``(a, b)`` of every customer with the first one that has the same e-mail, or phone and last name."""
    filled = lambda c: F.when(F.col(c) != "", F.col(c))
    contacts = F.array(
        F.struct(filled("email").alias("contact"), F.lit("").alias("last_name")),
        F.struct(F.when(filled("last_name").isNotNull(), filled("phone_number")).alias("contact"), F.coalesce("last_name", F.lit("")).alias("last_name")),
    )
    kinds = F.posexplode(contacts).alias("kind", "of")
    held = stg_customers.select("customer_id", kinds).where("of.contact is not null").select("customer_id", "kind", "of.*").distinct()
    keys = ["kind", "contact", "last_name"]
    first = held.groupBy(*keys).agg(F.min("customer_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    return held.join(first, keys).select("a", F.col("customer_id").alias("b")).where("a <> b")


def linked_customers(stg_customers: DataFrame, store: TableStore) -> DataFrame:
    """Every customer with the smallest id and the size of the group that shared contact details connect."""
    roots = connected_groups(contact_links(stg_customers), store)
    ids = stg_customers.select("customer_id").distinct()
    rooted = ids.join(roots.withColumnRenamed("node", "customer_id"), "customer_id", "left").withColumn("root", F.coalesce("root", "customer_id"))
    groups = rooted.groupBy("root").agg(F.min("customer_id").alias("group_id"), F.count("*").alias("group_size"))
    return rooted.join(groups, "root").select("customer_id", "group_id", "group_size")
