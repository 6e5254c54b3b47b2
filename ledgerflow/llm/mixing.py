"""Mixing of sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 and 1:
small sources gain weight, large ones lose it. The exponent is found by
bisection, as the largest that gives the mixture the wanted entropy, unless a
source would be repeated more often than allowed; then that limit decides.

Weights become whole passes over each source plus a part of one. The total is
chosen so that every source is passed over at least once: no document is
lost. Every pass is a new permutation, the part ends where the token budget
of the source is met, and the passes of all sources are dealt evenly into
blocks of about ``BLOCK_TOKENS`` tokens, so that each block has the mixture.

Only DataFrame operations are used. Sums are made over ``BUCKETS`` slices of each
pass, so a source that holds most of the corpus is spread over many tasks. They are made from
token counts alone; whole rows are shuffled once, to their blocks, and come in the order of the mixture.

Tokens are runs of characters other than white space. A null source is a
source of its own. Null and empty texts weigh nothing and come once per started
pass. Repeated rows are rows of their own; other columns pass through, and
an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.workspace import Workspace

#: Wanted entropy, as a share of that of equal weights.
ENTROPY_SHARE = 0.95
MOST_PASSES = 2.0
BLOCK_TOKENS = 1_000_000
BUCKETS = 1024
PARTS = 16
ROUNDS = 5
#: Up to so many slices, about 30 MB, are sent to all tasks, so that the texts need no shuffle to meet them.
SENT_SLICES = 500_000
_ADDED = ("mix_pass", "mix_block", "mix_position", "mix_tokens")


def token_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def mixing_exponent(sources: DataFrame, entropy_share: float = ENTROPY_SHARE, most_passes: float = MOST_PASSES) -> float:
    """The exponent for a table with the ``tokens`` of each source; only sums reach the driver.

    Each round computes the entropy at the borders of ``PARTS`` parts of the open range, and goes on in one part.
    """
    sized = sources.where("tokens > 0")
    total, largest, smallest, count = sized.agg(F.sum("tokens"), F.max("tokens"), F.min("tokens"), F.count("tokens")).first()
    if count < 2:
        return 1.0
    share = F.col("tokens") / F.lit(total)
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        borders = [low + (high - low) * k / PARTS for k in range(1, PARTS)]
        sums = sized.agg(*[f for e in borders for f in (F.sum(F.pow(share, e)), F.sum(F.pow(share, e) * F.log(share)))]).first()
        entropies = [math.log(norm) - e * inner / norm for e, norm, inner in zip(borders, sums[::2], sums[1::2], strict=True)]
        enough = [e for e, entropy in zip(borders, entropies, strict=True) if entropy >= entropy_share * math.log(count)]
        low = max([low, *enough])
        high = min([high, *(e for e in borders if e > low)])
    # A source is passed over (largest / its tokens) ** (1 - exponent) times.
    limit = 1 - math.log(most_passes) / math.log(largest / smallest) if largest > smallest else 0.0
    return min(1.0, max(low, limit))


def source_passes(sized: DataFrame, work: Workspace, entropy_share: float, most_passes: float) -> DataFrame:
    """Tokens and number of passes of each source; the last pass may be a part of one."""
    sources = work.save(sized.groupBy("source").agg(F.sum("tokens").alias("tokens")), "sources")
    exponent = mixing_exponent(sources, entropy_share, most_passes)
    largest = sources.agg(F.max("tokens")).first()[0] or 1
    passes = F.when(F.col("tokens") > 0, F.pow(F.lit(largest) / F.col("tokens"), 1 - exponent)).otherwise(1.0)
    return sources.select(F.col("source").alias("of"), F.col("tokens").alias("all_tokens"), passes.alias("passes"))


def _dealt(rows: DataFrame, plan: DataFrame, source: str, seed: int) -> DataFrame:
    """A row for each started pass over its source, with its ``place`` in that pass and the slice of places it lies in."""
    passes = F.explode(F.sequence(F.lit(1), F.ceil("passes").cast("int")))
    dealt = rows.join(plan, F.col(source).eqNullSafe(F.col("of"))).withColumn("mix_pass", passes)
    dealt = dealt.withColumn("place", F.xxhash64(F.lit(seed), "mix_pass", "print"))
    return dealt.withColumn("bucket", F.pmod(F.shiftrightunsigned("place", 32), F.lit(BUCKETS)))


def _slices(dealt: DataFrame) -> DataFrame:
    """For each slice of a pass that is taken: the tokens before and in it, and its last place within the budget."""
    keys = ["of", "mix_pass", "bucket"]
    until = Window.partitionBy("of", "mix_pass").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy(*keys, "all_tokens", "passes").agg(F.sum("tokens").alias("inside"))
    budget = (F.col("passes") - F.col("mix_pass") + 1) * F.col("all_tokens")
    sums = sums.withColumns({"before": F.coalesce(F.sum("inside").over(until), F.lit(0)), "budget": budget}).where("mix_pass = 1 or before < budget")
    # Only the slice in which a budget ends is summed up row by row.
    cut = sums.where("mix_pass > 1 and before + inside > budget").select(*[F.col(k).alias(f"{k}_") for k in keys], "before", "budget")
    rows = dealt.join(cut, _same_slice())
    running = F.sum("tokens").over(Window.partitionBy(*keys).orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ends = rows.withColumn("reached", F.col("before") + running - F.col("tokens")).where("reached < budget")
    ends = ends.groupBy(*[F.col(k).alias(f"{k}_") for k in keys]).agg(F.max("place").alias("last_place"))
    taken = sums.join(ends, _same_slice(), "left")
    return taken.select(*[F.col(k).alias(f"{k}_") for k in keys], "before", "inside", F.coalesce("last_place", F.lit((1 << 63) - 1)).alias("last_place"))


def _same_slice() -> Column:
    return F.col("of").eqNullSafe(F.col("of_")) & (F.col("mix_pass") == F.col("mix_pass_")) & (F.col("bucket") == F.col("bucket_"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    entropy_share: float = ENTROPY_SHARE,
    most_passes: float = MOST_PASSES,
    seed: int = 0,
) -> DataFrame:
    """The rows of the mixture: the columns of ``docs`` and where each row stands.

    ``mix_pass`` counts the passes over the row's source from 1, ``mix_block``
    and ``mix_position`` count from 0 and give the order, ``mix_tokens`` is the size.
    """
    work = Workspace(docs.sparkSession, "mixing")
    names = [f"c{k}" for k in range(len(docs.columns))]  # the input may have columns named like the new ones
    own = dict(zip(docs.columns, names, strict=True))
    rows = docs.toDF(*names)
    source, text = own[source_col], own[text_col]
    printed = F.xxhash64(own[id_col], text).alias("print")
    sized = work.save(rows.select(F.col(source).alias("source"), token_count(F.col(text)).alias("tokens"), printed), "sized")
    plan = work.save(source_passes(sized, work, entropy_share, most_passes), "plan")
    budget = plan.agg(F.sum(F.col("passes") * F.col("all_tokens"))).first()[0] or 0
    blocks = max(1, math.ceil(budget / BLOCK_TOKENS))
    slices = work.save(_slices(_dealt(sized, plan, "source", seed)), "slices")
    slices = F.broadcast(slices) if slices.count() <= SENT_SLICES else slices

    # The texts move once, to their blocks; what decides on them are small tables.
    within = F.col("place") / F.lit(2.0**64) + 0.5  # places are spread evenly
    share = F.coalesce(F.try_divide(F.col("before") + F.col("inside") * within, F.col("all_tokens")), within)
    block = F.least(F.floor((F.col("mix_pass") - 1 + share) / F.col("passes") * blocks), F.lit(blocks - 1)).cast("long")
    taken = _dealt(rows.select("*", printed), plan, source, seed).join(slices, _same_slice()).where("place <= last_place")
    placed = taken.select(*names, "mix_pass", "place", block.alias("mix_block")).repartitionByRange("mix_block")
    in_block = Window.partitionBy("mix_block").orderBy(F.xxhash64("place"), "place", own[id_col])
    added = {"mix_position": F.row_number().over(in_block).cast("long") - 1, "mix_tokens": token_count(F.col(text))}
    mixed = placed.withColumns(added)
    return mixed.select(*[F.col(n).alias(c) for c, n in own.items()], *_ADDED)
