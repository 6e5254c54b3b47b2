"""From raw documents to token ids: quality, near duplicates, repeated passages, mixing, encoding.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents that go on, with
the columns they came with; the last stage adds the token ids. ``run`` writes
each stage's result as Parquet and reads it again for the next one, so a lost
executor costs no more than the running stage.

Rows with null or repeated ids are told apart by their text. Of equal rows, the
near-duplicate stage keeps one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, mixing, quality, repeats, similar
from ledgerflow.llm.workspace import Workspace


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents as one column ``row``, with a ``key`` that is never null."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("version")).alias("key"), "text", "lang", "source", F.struct("*").alias("row"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    rows = _keyed(docs)
    kept = quality.judge(rows, id_col="key").where("kept").select("key").distinct()
    return rows.select("key", "row").join(kept, "key", "left_semi").select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    rows = _keyed(docs)
    first = similar.shingle_groups(rows, id_col="key").select(F.col("component_id").alias("key")).distinct()
    one = F.row_number().over(Window.partitionBy("key").orderBy(F.lit(1)))
    return rows.select("key", "row").join(first, "key", "left_semi").withColumn("copy", one).where("copy = 1").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing remains go."""
    cut = repeats.without_repeats(docs, as_text=True).where("n_removed = 0 or trim(kept) <> ''")
    new = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return cut.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat the documents of small sources and put all in the order of the mixture."""
    mixed = mixing.mix_sources(docs)
    added = mixed.columns[len(docs.columns) :]
    return mixed.drop(*added)


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    work = Workspace(spark, "pipeline")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, base_dir), f"stage{k}")
        work.drop(f"stage{k - 1}")
    return docs
