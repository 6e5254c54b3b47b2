"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

Every function takes ``(spark, base_dir)`` and reads ``<base_dir>/<table>.parquet``.
Tokenizer files come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, licences, mixing, ngrams, pages, quality, repeats, shards, similar, tokenfiles
from ledgerflow.llm.workspace import Workspace


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what remains."""
    found = repeats.without_repeats(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text counts and the verdict of the quality rules for each document."""
    judged = quality.judge(_table(spark, base_dir, "documents"))
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "kept", "distance")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each web page."""
    texts = pages.add_main_text(_table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of each document."""
    file = _tokenizer("byte_bpe_50k.json")
    ids = bpe.encode(_table(spark, base_dir, "documents").select("doc_id", "text"), file).drop("text")
    digests = ids.select("doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    return bpe.decode(digests, file).withColumn("decoded_sha256", F.sha2(F.col("decoded").cast("binary"), 256)).drop("token_ids", "decoded")


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order and passes of all documents in a mixture with flattened source weights."""
    return mixing.mix_sources(_table(spark, base_dir, "documents").select("doc_id", "source", "text")).drop("text")


def licence_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices of each document: how many, where, and of which licences."""
    found = licences.find_notices(_table(spark, base_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    places, base, others = F.col("phrases.word"), F.col("phrases.label"), F.col("notices.label")
    score = F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.containment"), F.lit(0.0)))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, others)).alias("labels"),
        score.alias("score"),
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """A shard and a slot in it for each document: equal texts together, as many rows in each shard."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = _table(spark, base_dir, "documents").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("same"))
    new = [F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")]
    return shards.assign_shards(sized, "same").select("doc_id", "size", "text_crc32", *new)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return similar.shingle_groups(_table(spark, base_dir, "documents"))


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and give the place and digest of each."""
    path = Workspace(spark, "tokens").path("files")
    tokenfiles.write_token_files(_table(spark, base_dir, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=2)
    digests = [F.expr("octet_length(token_ids) div 4").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")]
    return tokenfiles.read_token_files(spark, path).select("doc_id", "start", *digests)


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of each document under a model of four fifths of the documents."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    scored = ngrams.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
