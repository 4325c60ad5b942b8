"""The corpus jobs: each takes a session and a folder of tables and returns a per-document (or per-page) report.

They read whole tables with production parameters. The operators themselves
are in the neighbouring modules and work on any DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm import (
    bloom_dedup, collocations, decontaminate, language_spans, line_spread, near_duplicates, pitman_yor, simhash_groups, source_mix, toxicity, url_trees,
)
from ludex.llm import token_files as token_store
from ludex.session import fresh_work_dir


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's group of texts equal up to white space, and which document stays."""
    return bloom_dedup.exact_duplicates(_read(spark, source_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's group of near-duplicates (word shingle similarity of 0.75 or more)."""
    return near_duplicates.near_duplicates(_read(spark, source_dir, "documents")).drop("row_hash")


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, by source weights."""
    mixed = source_mix.mix_sources(_read(spark, source_dir, "documents"))
    return mixed.select(
        "doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        (F.col("_size") * F.col("_copies")).alias("taken"),
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found inside a document, with the share of it that is there."""
    return decontaminate.contained_items(_read(spark, source_dir, "documents"), _read(spark, source_dir, "benchmark"))


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokenize every document into addressable token files, then check them by reading all ids back."""
    return stored_tokens(_read(spark, source_dir, "documents"))


def stored_tokens(docs: DataFrame) -> DataFrame:
    """Write a corpus's token files below the shared work folder and report each document as read back."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    folder = fresh_work_dir(docs.sparkSession, "token-files")
    return token_store.read_token_files(token_store.write_token_files(docs, tokenizer, folder), folder)


def fit_toxicity(spark: SparkSession, source_dir: str) -> toxicity.ToxicityModel:
    """Train on the labelled documents that are not held out (a fifth is, by checksum of doc_id)."""
    docs = _read(spark, source_dir, "documents").where(~_held_out(5, 0))
    return toxicity.train_on_labels(docs, _read(spark, source_dir, "labels"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the held-out fifth."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    scored = toxicity.with_scores(docs, fit_toxicity(spark, source_dir), "score")
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _held_out(parts: int, remainder: int) -> Column:
    """Whether the crc32 of doc_id as text leaves ``remainder`` modulo ``parts``; false for a NULL doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == remainder, F.lit(False))


def language_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, from a model that never saw the held-out quarter."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text", "lang")
    model = language_spans.train_on_documents(docs.where(~_held_out(4, 2)))
    labelled = language_spans.label_languages(docs, model)
    return labelled.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score", F.size("spans").alias("spans"))


def shared_lines_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that five or more sources share."""
    return line_spread.drop_boilerplate(_read(spark, source_dir, "documents"))


def address_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_trees.judge_addresses(_read(spark, source_dir, "pages"))


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under a language model that never saw the held-out tenth."""
    docs = _read(spark, source_dir, "documents").select("doc_id", "text")
    scored = pitman_yor.score(docs, pitman_yor.fit(docs.where(~_held_out(10, 0))))
    return scored.select("doc_id", _held_out(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_read(spark, source_dir, "documents"))


def fingerprint_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of documents with nearly the same one."""
    return simhash_groups.simhash_groups(_read(spark, source_dir, "documents"))
