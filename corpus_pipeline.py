"""The corpus pipeline: from raw documents to token files for training.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame. Stages
run one after another, each on the stored result of the one before, so a
failure repeats one stage only. All but the last return documents with the
columns they came with, whatever these are called.

Documents need ``doc_id``, ``text`` and ``source``, any of which may be NULL. A NULL, empty
or blank text is neither toxic nor contaminated nor a duplicate, but has no words for the mix to take. Rows
without a doc_id are judged by their text. Empty tables give empty results.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm import decontaminate, near_duplicates, queries, source_mix, toxicity
from ludex.session import fresh_work_dir

READ = ("doc_id", "text", "source")


def keeps_columns(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """Give a stage only the columns it reads, with the others packed into one, so that no name can clash with its own."""

    @functools.wraps(stage)
    def run_packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [F.col(f"`{c}`") for c in docs.columns if c not in READ]
        packed = docs.select(*READ, F.struct(*others or [F.lit(True)]).alias("others"))
        return stage(spark, packed, sf_dir).select(*[F.col(c) if c in READ else F.col(f"others.`{c}`") for c in docs.columns])

    return run_packed


@keeps_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled documents, does not reject; repeated rows go or stay together."""
    scored = toxicity.with_scores(docs, queries.fit_toxicity(spark, sf_dir))
    return scored.where(F.col("_toxicity") < 0.5).select(*docs.columns)


@keeps_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and every text without words; of repeated rows one."""
    return near_duplicates.drop_near_duplicates(docs)


@keeps_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark item; repeated rows go or stay together."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


@keeps_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights call for: none to three times. A NULL source is a source of its own."""
    return source_mix.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mix; one row for each document as read back from them. A NULL or empty text is an end token alone."""
    return queries.stored_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, storing each result in the shared work folder."""
    folder = fresh_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
