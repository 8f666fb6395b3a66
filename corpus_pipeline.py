"""Preparation of a training corpus: from raw documents to token ids, one written table per stage.

``run(spark, folder)`` applies the stages to ``documents.parquet`` in the folder.  Each stage is written
as Parquet to the session's shared checkpoint folder and read again by the next, so a lost executor or a
failed stage never costs more than that stage.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.byte_bpe import with_token_ids
from procura.llm.language_id import with_language
from procura.llm.mixture import mixed_documents
from procura.llm.ngram_join import ngram_jaccard_join
from procura.llm.personal_data import redacted
from procura.llm.staging import staged


COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_columns(stage: Stage) -> Stage:
    """The stage with further columns passed through it under neutral names, so that none clashes with its own."""
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        neutral = [name if name in COLUMNS else f"further {i}" for i, name in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*neutral), folder).toDF(*docs.columns)

    return run_stage


@keeping_columns
def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language; ``lang`` is set to what was found."""
    found = with_language(docs, F.col("lang"), F.col("source")).where("detected.accepted")
    return found.withColumn("lang", F.col("detected.language")).select(*docs.columns)


@keeping_columns
def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates (five-word shingles, 0.8 or more).

    Rows that share an id but not their text are documents of their own.  Rows without an id are all kept.
    """
    named = docs.where("doc_id is not null").withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = ngram_jaccard_join(named, n=5, share=(80, 100), id_column="_key").groupBy("_key").agg(
        F.min("component_id").alias("component"))
    ids = named.groupBy("_key").agg(F.min("doc_id").alias("doc_id"))
    first = ids.join(groups, "_key").groupBy("component").agg(F.min(F.struct("doc_id", "_key")).alias("first"))
    kept = named.join(first.select("first._key"), "_key", "left_semi").dropDuplicates(["_key"])
    return kept.select(*docs.columns).union(docs.where("doc_id is null"))


@keeping_columns
def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return redacted(docs)


@keeping_columns
def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as, and in the order in which, the training mix uses them."""
    return mixed_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, by the rank file in the folder that ``TOKENIZER_DIR`` names.

    ``docs`` is a table read from Parquet files.  ``position`` grows, with gaps, in the order in which its rows were
    written, which is the order of training; a reader may return the files in any other.
    """
    # Files are numbered by the task that wrote them.
    file_number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    position = F.shiftleft(file_number, 40) + F.col("_metadata.row_index")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return with_token_ids(docs.withColumn("position", position), ranks).select(
        "position", "doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("language", known_languages),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("mix", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the prepared corpus; ``position`` gives the order of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
