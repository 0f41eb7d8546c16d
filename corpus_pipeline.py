"""Prepare a corpus: five stages from raw documents to token ids.

Each stage takes (spark, docs, source folder) and returns the documents it
keeps. :func:`run` writes every stage's result as Parquet in the cluster's
shared folder and reads it back for the next one, so a lost executor never
costs more than the stage at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercator.llm import bpe, decontamination, language_id, simhash, substring_dedup
from mercator.llm.frames import read_table, with_outputs
from mercator.plans.workspace import shared_root


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the predicted language; documents without any letters go.

    If no document has a label to learn from, ``lang`` stays as it is.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(language_id.has_letters(F.col("text")))
    found = language_id.identify(docs, model)
    found = found.where(F.col("lang_pred") != language_id.UNDETERMINED)
    return with_outputs(found, {"lang": F.col("lang_pred")}).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds too; documents with nothing left go."""
    cleaned = substring_dedup.remove_repeated_passages(docs).where("n_words > n_removed")
    changed = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return with_outputs(cleaned, changed).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.decontaminate(docs, read_table(spark, folder, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``."""
    return bpe.encode_documents(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    root = f"{shared_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
