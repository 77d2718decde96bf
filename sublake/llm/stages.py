"""Stages of the corpus pipeline, each ``(spark, docs, root) -> DataFrame``.

The documents' own columns travel in one struct, so their names can't clash with
columns that the operators add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sublake.llm.decontaminate import find_passages, hit_words, is_contaminated
from sublake.llm.frames import join_small, materialise
from sublake.llm.jaccard import similar_documents
from sublake.llm.lines import remove_repeated_lines
from sublake.llm.queries import TOXIC_SCORE, pack_documents
from sublake.llm.toxicity import fit_on, with_toxicity


def wrapped(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.struct("*").alias("own"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents below the toxicity limit, unchanged."""
    model = fit_on(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return with_toxicity(wrapped(docs), model).where(F.col("toxicity") < TOXIC_SCORE).select("own.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without lines that repeat earlier ones; ``n_chars`` follows the text."""
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    kept = remove_repeated_lines(wrapped(docs))
    return kept.select(*(new[c].alias(c) if c in new else F.col("own")[c].alias(c) for c in docs.columns))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each class of near duplicates.

    Documents without text are copies of each other. Those without an id stay.
    """
    classes = similar_documents(docs)
    gone = materialise(classes.where("doc_id > class_id").select("doc_id").distinct(), "near-duplicates")
    return join_small(docs, gone, ["doc_id"], "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    found = find_passages(wrapped(docs), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.where(~is_contaminated(hit_words(), F.col("n_words"))).select("own.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents, placed in training sequences."""
    return pack_documents(docs)
