"""Prepare a corpus for training: clean, deduplicate, decontaminate and pack documents.

Each stage takes ``(spark, docs, root)`` and returns a table, which is written as
Parquet and read again as the next stage's documents. All stages but the last
return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sublake.llm import stages
from sublake.session import fresh_dir

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("line_dedup", stages.drop_repeated_lines),
    ("ngram_jaccard", stages.keep_one_of_each_class),
    ("decontamination", stages.drop_contaminated),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"stage-{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
