"""Corpus jobs over the tables under a root folder, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sublake.llm.byte_pairs import decode_ids, encode_texts
from sublake.llm.credentials import scan
from sublake.llm.decontaminate import find_passages, hit_words, is_contaminated
from sublake.llm.frames import documents
from sublake.llm.jaccard import similar_documents
from sublake.llm.lines import remove_repeated_lines
from sublake.llm.packing import pack
from sublake.llm.pii import KINDS, find_personal_data
from sublake.llm.pii import fit_on as fit_field
from sublake.llm.prefix_trie import ordered_turns, prefix_trie
from sublake.llm.sketches import as_text, containment, with_next, with_sketch
from sublake.llm.suffixes import remove_repeated_strings
from sublake.llm.tokens import count_tokens, token_pieces
from sublake.llm.toxicity import fit_on, with_toxicity

SEQUENCE_TOKENS = 2048
LONG_DOCUMENT_TOKENS = 1024
END_OF_DOCUMENT = 1
TOXIC_SCORE = 0.7


def tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a public tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 1,024 tokens."""
    counts = count_tokens(documents(spark, root), tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > LONG_DOCUMENT_TOKENS)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return pack_documents(documents(spark, root))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pieces of documents with a checksum of their ids, placed in sequences."""
    pieces = token_pieces(docs, tokenizer(), SEQUENCE_TOKENS, END_OF_DOCUMENT)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    packed = pack(pieces, SEQUENCE_TOKENS, ["doc_id", "start"])
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items."""
    found = find_passages(documents(spark, root).select("doc_id", "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct(F.filter(F.col("hits.item"), lambda i: i.isNotNull())))
    counted = found.select("doc_id", "n_words", hit_words().alias("n_hit"), items.alias("items"), "hits")
    return counted.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"), "hits",
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, with a third of the ids kept out of the fitting."""
    docs = documents(spark, root).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = with_toxicity(docs, fit_on(docs, labels.where(~held_out)), column="score")
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and places by rule, and all spans found."""
    docs = documents(spark, root).select("doc_id", "text")
    found = find_personal_data(docs, fit_field(docs))
    ruled = F.filter("spans", lambda s: s.by_rule)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    kinds = F.col("ruled.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.withColumn("ruled", ruled).select(
        "doc_id", *counts, F.sha2(listed(F.col("ruled")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document, and how much of it the next document holds."""
    docs = documents(spark, root).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(with_sketch(docs, F.col("text"), "sketch").drop("text"), ["sketch"])
    near_next = containment(F.col("sketch"), F.col("next_sketch"))
    return pairs.select("doc_id", as_text(F.col("sketch")).alias("fingerprint"), near_next.alias("near_next"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that repeat earlier ones, and which they were."""
    return remove_repeated_lines(documents(spark, root).select("doc_id", "text"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of similar documents that each document belongs to, and its links."""
    return similar_documents(documents(spark, root))


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without 50-byte strings that earlier documents hold."""
    cut = remove_repeated_strings(documents(spark, root))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r.end - r.start)
    return cut.select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, tokens and keys in all documents, with their places and scores."""
    return scan(documents(spark, root)).select("doc_id", "start", "end", "value", "score")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids and the text they decode to, as counts and digests."""
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    decoded = decode_ids(encode_texts(documents(spark, root).select("doc_id", "text"), ranks).drop("text"), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shared_conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The trie of all conversations' first turns, with what storing each prefix once saves."""
    return prefix_trie(ordered_turns(spark.read.parquet(f"{root}/conversations.parquet")))
