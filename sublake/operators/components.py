"""Connected components of a large graph, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sublake.session import fresh_dir


def _written(df: DataFrame) -> DataFrame:
    path = fresh_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _lowest(edges: DataFrame) -> DataFrame:
    """Edges with ``m``, the smallest neighbour of their node ``a``."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("m")), "a")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with an edge.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest of them, until only stars are left. The number of rounds grows
    with the logarithm of the longest chain; each round is written to the
    shared folder, so that no round repeats the ones before it.
    """
    pairs = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b")
    current, before = _written(pairs.distinct()), None
    while True:
        seen = current.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if seen == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = seen
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _lowest(both).where("b > a").select(F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct()
        linked = _lowest(larger)
        smaller = linked.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(linked.select("a", F.col("m").alias("b")))
        current = _written(smaller.distinct())
