"""Ordered scans per key that stay balanced when one key is hot.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task;
with a subscription holding a tenth of all rows that task holds a tenth
of the data. Here the rows are range-partitioned on (key, order...), so
a hot key is cut into contiguous chunks spread over many tasks. Each
chunk is scanned with a window over (chunk, key); a small per-chunk
summary, windowed over the chunks of a key, then supplies the row just
before and just after each chunk and the running totals of earlier
chunks. The result equals a single ordered scan of each key. The chunked
rows are checkpointed once, so both branches see the same chunk ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sublake.session import ensure_checkpoint_dir


def _chunks(df: DataFrame, chunks: int | None) -> int:
    if chunks:
        return chunks
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def scan_by_key(
    df: DataFrame,
    key: str,
    order: list[str],
    prev_cols: tuple[str, ...] = (),
    next_cols: tuple[str, ...] = (),
    running_sums: tuple[str, ...] = (),
    chunks: int | None = None,
) -> DataFrame:
    """Add neighbour values and running sums along each key's ordered rows.

    ``order`` names columns sorted ascending, NULL first. For each row the
    result adds ``_prev`` (struct of ``prev_cols`` of the previous row,
    NULL on a key's first row), ``_next`` (struct of ``next_cols`` of the
    next row, NULL on the last row) and ``_run_<c>``, the inclusive
    running sum of ``c`` within the key.
    """
    n = _chunks(df, chunks)
    sort_cols: list[Column] = [F.col(key).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order]
    ord_struct = F.struct(*[F.col(c) for c in order])
    # Range bounds come from a sample of the input, which depends on the order
    # rows arrive in; the chunked rows feed two branches (the row windows and
    # the chunk summary), so they are checkpointed once to give both branches
    # the same chunk ids. The checkpoint lives in the shared checkpoint folder,
    # so a lost executor does not force the range split to be redone.
    ensure_checkpoint_dir(df.sparkSession)
    chunked = df.repartitionByRange(n, *sort_cols).withColumn("_pid", F.spark_partition_id()).checkpoint()

    w = Window.partitionBy("_pid", key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    w_all = Window.partitionBy("_pid", key)
    prev_s = F.struct(*[F.col(c) for c in prev_cols]) if prev_cols else F.lit(None)
    next_s = F.struct(*[F.col(c) for c in next_cols]) if next_cols else F.lit(None)
    rows = chunked.select(
        "*",
        F.lag(prev_s).over(w).alias("_prev"),
        F.lead(next_s).over(w).alias("_next"),
        F.row_number().over(w).alias("_rn"),
        F.count(F.lit(1)).over(w_all).alias("_cn"),
        *[F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(f"_run_{c}") for c in running_sums],
    )

    summary_aggs = [
        F.max_by(prev_s, ord_struct).alias("_last"),
        F.min_by(next_s, ord_struct).alias("_first"),
        *[F.sum(c).alias(f"_tot_{c}") for c in running_sums],
    ]
    summary = chunked.groupBy("_pid", key).agg(*summary_aggs)
    wc = Window.partitionBy(key).orderBy("_pid")
    edges = summary.select(
        "_pid",
        key,
        F.lag("_last").over(wc).alias("_chunk_prev"),
        F.lead("_first").over(wc).alias("_chunk_next"),
        *[
            F.coalesce(F.sum(f"_tot_{c}").over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
                f"_off_{c}"
            )
            for c in running_sums
        ],
    )
    joined = rows.join(edges, on=["_pid", key], how="inner")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        F.when(F.col("_rn") == 1, F.col("_chunk_prev")).otherwise(F.col("_prev")).alias("_prev"),
        F.when(F.col("_rn") == F.col("_cn"), F.col("_chunk_next")).otherwise(F.col("_next")).alias("_next"),
        *[(F.col(f"_run_{c}") + F.col(f"_off_{c}")).alias(f"_run_{c}") for c in running_sums],
    )
    return out
