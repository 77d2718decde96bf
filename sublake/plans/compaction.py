"""Merge the raw zone's many small files into few large ones per hour folder.

A compacted zone keeps the hour layout ``yyyy/MM/dd/HH`` and every row with its
original file name and landing time. Spark writes all hours to a staging folder;
each one is counted and compared there before it takes the old folder's place.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sublake.sources import fs

MAX_ROWS = 1_000_000
MOVES_AT_ONCE = 16


class IncompleteHourError(RuntimeError):
    """A compacted hour does not hold the same rows as its old files."""


def fingerprint(rows: DataFrame) -> DataFrame:
    """Rows per landing hour, with a sum of their hashes: equal for equal multisets of rows."""
    total = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    return rows.groupBy("landing_hour").agg(F.count("*").alias("rows"), total.alias("content"))


def with_file_number(rows: DataFrame, max_rows: int) -> DataFrame:
    """``rows`` with ``file``, which fills one file of an hour after another.

    Only hours above ``max_rows`` need numbers. Their rows are numbered within
    each input split, after those of the splits before it, so no task has to
    hold an hour.
    """
    per_split = rows.groupBy("landing_hour", F.spark_partition_id().alias("split")).agg(F.count("*").alias("n"))
    hour = Window.partitionBy("landing_hour")
    before = per_split.withColumns({"total": F.sum("n").over(hour), "before": F.sum("n").over(hour.orderBy("split")) - F.col("n")})
    before = before.where(F.col("total") > max_rows).drop("n", "total")
    large = [r[0] for r in before.select("landing_hour").distinct().collect()]
    if not large:
        return rows.withColumn("file", F.lit(0).cast("long"))
    tagged = rows.withColumn("split", F.spark_partition_id())
    # A fixed order of rows gives the same numbers if a task is repeated.
    order = Window.partitionBy("landing_hour", "split").orderBy(F.xxhash64(*rows.columns), *rows.columns)
    numbered = tagged.where(F.col("landing_hour").isin(large)).withColumn("no", F.row_number().over(order) - 1)
    numbered = numbered.join(before, ["landing_hour", "split"]).withColumn("file", F.floor((F.col("before") + F.col("no")) / max_rows))
    return rows.where(~F.col("landing_hour").isin(large)).withColumn("file", F.lit(0).cast("long")).unionByName(numbered.select(*rows.columns, "file"))


def read_zone(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows of a compacted zone; one hour can be read by its folder."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(root)


def restore(spark: SparkSession, root: str) -> None:
    """Put back old hour folders whose replacement never took their place."""
    kept = f"{root}/_replaced"
    for run, _ in fs.list_dir(spark, kept):
        for hour, _ in fs.list_dir(spark, f"{kept}/{run}"):
            folder = f"{root}/{hour.replace('-', '/')}"
            if not fs.exists(spark, folder):
                fs.move_if_absent(spark, f"{kept}/{run}/{hour}", folder)


def compact(rows: DataFrame, root: str, run: str, max_rows: int = MAX_ROWS) -> DataFrame:
    """Write whole landing hours into a zone in as few files as ``max_rows`` allows.

    ``rows`` are all rows of the hours to compact, from the raw table or from the
    zone itself; hours that they don't name stay as they are. ``run`` names this
    compaction. Old folders move to ``_replaced/<run>``, where readers don't look,
    and can be removed once nobody needs them.

    Returns one row per hour of the zone: ``files_before`` (distinct source files),
    ``files_after`` and ``rows``, both read from the new files.
    """
    spark, root = rows.sparkSession, root.rstrip("/")
    staged = f"{root}/_staged/{run}"
    restore(spark, root)
    placed = with_file_number(rows, max_rows).withColumn("folder", F.translate("landing_hour", "/", "-"))
    # A task writes a new file after max_rows rows; all files of an hour but the last are full, so none is wasted.
    writer = placed.repartition("landing_hour", "file").drop("file").sortWithinPartitions("folder", "source_file").write
    writer.option("maxRecordsPerFile", max_rows).mode("overwrite").partitionBy("folder").parquet(staged)
    written = fingerprint(read_zone(spark, staged, rows.schema))
    differs = fingerprint(rows).exceptAll(written).select("landing_hour").collect()
    if differs:
        raise IncompleteHourError(f"hours {[r[0] for r in differs][:5]} are incomplete in {staged}")

    def swap(name: str) -> None:
        hour = name.removeprefix("folder=")
        folder = f"{root}/{hour.replace('-', '/')}"
        fs.mkdirs(spark, folder.rsplit("/", 1)[0])
        if fs.exists(spark, folder):
            fs.mkdirs(spark, f"{root}/_replaced/{run}")
            fs.move_if_absent(spark, folder, f"{root}/_replaced/{run}/{hour}")
        fs.move_if_absent(spark, f"{staged}/{name}", folder)

    hours = [name for name, is_folder in fs.list_dir(spark, staged) if is_folder and name.startswith("folder=")]
    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        list(pool.map(swap, hours))
    return report(read_zone(spark, root, rows.schema))


def report(zone: DataFrame) -> DataFrame:
    """Source files, files and rows of every hour in a zone."""
    files = zone.select("landing_hour", "source_file", F.col("_metadata.file_path").alias("file"))
    return files.groupBy("landing_hour").agg(
        F.count_distinct("source_file").alias("files_before"), F.count_distinct("file").alias("files_after"), F.count("*").alias("rows")
    )
