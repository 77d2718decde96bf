"""Landing topic messages into São Paulo hourly JSON-lines folders.

Each message value is written unchanged as one line of a file in
``<root>/yyyy/MM/dd/HH``, the São Paulo wall-clock hour of its topic
timestamp. A batch is written by Spark's text writer into a staging
folder partitioned by hour, then each staged file is moved to its hour
folder under a name derived from the batch number, so a retried batch
replaces its own files and never touches files of earlier batches. A
ledger of the last landed offset per topic partition makes batch
landing resumable: a rerun lands only offsets after the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sublake.functions.messages import is_empty_text, message_text
from sublake.functions.times import as_utc_instant, sao_paulo_hour
from sublake.session import ship_library
from sublake.sources import fs

LEDGER = "_landing/offsets"
LEDGER_DDL = "batch bigint, partition int, last_offset bigint, messages bigint"


def _ledger_path(root: str) -> str:
    return f"{root.rstrip('/')}/{LEDGER}"


def landing_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Per landed batch and topic partition: last landed offset."""
    path = _ledger_path(root)
    if not fs.exists(spark, path):
        return spark.createDataFrame([], LEDGER_DDL)
    return spark.read.schema(LEDGER_DDL).parquet(path)


def _arrow_fs(root: str):
    """A pyarrow file system and base path for a Spark-style root URI."""
    from pyarrow import fs as pafs

    if root.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + root[len("file:"):].lstrip("/")
    if "://" not in root:
        return pafs.LocalFileSystem(), root
    fs_, path = pafs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
    return fs_, path


def _hour_writer(root: str, batch_name: str):
    """A task function writing each (hour, slot) group to its own file."""

    def write(batches):
        import pandas as pd

        fs_, base = _arrow_fs(root)
        current, stream, lines = None, None, {}
        try:
            for b in batches:
                for (hour, slot), g in b.groupby(["hour", "slot"], sort=False):
                    key = (hour, int(slot))
                    if key != current:
                        if stream is not None:
                            stream.close()
                        folder = f"{base}/{hour}"
                        fs_.create_dir(folder, recursive=True)
                        stream = fs_.open_output_stream(f"{folder}/part-{batch_name}-{key[1]:04d}.json")
                        current = key
                    stream.write(b"".join(bytes(v) + b"\n" for v in g["value"]))
                    lines[hour] = lines.get(hour, 0) + len(g)
        finally:
            if stream is not None:
                stream.close()
        yield pd.DataFrame({"folder": list(lines), "lines": list(lines.values())}, columns=["folder", "lines"])

    return write


# Most lines one landed file holds; a busier hour is spread over more files.
LINES_PER_FILE = 1_000_000


def land_batch(
    spark: SparkSession,
    messages: DataFrame,
    root: str,
    batch_name: str,
    lines_per_file: int = LINES_PER_FILE,
) -> DataFrame:
    """Write one batch of messages into hour folders; return (folder, lines).

    Each hour gets ceil(messages / lines_per_file) files, from a count per
    hour that reads only the timestamp column; messages go to a file by
    offset. Rows are hash-partitioned by (hour, slot) and sorted, so each
    file is written by exactly one task, straight to its final name
    ``<root>/<hour>/part-<batch>-<slot>.json``: a busy hour is written by
    several tasks, and a retried task or a replayed batch rewrites the
    same files.
    """
    root = fs.qualify(spark, root.rstrip("/"))
    ship_library(spark)
    hour = sao_paulo_hour(as_utc_instant("timestamp"))
    # One row per hour of the batch: bounded by the batch's time span.
    slots = messages.select(hour.alias("hour")).groupBy("hour").agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(lines_per_file))).cast("int").alias("_slots")
    )
    staged = (
        messages.where(~is_empty_text(message_text("value")))
        .select(hour.alias("hour"), "partition", "offset", "value")
        .join(F.broadcast(slots), "hour")
        .select("hour", F.pmod(F.col("offset"), F.col("_slots")).cast("int").alias("slot"),
                "partition", "offset", "value")
    )
    ordered = staged.repartition("hour", "slot").sortWithinPartitions("hour", "slot", "partition", "offset")
    written = ordered.mapInPandas(_hour_writer(root, batch_name), "folder string, lines long")
    rows = [(r["folder"], int(r["lines"])) for r in written.groupBy("folder").agg(F.sum("lines").alias("lines")).collect()]
    return spark.createDataFrame(rows, "folder string, lines bigint")


def land_messages(spark: SparkSession, topic: DataFrame, root: str, lines_per_file: int = LINES_PER_FILE) -> DataFrame:
    """Land every message after the ledger's last offsets; record the new ones.

    Returns (folder, lines) for this run; a rerun over offsets already
    landed writes nothing and returns no rows.
    """
    ledger = landing_ledger(spark, root)
    last = ledger.groupBy("partition").agg(F.max("last_offset").alias("_last"))
    batch = (ledger.agg(F.max("batch")).collect()[0][0] or 0) + 1
    # The ledger has one row per topic partition and batch; its per-partition
    # maximum has one row per topic partition, a small bounded side.
    new = topic.join(F.broadcast(last), "partition", "left").where(
        F.col("_last").isNull() | (F.col("offset") > F.col("_last"))
    ).drop("_last")
    marks = new.groupBy("partition").agg(F.max("offset").alias("last_offset"), F.count(F.lit(1)).alias("messages"))
    marks_rows = marks.collect()
    if not marks_rows:
        return spark.createDataFrame([], "folder string, lines bigint")
    result = land_batch(spark, new, root, f"b{batch:06d}", lines_per_file)
    spark.createDataFrame(
        [(batch, r["partition"], r["last_offset"], r["messages"]) for r in marks_rows], LEDGER_DDL
    ).coalesce(1).write.mode("append").parquet(_ledger_path(root))
    return result


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line with its hour folder."""
    lines = spark.read.text(f"{root.rstrip('/')}/[0-9][0-9][0-9][0-9]/*/*/*/*.json")
    folder = F.regexp_extract(F.input_file_name(), r"([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})/[^/]*$", 1)
    return lines.select(folder.alias("folder"), "value")


def landed_folder_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per landed hour folder."""
    return read_landed(spark, root).groupBy("folder").agg(F.count(F.lit(1)).alias("lines"))
