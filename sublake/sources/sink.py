"""The message sink: keyless JSON messages, one per record.

By default messages are written as text files (one message per line) to
a folder, which any stream reader can follow. ``format="kafka"`` hands
the same ``value`` column to Spark's Kafka sink when that connector is on
the classpath; it is not exercised here. A failed write fails the job:
nothing is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sublake.functions.messages import encode_record


def encode_messages(records: DataFrame) -> DataFrame:
    """One ``value`` per record: its 14 raw fields as a JSON object."""
    return records.select(encode_record(records).alias("value"))


def publish(records: DataFrame, sink: str, fmt: str = "text", options: dict[str, str] | None = None) -> None:
    """Publish every record as one keyless message."""
    values = encode_messages(records)
    if fmt == "kafka":
        values.write.format("kafka").options(**(options or {})).save()
        return
    values.write.mode("append").text(sink)


def read_published(spark: SparkSession, sink: str) -> DataFrame:
    """The messages in a text sink, one row per message, whether a job or a stream wrote them."""
    return spark.read.option("recursiveFileLookup", "true").text(sink)
