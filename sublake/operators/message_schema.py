"""Which keys and value types messages really hold, at any depth, and since when."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sublake.functions.messages import is_single_object, message_text
from sublake.functions.times import as_utc_instant
from sublake.schemas import RAW_FIELDS
from sublake.session import fresh_dir


def _members(value: Column) -> Column:
    """The members of one object (``path`` and ``text``): path, type, and the text of nested objects.

    The object is read twice as a map, which keeps repeated keys: once with
    variant values for their types, once with their text. Whole numbers of any
    size keep their digits in the text, so it tells them from other numbers.
    """
    typed = F.map_entries(F.from_json(value["text"], "map<string,variant>"))
    texts = F.map_entries(F.from_json(value["text"], "map<string,string>"))

    def member(kind: Column, text: Column) -> Column:
        name = F.replace(F.replace(kind["key"], F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))
        stored = F.coalesce(F.schema_of_variant(kind["value"]), F.lit("VOID"))
        json_type = (
            F.when(stored == "VOID", "null").when(stored == "STRING", "string").when(stored == "BOOLEAN", "boolean")
            .when(stored.startswith("OBJECT"), "object").when(stored.startswith("ARRAY"), "array")
            .when(text["value"].rlike("^-?[0-9]+$"), "integer").otherwise("decimal")
        )
        nested = F.when(json_type == "object", text["value"])
        return F.struct(F.concat(value["path"], F.lit("/"), name).alias("path"), json_type.alias("json_type"), nested.alias("text"))

    return F.zip_with(typed, texts, member)


def message_schema_catalog(topic: DataFrame) -> DataFrame:
    """One row per member path (JSON Pointer) and value type.

    ``messages`` counts the messages that hold such a member at least once,
    ``first_seen`` and ``last_seen`` are their smallest and largest timestamps, and
    ``known`` tells whether the path is one of the raw fields. Messages that are
    not one complete JSON object are left out; arrays are not entered.

    Each round looks one level deeper, at the messages that still have nested
    objects, so there are as many rounds as levels. A message stays one row
    throughout, which makes its repeated members count once without a shuffle.
    """
    spark = topic.sparkSession
    text = topic.select(as_utc_instant("timestamp").alias("at"), message_text("value").alias("text")).where(is_single_object("text"))
    level = text.select("at", F.array(F.struct(F.lit("").alias("path"), "text")).alias("objects"))
    out, counts, depth = fresh_dir(spark, "message-schema"), [], 0
    while True:
        found = level.select("at", F.flatten(F.transform("objects", _members)).alias("members"))
        kinds = F.array_distinct(F.transform("members", lambda m: F.struct(m["path"], m["json_type"])))
        counts.append(found.select("at", F.explode(kinds).alias("kind")).groupBy("kind.path", "kind.json_type").agg(
            F.count("*").alias("messages"), F.min("at").alias("first_seen"), F.max("at").alias("last_seen")
        ))
        # Only an object that holds another brace can have nested objects.
        deeper = level.where(F.exists("objects", lambda o: F.locate("{", F.substring(o["text"], 2, 2**31 - 1)) > 0))
        nested = F.filter(F.flatten(F.transform("objects", _members)), lambda m: m["text"].isNotNull())
        nested = F.transform(nested, lambda m: F.struct(m["path"], m["text"]))
        deeper.select("at", nested.alias("objects")).where(F.size("objects") > 0).write.parquet(f"{out}/{depth}")
        level, depth = spark.read.schema("at timestamp, objects array<struct<path string, text string>>").parquet(f"{out}/{depth}"), depth + 1
        if level.isEmpty():
            break
    known = F.col("path").isin([f"/{f}" for f in RAW_FIELDS])
    return reduce(DataFrame.union, counts).withColumn("known", known)
