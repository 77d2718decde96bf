"""Schemas of the raw record and of every stage table."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 14 fields of a raw subscription record, in the order the raw zone
# stores them. Every field is a string except the numeric id.
RAW_FIELDS: tuple[str, ...] = (
    "address",
    "birth_date",
    "createdAt",
    "gender",
    "id",
    "payment_method",
    "payment_term",
    "plan",
    "state_UF",
    "status",
    "subscription_term",
    "uid",
    "updatedAt",
    "user_name",
)

RAW_SCHEMA = StructType(
    [StructField(f, LongType() if f == "id" else StringType(), True) for f in RAW_FIELDS]
)

RAW_DDL = ", ".join(f"`{f}` {'BIGINT' if f == 'id' else 'STRING'}" for f in RAW_FIELDS)

# Landing metadata carried by the raw-zone table next to the 14 fields.
LANDING_FIELDS: tuple[str, ...] = ("landing_hour", "source_file", "landed_at")

PRICE_TYPE = DecimalType(4, 2)

STAGE_TIME_COLUMNS = ("BRONZE_EVENT_TIME", "SILVER_EVENT_TIME", "GOLD_EVENT_TIME")

GOLD_SCHEMA = StructType(
    [
        StructField("PLAN", StringType(), True),
        StructField("PRICE", PRICE_TYPE, True),
        StructField("SLA", StringType(), True),
        StructField("USER_AMOUNT", LongType(), True),
        StructField("BRONZE_EVENT_TIME", TimestampType(), True),
        StructField("SILVER_EVENT_TIME", TimestampType(), True),
        StructField("GOLD_EVENT_TIME", TimestampType(), True),
        StructField("DATE", DateType(), True),
    ]
)

STATE_SUMMARY_SCHEMA = StructType(
    [
        StructField("PLAN", StringType(), True),
        StructField("PRICE", PRICE_TYPE, True),
        StructField("SLA", StringType(), True),
        StructField("USER_AMOUNT", LongType(), True),
        StructField("STATE_UF", StringType(), True),
    ]
)

TOPIC_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "partition", "type": "integer", "nullable": True, "metadata": {}},
            {"name": "offset", "type": "long", "nullable": True, "metadata": {}},
            {"name": "timestamp", "type": "timestamp_ntz", "nullable": True, "metadata": {}},
            {"name": "timestampType", "type": "integer", "nullable": True, "metadata": {}},
            {"name": "topic", "type": "string", "nullable": True, "metadata": {}},
            {"name": "key", "type": "binary", "nullable": True, "metadata": {}},
            {"name": "value", "type": "binary", "nullable": True, "metadata": {}},
        ],
    }
)
