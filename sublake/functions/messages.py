"""Topic message rules: decoding, validation, permissive parsing, encoding.

A message value is UTF-8 JSON holding the 14 raw fields. Parsing uses
Spark's JSON reader with the fixed schema, so it runs in the JVM: keys
match case-sensitively, unknown keys are ignored, a string field takes a
number's text, and a mistyped id becomes NULL while the other fields keep
their values. Spark's reader stops after the first object, so a separate
check rejects values that are not exactly one complete object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sublake.functions.text import flatten_address
from sublake.schemas import RAW_FIELDS, RAW_SCHEMA

# JSON white space: space, tab, line feed and carriage return.
_WS = "[ \\t\\r\\n]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message_text(value: Column | str = "value") -> Column:
    """The message bytes decoded as UTF-8."""
    return _col(value).cast("string")


def is_empty_text(text: Column | str) -> Column:
    """Nothing but JSON white space."""
    return _col(text).rlike(f"^{_WS}*\\z")


def is_single_object(text: Column | str) -> Column:
    """Exactly one complete JSON object, white space around it allowed.

    A strict parser checks the syntax. The value is also wrapped in brackets
    and as a member of an object, so that content after the first object
    shows as a second element or key.
    """
    t = _col(text)
    brace = t.rlike(f"^{_WS}*\\{{")
    valid = F.try_parse_json(t).isNotNull()
    one = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    alone = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), t, F.lit("}")))) == 1
    return F.coalesce(brace & valid & one & alone, F.lit(False))


# Everything up to the next number outside a string (group 1), then the number (group 2).
_NUMBER = r'(\G(?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def _numbers_as_strings(text: Column) -> Column:
    """JSON with its numbers quoted, so that a string field takes their text as written.

    Only a fraction, an exponent or a negative zero would be written anew
    otherwise, so other values are left alone. Numbers outside strings follow
    a colon, a comma or a bracket.
    """
    return F.when(text.rlike(f"[:,\\[]{_WS}*+(?:-0|-?[0-9]++[.eE])"), F.regexp_replace(text, _NUMBER, '$1"$2"')).otherwise(text)


def parse_fields(text: Column | str) -> Column:
    """The 14 raw fields as a struct; all NULL unless one complete object."""
    t = _col(text)
    empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])
    strings, number = F.from_json(_numbers_as_strings(t), RAW_SCHEMA), F.from_json(t, "id bigint")
    # ``withField`` repeats its struct for every field. Inside ``transform`` that is a variable, so
    # the text is parsed once and not 14 times.
    parts = F.array(F.struct(strings.alias("strings"), number.alias("number")))
    fields = F.transform(parts, lambda p: p["strings"].withField("id", p["number"]["id"]))[0]
    return F.when(is_single_object(t), fields).otherwise(empty)


def id_is_mistyped(text: Column | str) -> Column:
    """id present, not null and not a JSON integer."""
    t = _col(text)
    as_text = F.from_json(t, "id string").getField("id")
    is_string = F.schema_of_variant(F.from_json(t, "id variant").getField("id")) == "STRING"
    return as_text.isNotNull() & (is_string | ~as_text.rlike("^-?[0-9]+\\z"))


def top_level_keys(text: Column | str) -> Column:
    """Top-level keys of a single-object value, NULL otherwise."""
    t = _col(text)
    return F.when(is_single_object(t), F.json_object_keys(t))


def parse_messages(topic: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per non-empty message: the kept columns and the 14 fields."""
    text = message_text("value")
    parsed = (
        topic.select(*keep, text.alias("_text"))
        .where(~is_empty_text("_text"))
        .select(*keep, parse_fields("_text").alias("_r"))
    )
    return parsed.select(*keep, *[F.col("_r").getField(f).alias(f) for f in RAW_FIELDS])


def encode_record(df: DataFrame) -> Column:
    """One JSON object per record with exactly the 14 raw fields.

    NULL is written as null, id as a JSON integer, updatedAt as a JSON
    integer when it is all ASCII digits and as a string otherwise, and
    each CR and LF of the address becomes one space.
    """

    cols = [(flatten_address(f) if f == "address" else F.col(f)).alias(f) for f in RAW_FIELDS]
    record = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    # Quotes inside values are escaped, so this can only be the field itself.
    return F.regexp_replace(record, '"updatedAt":"0*([0-9]+)"', '"updatedAt":$1')
