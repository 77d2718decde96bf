"""String rules: address flattening, subscription keys and name keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sublake.session import ship_library

# Characters that count as blank padding in raw values: space, tab, CR,
# LF and the no-break space U+00A0.
BLANK_CLASS = "[ \\t\\r\\n\\u00A0]"

# The 27 two-letter Brazilian state codes.
BRAZIL_UFS: tuple[str, ...] = (
    "AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT", "PA",
    "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO",
)

UUID_PATTERN = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flatten_address(address: Column | str) -> Column:
    """Replace each CR and each LF with one space; CRLF gives two."""
    return F.translate(_col(address), "\r\n", "  ")


def subscription_key(uid: Column | str) -> Column:
    """A uid compared ignoring the case of its hexadecimal letters.

    Only A-F are folded, so the key is the lower-case uid for every
    well-formed UUID and keeps any other letters as they are.
    """
    return F.translate(_col(uid), "ABCDEF", "abcdef")


def is_blank(value: Column | str) -> Column:
    """True for a non-NULL value that is empty or only blank padding."""
    return _col(value).rlike(f"^{BLANK_CLASS}*\\z")


def near_plan_key(value: Column | str) -> Column:
    """Collapse blank padding to single spaces, trim it and lower-case."""
    v = F.regexp_replace(_col(value), f"{BLANK_CLASS}+", " ")
    return F.lower(F.regexp_replace(v, "^ | $", ""))


def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: v if v is None else unicodedata.normalize("NFC", v))


def nfc(value: Column | str) -> Column:
    """Unicode NFC normalisation, as an Arrow-batched pandas UDF.

    Spark SQL has no built-in for it; the UDF sees one column only.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        ship_library(active)
    return F.pandas_udf(_nfc, StringType())(_col(value))


def person_key_name(name: Column | str) -> Column:
    """A name normalised for matching people: NFC, single spaces, lower case."""
    n = F.regexp_replace(nfc(_col(name)), " +", " ")
    return F.lower(F.regexp_replace(n, "^ | $", ""))


def address_state(address: Column | str) -> Column:
    """The two capital letters after a final '/' of a flattened address."""
    flat = F.regexp_replace(flatten_address(address), " +$", "")
    return F.nullif(F.regexp_extract(flat, "/ *([A-Z]{2})$", 1), F.lit(""))
