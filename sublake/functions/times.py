"""Typed event times and São Paulo hour folders.

Raw dates and times are strings. These rules turn them into typed values
with NULL for anything that does not parse; no other formats are
accepted and nothing is trimmed. Hour folders follow São Paulo wall-clock
time with the IANA rules, so daylight saving (for example 2018-11-04 to
2019-02-16) is applied; a fixed offset would be wrong.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAO_PAULO = "America/Sao_Paulo"
HOUR_FOLDER_FORMAT = "yyyy/MM/dd/HH"

_DATE_RE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"
_DATETIME_RE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def birth_date_value(raw: Column | str = "birth_date") -> Column:
    """A date when the value is exactly yyyy-MM-dd and a real calendar day."""
    r = _col(raw)
    return F.when(r.rlike(_DATE_RE), F.try_to_date(r, "yyyy-MM-dd"))


def created_at_value(raw: Column | str = "createdAt") -> Column:
    """A zoneless timestamp for yyyy-MM-dd HH:mm:ss, space or T, 0-6 fraction digits."""
    r = _col(raw)
    return F.when(r.rlike(_DATETIME_RE), r.try_cast("timestamp_ntz"))


def updated_at_value(raw: Column | str = "updatedAt") -> Column:
    """The instant of 13-digit epoch milliseconds or 10-digit epoch seconds."""
    r = _col(raw)
    return F.when(r.rlike("^[0-9]{13}\\z"), F.timestamp_millis(r.try_cast("long"))).when(
        r.rlike("^[0-9]{10}\\z"), F.timestamp_seconds(r.try_cast("long"))
    )


def format_event_times(df: DataFrame, birth: str = "birth_date", created: str = "createdAt",
                       updated: str = "updatedAt") -> DataFrame:
    """Render typed event times the way records are sent.

    birth_date (a date) becomes ``yyyy-MM-dd``; createdAt (a timestamp)
    a zoneless ``yyyy-MM-dd HH:mm:ss`` in UTC, with six digits more where
    the fraction of a second is not zero; updatedAt (a timestamp) epoch
    milliseconds, rounded half up, as digits.
    """
    text = F.col(created).cast("timestamp_ntz").cast("string")
    fraction = F.rpad(F.substring_index(text, ".", -1), 6, "0")
    whole = F.substring_index(text, ".", 1)
    millis = F.floor((F.unix_micros(F.col(updated).cast("timestamp")) + F.lit(500)) / F.lit(1000)).cast("long")
    return (
        df.withColumn(birth, F.col(birth).cast("string"))
        .withColumn(created, F.when(F.contains(text, F.lit(".")), F.concat_ws(".", whole, fraction)).otherwise(text))
        .withColumn(updated, millis.cast("string"))
    )


def epoch_millis_value(raw: Column | str = "updatedAt") -> Column:
    """Epoch milliseconds when the value is exactly 13 ASCII digits."""
    r = _col(raw)
    return F.when(r.rlike("^[0-9]{13}\\z"), r.try_cast("long"))


def as_utc_instant(ts_ntz: Column | str) -> Column:
    """A zoneless UTC timestamp as an instant (the session runs in UTC)."""
    return _col(ts_ntz).cast("timestamp")


def sao_paulo_hour(instant: Column | str) -> Column:
    """The São Paulo wall-clock hour of an instant, written yyyy/MM/dd/HH."""
    return F.date_format(F.from_utc_timestamp(_col(instant), SAO_PAULO), HOUR_FOLDER_FORMAT)


def hour_folder(as_of: datetime, hours_back: int = 0) -> str:
    """The São Paulo hour folder of ``as_of`` minus ``hours_back`` hours."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    local = (as_of - timedelta(hours=hours_back)).astimezone(ZoneInfo(SAO_PAULO))
    return local.strftime("%Y/%m/%d/%H")


def hours_between(from_folder: str, to_folder: str) -> list[str]:
    """Every São Paulo wall-clock hour folder from one to another, inclusive.

    Steps through UTC hours so that a skipped spring hour never appears
    and a repeated autumn hour appears once.
    """
    zone = ZoneInfo(SAO_PAULO)

    def parse(folder: str) -> datetime:
        return datetime.strptime(folder, "%Y/%m/%d/%H").replace(tzinfo=zone)

    start = parse(from_folder).astimezone(timezone.utc) - timedelta(hours=2)
    end = parse(to_folder).astimezone(timezone.utc) + timedelta(hours=2)
    out: list[str] = []
    t = start
    while t <= end:
        f = t.astimezone(zone).strftime("%Y/%m/%d/%H")
        if from_folder <= f <= to_folder and (not out or out[-1] != f):
            out.append(f)
        t += timedelta(hours=1)
    return out


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    """A timezone-aware UTC datetime."""
    return datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)
