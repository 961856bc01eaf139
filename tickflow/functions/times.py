"""Strict ISO-8601 instants, floored to milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss[.f{1,9}](Z|+HH:MM|-HH:MM), hours 00-23, minutes and seconds 00-59.
INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
)


_DAY_MILLIS = 86_400_000


def parse_instant(text: Column) -> Column:
    """ISO instant text to a TIMESTAMP floored to whole milliseconds, else null.

    The pattern rejects what Spark's cast would otherwise accept (bare dates,
    missing zone, a space separator, lower-case ``t``/``z``); the cast then
    rejects dates that do not exist, such as February 30.
    """
    return F.when(
        text.rlike(INSTANT_PATTERN),
        F.date_trunc("millisecond", text.try_cast("timestamp")),
    )


def epoch_millis_to_instant(millis: Column) -> Column:
    """BIGINT epoch milliseconds to a TIMESTAMP, null outside the years 1 to 9999."""
    return F.when(millis.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(millis))


def iso_millis_text(ts: Column, zone_suffix: str = "Z") -> Column:
    """TIMESTAMP to UTC ``yyyy-MM-ddTHH:mm:ss.SSS`` text followed by ``zone_suffix``.

    The instant is rendered in UTC whatever the session time zone is.
    """
    millis = F.unix_millis(ts)
    day_millis = F.pmod(millis, F.lit(_DAY_MILLIS))

    def digits(value: Column, size: int) -> Column:
        return F.lpad(F.floor(value).cast("string"), size, "0")

    clock = [digits(day_millis / 3_600_000, 2), digits(day_millis / 60_000 % 60, 2), digits(day_millis / 1000 % 60, 2)]
    text = F.concat_ws("T", utc_date(ts).cast("string"), F.concat_ws(":", *clock))
    return F.when(ts.isNotNull(), F.concat(text, F.lit("."), digits(day_millis % 1000, 3), F.lit(zone_suffix)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_millis(ts) / _DAY_MILLIS).cast("int"))


def instant(text: str) -> Column:
    """A TIMESTAMP literal from ISO text that carries its own zone."""
    return F.lit(text).cast("timestamp")
