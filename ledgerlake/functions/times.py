"""Timestamp parsing as Spark column expressions, independent of the session time zone.

All results are zone-less UTC ``timestamp_ntz`` values cut to whole seconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import WS, strip_ws

# The five accepted upload layouts (4-digit year; other parts 1 or 2 digits):
#   Y-M-D h:m:s (any white space between)   Y-M-DTh:m:s   Y-M-DTh:m:sZ
#   Y-M-DTh:m:s.f (1-6 fraction digits)      Y-M-D (midnight)
UPLOAD_TS_PATTERN = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    rf"(?:{WS}+([0-9]{{1,2}}):([0-9]{{1,2}}):([0-9]{{1,2}})"
    r"|[Tt]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(?:[Zz]|\.[0-9]{1,6})?)?\z"
)

# ISO-8601 date or date-time as the batch-insert services accept it, in the extended form
# (2025-12-01T09:00:00) or the basic one (20251201T090000); minutes and seconds may be missing.
# Groups: year, separator, month, day, hour, separator, minute, second, offset sign, hour, minute.
ISO_TS_PATTERN = (
    r"^([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})"
    r"(?:[Tt ]([0-9]{2})(?:(:?)([0-9]{2})(?:\6([0-9]{2})(?:[.,][0-9]{1,9})?)?)?"
    r"(?:[Zz]|([+-])([0-9]{2})(?::?([0-9]{2}))?)?)?\z"
)

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# First epoch second of year 1 and last one of year 9999.
_MIN_EPOCH, _MAX_EPOCH = -62135596800, 253402300799


def _make_ts(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    # Year 0 and second 60 are not real times, though the builder accepts them: map them to an
    # impossible month so the builder itself returns null.
    month = F.when((y.cast("int") >= 1) & (s.cast("int") <= 59), mo.cast("int")).otherwise(F.lit(13))
    return F.try_make_timestamp_ntz(y.cast("int"), month, d.cast("int"), h.cast("int"), mi.cast("int"), s.cast("int"))


def upload_timestamp_parts(s: Column) -> Column:
    """Digit groups of already-stripped text in an accepted layout (null when it is not one):
    year, month, day, then optionally hour, minute, second and a fraction (dropped)."""
    return F.when(s.rlike(UPLOAD_TS_PATTERN), F.regexp_extract_all(s, F.lit("[0-9]+"), 0))


def timestamp_from_parts(parts: Column) -> Column:
    """Whole-second timestamp from ``upload_timestamp_parts``; null when the date or time does not exist."""

    def part(i: int) -> Column:
        return F.coalesce(F.try_element_at(parts, F.lit(i)), F.lit("0"))

    return _make_ts(part(1), part(2), part(3), part(4), part(5), part(6))


def upload_timestamp_from_stripped(s: Column) -> Column:
    """Already-stripped upload timestamp text in one of the five layouts -> timestamp, else null."""
    return timestamp_from_parts(upload_timestamp_parts(s))


def parse_upload_timestamp(c: Column) -> Column:
    """Upload timestamp text in one of the five layouts -> whole-second timestamp, else null."""
    return upload_timestamp_from_stripped(strip_ws(c))


def parse_iso_timestamp(c: Column) -> Column:
    """ISO-8601 text, offsets allowed -> UTC whole-second timestamp, else null."""
    g = [F.regexp_extract(c, ISO_TS_PATTERN, i) for i in (1, 3, 4, 5, 7, 8, 9, 10, 11)]

    def num(x: Column) -> Column:
        return F.coalesce(F.nullif(x, F.lit("")), F.lit("0"))

    local = _make_ts(g[0], g[1], g[2], num(g[3]), num(g[4]), num(g[5]))
    sign = F.when(g[6] == F.lit("-"), F.lit(-1)).otherwise(F.lit(1))
    offset_min = sign * (num(g[7]).cast("int") * 60 + num(g[8]).cast("int"))
    utc = F.timestamp_add("MINUTE", -offset_min, local)
    ok = c.rlike(ISO_TS_PATTERN) & (num(g[7]).cast("int") <= 23) & (num(g[8]).cast("int") <= 59)
    return F.when(ok, utc)


def epoch_to_timestamp(c: Column) -> Column:
    """Epoch seconds (fraction dropped) -> UTC timestamp; null outside years 1-9999."""
    secs = F.floor(c)
    ok = ~F.isnan(c) & secs.between(_MIN_EPOCH, _MAX_EPOCH)
    return F.when(ok, F.timestamp_add("SECOND", secs.cast("bigint"), F.expr(_EPOCH)))


def truncate_to_second(c: Column) -> Column:
    """Drop any sub-second fraction, keeping the zone-less type."""
    return F.date_trunc("second", c).cast("timestamp_ntz")


def ntz_literal(value: dt.datetime | dt.date | str) -> Column:
    """A zone-less timestamp literal, independent of the session and process time zones."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat()
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")
