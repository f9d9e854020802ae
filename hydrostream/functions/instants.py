"""Strict ISO-8601 UTC instants: parsing and formatting.

Measurement times travel as text such as ``2026-03-04T10:15:00.123Z``.  Only
that exact shape is accepted: upper-case ``T`` and ``Z``, an optional dot with
1 to 9 fraction digits, a real calendar date and hours 00 to 23.  Times are
kept to whole milliseconds, cut toward the past.  Formatting writes three
fraction digits, or none when they are all zero.  Both assume a UTC session
(``hydrostream.configure_session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?Z\z"

EPOCH_TEXT = "1970-01-01T00:00:00Z"



def whole_seconds(text: Column) -> Column:
    """The text's first 19 characters parsed strictly, or null."""
    return _whole_seconds(text)


def valid_from(text: Column, secs: Column) -> Column:
    """Whether ``text`` is a strict instant naming a real time, given ``secs = whole_seconds(text)``."""
    return F.coalesce(text.rlike(ISO_INSTANT) & secs.isNotNull(), F.lit(False))


def parse_from(text: Column, secs: Column) -> Column:
    """The instant cut to milliseconds, null when not valid, given ``secs = whole_seconds(text)``."""
    millis = F.rpad(F.regexp_extract(text, r"[.]([0-9]{1,3})", 1), 3, "0").cast("bigint")
    return F.when(valid_from(text, secs), F.timestamp_millis(F.unix_millis(secs) + millis))


def _whole_seconds(text: Column) -> Column:
    # The strict datetime parser rejects 30 February, hour 24 and second 60.
    return F.try_to_timestamp(F.substring(text, 1, 19),
                              F.lit("yyyy-MM-dd'T'HH:mm:ss"))



def format_instant(ts: Column) -> Column:
    """ISO-8601 UTC text with three fraction digits, none when they are zero."""
    return F.regexp_replace(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"), r"[.]000Z$", "Z")


def epoch() -> Column:
    return F.timestamp_millis(F.lit(0))
