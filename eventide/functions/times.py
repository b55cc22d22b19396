"""Parsing and converting event times.  All results are UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NS_PER_US = 1000
NS_PER_SECOND = 1_000_000_000
NS_PER_MINUTE = 60 * NS_PER_SECOND
NS_PER_HOUR = 60 * NS_PER_MINUTE
NS_PER_DAY = 24 * NS_PER_HOUR

_SPACE_FORM = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"
_ISO_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"


def parse_event_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss.SSS' or 'yyyy-MM-ddTHH:mm:ss.SSSZ' as a UTC timestamp.

    Null, empty or any other text gives null; nothing raises.
    """
    space = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSS"))
    iso = F.try_to_timestamp(F.regexp_replace(text, "Z$", ""), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS"))
    return (F.when(text.rlike(_SPACE_FORM), space)
            .when(text.rlike(_ISO_FORM), iso))


def parse_pattern(text: Column, pattern: str) -> Column:
    """Text in a datetime pattern, read in the (UTC) session zone; null if it does not parse."""
    return F.try_to_timestamp(text, F.lit(pattern))


def floor_div(value: Column, width: int) -> Column:
    """Whole number of times ``width`` goes into an integer, rounded down, without passing through a double."""
    width = F.lit(width).cast("long")
    return F.call_function("div", value - F.pmod(value, width), width)


def ns_to_timestamp(ns: Column) -> Column:
    """Epoch nanoseconds to a timestamp, truncating below the microsecond."""
    return F.timestamp_micros(floor_div(ns, NS_PER_US))


def floor_ns(ns: Column, width_ns: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_ns`` holding ``ns``, in exact integer arithmetic."""
    return (ns - F.pmod(ns, F.lit(width_ns).cast("long"))).cast("long")


def floor_timestamp(ts: Column, width_us: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_us`` microseconds holding ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us).cast("long")))
