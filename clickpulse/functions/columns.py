"""Reusable column expressions.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation and works the same on a static or a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: str | Column) -> Column:
    """Parse a log time stamp to a UTC timestamp, independent of the session zone.

    The first form that parses wins: ``yyyy-MM-dd HH:mm:ss`` (UTC),
    ``dd/MMM/yyyy:HH:mm:ss Z`` (with its offset), ISO ``yyyy-MM-ddTHH:mm:ss.SSSZ``,
    and all digits as epoch seconds. Anything else gives NULL.
    """
    s = col_(c)
    plain = F.try_to_timestamp(F.concat(s, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    clf = F.try_to_timestamp(s, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    iso = F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))
    # A timestamp counts microseconds in 64 bits; later seconds have none.
    seconds = F.when(s.rlike(r"^[0-9]+$"), s.try_cast("bigint"))
    epoch = F.when(seconds <= (1 << 63) // 1_000_000 - 1, F.timestamp_seconds(seconds))
    return F.coalesce(plain, clf, iso, epoch)


def blank_to_null(c: str | Column) -> Column:
    """NULL when NULL or blank after trimming, else the value unchanged."""
    s = col_(c)
    return F.when(F.trim(s) != "", s)


def union_int(c: str | Column) -> Column:
    """An int union: the number member, else the text member when it is all digits."""
    u = col_(c)
    text = u.getField("member0")
    return F.coalesce(u.getField("member1"),
                      F.when(text.rlike(r"^[0-9]+$"), text.try_cast("int")))


def union_double_or_zero(c: str | Column) -> Column:
    """A double union: the number member, else the text member as a number, else 0.0."""
    u = col_(c)
    return F.coalesce(u.getField("member1"), u.getField("member0").try_cast("double"),
                      F.lit(0.0))


def union_text(c: str | Column) -> Column:
    """A union as text: the number member written out, else the text member."""
    u = col_(c)
    return F.coalesce(u.getField("member1").cast("string"), u.getField("member0"))


def query_value(c: str | Column, key: str) -> Column:
    """Raw text after ``key=`` up to ``&`` or the end; NULL when ``key=`` is absent."""
    s = col_(c)
    return F.when(F.instr(s, f"{key}=") > 0,
                  F.regexp_extract(s, f"{key}=([^&]*)", 1))


def percent_text(numerator: Column, denominator: Column) -> Column:
    """``100 * n / d`` rounded to 2 places, written with two decimals and ``%``.

    NULL when the divisor is 0 or NULL.
    """
    ratio = F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))
    return F.when(denominator != 0,
                  F.concat(F.round(ratio, 2).cast("decimal(20,2)").cast("string"), F.lit("%")))


def normalize_state(c: str | Column) -> Column:
    """Page state for modelling: NULL to '', trimmed, lower case, cut at the first
    ``?``, one trailing ``/`` removed except on the root ``/``."""
    s = F.substring_index(F.lower(F.trim(F.coalesce(col_(c), F.lit("")))), "?", 1)
    return F.when((s != "/") & s.endswith("/"), s.substr(F.lit(1), F.length(s) - 1)).otherwise(s)


# Tokens that mean "no user" in the log's user cookie.
ANONYMOUS_USER_TOKENS = ["", "0", "-1", "None", "none", "NULL", "null", "NaN", "nan"]


def is_anonymous_user(c: str | Column) -> Column:
    """True when a log user id is NULL or, trimmed, one of the no-user tokens."""
    s = col_(c)
    return s.isNull() | F.trim(s).isin(ANONYMOUS_USER_TOKENS)


def unmatched_key() -> Column:
    """A short join key for session events without one: it matches no id and spreads the rows, also those of one session."""
    return F.concat(F.lit("\u0000"), F.pmod(F.xxhash64("session_id", "event_time"), F.lit(65_536)).cast("string"))


def micros_to_ts(c: str | Column) -> Column:
    """Epoch microseconds to a timestamp."""
    return F.timestamp_micros(col_(c))


def millis_to_ts(c: str | Column) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(col_(c))


def money(c: str | Column) -> Column:
    """Money text such as ``12.50`` to decimal(10,2); NULL when not a number."""
    return col_(c).try_cast("decimal(10,2)")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = 6371.0) -> Column:
    """Great-circle distance in km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_km) * F.atan2(F.sqrt(a), F.sqrt(1 - a))
