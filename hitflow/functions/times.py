"""Time columns: epoch-aligned windows, days, hours and payload times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_SECONDS = 300


def window_start(ts: Column, seconds: int = WINDOW_SECONDS) -> Column:
    """Start of the epoch-aligned tumbling window [start, start + size)."""
    micros = F.unix_micros(ts)
    size = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, size))


def window_end(ts: Column, seconds: int = WINDOW_SECONDS) -> Column:
    """End (exclusive) of the tumbling window holding ``ts``."""
    return F.timestamp_micros(F.unix_micros(window_start(ts, seconds)) + F.lit(seconds * 1_000_000))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp (independent of the session zone)."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return window_start(ts, 3600)


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since 1970-01-01 UTC."""
    return F.unix_millis(ts)


# Latest millisecond that a timestamp in microseconds can hold.
_MAX_EPOCH_MILLIS = 9223372036854775

_APACHE = r"^[0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"
_EPOCH_MILLIS = r"^[0-9]{1,16}\z"
_ISO_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"


def parse_event_time(text: Column) -> Column:
    """The payload's text time as a UTC instant, or NULL.

    Accepted forms, matched against the whole text: Apache
    ``dd/Mon/yyyy:HH:mm:ss +hhmm``, epoch milliseconds (1 to 16 digits) and
    ISO ``yyyy-MM-ddTHH:mm:ss[.f{1,6}]Z``. Impossible dates give NULL.
    """
    millis = text.try_cast("bigint")
    return (
        F.when(text.rlike(_APACHE),
               F.try_to_timestamp(text, F.lit("dd/MMM/yyyy:HH:mm:ss Z")))
        .when(text.rlike(_EPOCH_MILLIS) & (millis <= F.lit(_MAX_EPOCH_MILLIS)),
              F.timestamp_millis(millis))
        .when(text.rlike(_ISO_UTC), text.try_cast("timestamp"))
    )
