"""Timestamp parsing, formatting and durations as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, 'T' or one space, time, optional fraction, optional
# 'Z' or numeric offset (with or without the colon).
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"
_NORMALISED_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]xxx"

# Epoch seconds accepted as instants: years 1 to 9999.
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799


def parse_utc_text(text: Column) -> Column:
    """Parse ISO date-time text to a UTC instant; anything else gives null.

    A 'Z' or numeric offset is honoured, no offset means UTC, fractions beyond
    the microsecond are cut, impossible dates give null.
    """
    s = F.trim(text)
    ok = s.rlike(ISO_DATETIME)
    s = F.regexp_replace(s, r"^(\d{4}-\d{2}-\d{2}) ", "$1T")
    s = F.regexp_replace(s, r"(\.\d{6})\d+", "$1")
    s = F.regexp_replace(s, r"Z$", "+00:00")
    s = F.regexp_replace(s, r"([+-]\d{2})(\d{2})$", "$1:$2")
    s = F.when(s.rlike(r"[+-]\d{2}:\d{2}$"), s).otherwise(F.concat(s, F.lit("+00:00")))
    return F.when(ok, F.try_to_timestamp(s, F.lit(_NORMALISED_PATTERN)))


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Epoch seconds (integer or fractional) to an instant; out of range gives null."""
    d = seconds.cast("decimal(20,6)")
    return F.when(d.between(_MIN_EPOCH, _MAX_EPOCH), F.timestamp_seconds(d))


def format_iso(ts: Column) -> Column:
    """UTC text ``yyyy-MM-ddTHH:mm:ss+0000``, the fraction cut off.

    The session time zone is UTC (see ``casebook.session.configure``), so the
    zone offset renders as ``+0000``.
    """
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ssZ")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional seconds (microsecond precision); null when either is null."""
    micros = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    return micros.cast("double") / F.lit(1_000_000.0)


def resolution_seconds(created: str = "created_at", resolved: str = "resolved_at") -> Column:
    """A ticket's resolution time in seconds; negative values are kept."""
    return seconds_between(F.col(created), F.col(resolved))
