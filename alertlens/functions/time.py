"""Alert times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 UTC as the alert source writes it, with an optional 1-6 digit fraction.
ISO_UTC = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?Z\\z"


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 UTC text to a timestamp; any other text or null gives null."""
    return F.when(text.rlike(ISO_UTC), text.try_cast("timestamp"))


def format_iso_utc(ts: Column, fraction_digits: int = 6) -> Column:
    """Timestamp to ISO-8601 UTC text (the session time zone is UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss." + "S" * fraction_digits + "'Z'")


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def bucket_start(ts: Column, width_seconds: int) -> Column:
    """Start of the fixed-width bucket, aligned to 1970-01-01T00:00Z, holding ts."""
    micros = F.lit(width_seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / micros) * micros)
