"""Date and instant expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 UTC instant text: date, 'T', time, optional fraction, optional 'Z'.
_ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z?$"
# Any ISO-8601 instant, with a 'Z', a numeric offset or no zone (then UTC).
_ISO_ANY = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """A calendar date, or null when the parts are not a real date in years 1..9999."""
    ok = year.between(1, 9999) & month.between(1, 12) & day.between(1, 31)
    return F.when(ok, F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date"))


def parse_utc_instant(text: Column) -> Column:
    """ISO UTC instant text ('YYYY-MM-DDTHH:MM:SS[.f][Z]') as a timestamp.

    Text that is not a real instant, such as February 31, gives null. The
    text is read as UTC whatever the session time zone.
    """
    explicit = F.concat(F.regexp_replace(text, "Z$", ""), F.lit("+00:00"))
    return F.when(text.rlike(_ISO_INSTANT), F.try_to_timestamp(explicit))


def parse_instant(text: Column) -> Column:
    """Any ISO-8601 instant text as a timestamp; text without a zone is UTC."""
    has_zone = text.rlike(r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")
    explicit = F.when(has_zone, F.regexp_replace(text, "Z$", "+00:00")).otherwise(F.concat(text, F.lit("+00:00")))
    return F.when(text.rlike(_ISO_ANY), F.try_to_timestamp(explicit))


def _utc_wall_clock(ts: Column) -> Column:
    """The timestamp shifted so that formatting in the session zone shows UTC time."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def iso_utc_seconds(ts: Column) -> Column:
    """A timestamp as 'YYYY-MM-DDTHH:MM:SSZ' in UTC, whatever the session zone."""
    return F.date_format(_utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def iso_offset_text(ts: Column) -> Column:
    """A timestamp as ISO-8601 UTC text with a numeric offset.

    Fractional seconds appear only when non-zero, as in
    '2026-07-01T01:00:00+00:00' and '2026-07-01T01:00:00.250000+00:00'.
    """
    utc = _utc_wall_clock(ts)
    whole = F.concat(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))
    fraction = F.concat(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
    return F.when(F.date_format(utc, "SSSSSS") == "000000", whole).otherwise(fraction)
