"""Time expressions over epoch seconds, independent of the session and system time zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vehiclepaths.defaults import DAY_S, HOUR_S, LOCAL_ZONE, MICROS_PER_S

# An RFC 1123 date such as "Mon, 4 Nov 2024 07:54:12 GMT". The capture group excludes the weekday,
# which Spark can format but not parse.
_HTTP_DATE = (
    r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), "
    r"(\d{1,2} [A-Z][a-z]{2} \d{4} \d\d:\d\d:\d\d (?:GMT|[+-]\d{4}))\z"
)
_ISO_DATE = r"\A\d{4}-\d\d-\d\d\z"

# Timestamps are 64-bit microsecond counts. Reserve a one-day margin for time zone conversion.
_TIMESTAMP_RANGE_S = 2**63 // MICROS_PER_S - DAY_S


def fits_timestamp(seconds: Column) -> Column:
    """Check whether epoch seconds are in timestamp range (about +/-292,000 years). False for null."""
    return seconds.between(-_TIMESTAMP_RANGE_S, _TIMESTAMP_RANGE_S).eqNullSafe(True)


def bucket(seconds: Column, width_s: int) -> Column:
    """Return the index of the `width_s`-second time bucket, counted from the epoch."""
    return F.floor(seconds / width_s)


def bucket_start(seconds: Column, width_s: int) -> Column:
    return bucket(seconds, width_s) * width_s


def epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the epoch."""
    return bucket(F.unix_seconds(timestamp), HOUR_S)


def utc_date(seconds: Column) -> Column:
    return F.date_from_unix_date(bucket(seconds, DAY_S).cast("int"))


def wall_clock_seconds(seconds: Column, zone: str = LOCAL_ZONE) -> Column:
    """Shift epoch seconds by the time zone's UTC offset at that instant."""
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(seconds), zone))


def format_wall_clock(wall_clock_s: Column) -> Column:
    """Format the result of `wall_clock_seconds` as yyyy-MM-dd HH:mm:ss."""
    return F.timestamp_add(
        "SECOND", wall_clock_s, F.lit("1970-01-01").cast("timestamp_ntz")
    ).cast("string")


def local_date(seconds: Column, zone: str = LOCAL_ZONE) -> Column:
    return utc_date(wall_clock_seconds(seconds, zone))


def local_hour(
    seconds: Column, zone: str = LOCAL_ZONE, bucket_hours: int = 1
) -> Column:
    """Return the local hour of the day, rounded down to a multiple of `bucket_hours`."""
    second_of_day = F.pmod(wall_clock_seconds(seconds, zone), F.lit(DAY_S))
    return (bucket(second_of_day, bucket_hours * HOUR_S) * bucket_hours).cast("int")


def is_weekend(seconds: Column, zone: str = LOCAL_ZONE) -> Column:
    return F.weekday(local_date(seconds, zone)) >= 5


def parse_http_date(header: Column) -> Column:
    """Parse an RFC 1123 date into epoch seconds, returning null for invalid input."""
    text = F.replace(
        F.regexp_extract(header, _HTTP_DATE, 1), F.lit("GMT"), F.lit("+0000")
    )
    return F.unix_seconds(F.try_to_timestamp(text, F.lit("d MMM yyyy HH:mm:ss Z")))


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null for invalid input."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def report_epoch_seconds(response_s: Column, age_s: Column) -> Column:
    """Return a report's event time in epoch seconds, truncating its age toward zero. Null on overflow."""
    return F.try_subtract(response_s, age_s.try_cast("bigint"))


def report_timestamp(response_ts: Column, age_s: Column) -> Column:
    """Return a report's event timestamp, keeping its fractional age to microsecond precision."""
    return F.timestamp_micros(
        F.try_subtract(F.unix_micros(response_ts), to_micros(age_s))
    )


def to_micros(seconds: Column) -> Column:
    """Convert seconds to microseconds, returning null on overflow.

    Whole seconds are scaled as integers because a double would lose precision on large values.
    """
    whole_s = seconds.try_cast("bigint")
    return F.try_add(
        F.try_multiply(whole_s, F.lit(MICROS_PER_S)),
        F.round((seconds - whole_s) * MICROS_PER_S).cast("int"),
    )
