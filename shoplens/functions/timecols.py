"""Time expressions on UTC instants, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Log dates: 'yyyy-MM-dd HH:mm:ss' with an optional '.' and 1 to 6 fraction digits.
LOG_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_floor(ts: Column | str) -> Column:
    """The instant truncated to its UTC minute."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_MINUTE)))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of the instant in UTC."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR))
    return F.pmod(hours, F.lit(24)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of the instant in UTC."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def epoch_decimal_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds (decimal, exact) to an instant rounded to the microsecond;
    null when it is out of range."""
    exact = _col(seconds).try_cast("decimal(38,9)")
    micros = F.round(F.try_multiply(exact, F.lit(MICROS_PER_SECOND)), 0)
    return F.timestamp_micros(micros.try_cast("bigint"))


def timestamp_to_epoch_decimal(ts: Column | str) -> Column:
    """Instant to epoch seconds as ``decimal(20,6)``, exact to the microsecond.

    Written by ``to_json`` as a plain JSON number such as ``1710720814.484711``.
    """
    return (F.unix_micros(_col(ts)).cast("decimal(20,0)") / F.lit(MICROS_PER_SECOND)).cast(
        "decimal(20,6)"
    )


def parse_log_timestamp(text: Column | str) -> Column:
    """Strict parse of a log date, read as UTC; null unless well-formed and a
    real calendar instant.  The pattern fixes the shape; the cast (with an
    explicit 'Z' zone) checks the calendar and ignores the session zone."""
    s = _col(text)
    return F.when(s.rlike(LOG_TIMESTAMP_PATTERN), F.concat(s, F.lit("Z")).try_cast("timestamp"))


def as_utc(moment: datetime) -> datetime:
    """A naive datetime is read as UTC; an aware one is converted to UTC."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def epoch_micros(moment: datetime) -> int:
    delta = as_utc(moment) - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def instant(moment: datetime) -> Column:
    """A literal instant; naive datetimes are UTC, whatever the session zone."""
    return F.timestamp_micros(F.lit(epoch_micros(moment)))


def utc_midnight(day: date) -> Column:
    """Midnight UTC at the start of ``day``."""
    return instant(datetime(day.year, day.month, day.day))


def utc_wall_clock(ts: Column | str) -> Column:
    """The instant as a zone-less UTC wall-clock time, for formatting."""
    local = _col(ts).cast("timestamp_ntz")
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), local)


def time_labels(ts: Column | str) -> list[Column]:
    """Minute, month and year labels of an instant, as the dashboard prints
    them: ``yyyy-MM-dd HH:mm:00``, ``yyyy-MM`` and ``yyyy`` (UTC)."""
    wall = utc_wall_clock(ts)
    return [
        F.date_format(wall, "yyyy-MM-dd HH:mm:00").alias("minute_label"),
        F.date_format(wall, "yyyy-MM").alias("month_label"),
        F.date_format(wall, "yyyy").alias("year_label"),
    ]
