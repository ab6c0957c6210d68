"""Time arithmetic that gives the same answer in every session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    isnotnull,
    struct,
    timestamp_seconds,
    to_csv,
    unix_micros,
    unix_seconds,
    when,
)

from clickweir.functions.sql_text import literal, matches_sql

# Business days, load windows and daily reports follow Hong Kong time.
LOCAL_OFFSET = timedelta(hours=8)
LOCAL_ZONE = timezone(LOCAL_OFFSET)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
SECOND_PATTERN = DATE_PATTERN + r" \d\d:\d\d:\d\d"
MILLISECOND_PATTERN = SECOND_PATTERN + r"\.\d{3}"
_ISO_PATTERN = DATE_PATTERN + r"[T ]\d\d:\d\d:\d\d(\.\d+)?"
_ISO_ZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def micros(span: timedelta) -> int:
    """The length of a span in microseconds."""
    return span // timedelta(microseconds=1)


def local_midnight(now: datetime) -> datetime:
    """The start of the local day that holds ``now``, which must carry a time zone."""
    if now.tzinfo is None:
        raise ValueError(f"{now} has no time zone")
    return now.astimezone(LOCAL_ZONE).replace(hour=0, minute=0, second=0, microsecond=0)


def time_bucket(
    time: Column | str, width: timedelta, offset: timedelta = timedelta()
) -> Column:
    """The number of the slot that holds the time, counted from the epoch at a UTC offset."""
    seconds = unix_seconds(time) + int(offset.total_seconds())
    return floor(seconds / int(width.total_seconds()))


def bucket_start(
    time: Column | str, width: timedelta, offset: timedelta = timedelta()
) -> Column:
    """The instant at which the time's slot starts."""
    seconds = time_bucket(time, width, offset) * int(width.total_seconds())
    return timestamp_seconds(seconds - int(offset.total_seconds()))


def truncate_to_second(time: Column | str) -> Column:
    """The time without its fraction of a second."""
    return timestamp_seconds(unix_seconds(time))


def utc_date(time: Column | str) -> Column:
    """The UTC date of an instant."""
    return date_from_unix_date(time_bucket(time, DAY).cast("int"))


def local_date(time: Column | str) -> Column:
    """The local date of an instant."""
    return date_from_unix_date(time_bucket(time, DAY, LOCAL_OFFSET).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from start to end."""
    return unix_micros(end) - unix_micros(start)


def format_utc(time: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss.SSS") -> Column:
    """Format an instant in UTC; ``date_format`` would use the session's zone."""
    text = to_csv(struct(time), {"timestampFormat": pattern, "timeZone": "UTC"})
    return when(isnotnull(time), text)


def parse_date_sql(text: str) -> str:
    """The date written ``yyyy-MM-dd``; null for any other text or an impossible date."""
    return f"if({matches_sql(text, DATE_PATTERN)}, try_cast({text} AS date), NULL)"


def parse_time_sql(text: str, form: str, zone: timezone = timezone.utc) -> str:
    """The instant that text of the given form names in a zone; null unless it is a real time."""
    zoned = f"concat({text}, ' ', {literal(str(zone))})"
    return f"if({matches_sql(text, form)}, try_cast({zoned} AS timestamp), NULL)"


def parse_iso_time_sql(text: str) -> str:
    """The instant of an ISO 8601 time, taken as UTC if it names no zone."""
    has_zone = matches_sql(text, _ISO_PATTERN + _ISO_ZONE_PATTERN)
    return f"if({has_zone}, try_cast({text} AS timestamp), {parse_time_sql(text, _ISO_PATTERN)})"
