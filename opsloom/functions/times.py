"""Timestamp parsing, conversion and formatting.

Timestamps are `timestamp_ntz` values in UTC unless their name says otherwise. Spark's `date_format`
and `timestampdiff` convert through the session time zone and shift timestamps that fall in a
daylight saving gap, so they are avoided here.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsloom.functions.numbers import floor_div

SYDNEY = "Australia/Sydney"
HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

# Finance systems write a change time as 27 characters of local time and up to 34 of UTC offset.
# An empty change time represents 1900-01-01.
_LOCAL_PART_END = 27
_OFFSET_PART_END = 34
_EMPTY_CHANGE_TIME = datetime(1900, 1, 1)

_EPOCH = datetime(1970, 1, 1)
_REFERENCE_MONDAY = datetime(1970, 1, 5)
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_TIME_OF_DAY_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_STORED_TIME_PATTERN = (
    rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}} {_TIME_OF_DAY_PATTERN}\z"
)
_DISPLAY_TIME_PATTERN = (
    rf"\A([0-9]{{2}})-([0-9]{{2}})-({_YEAR_PATTERN}) ({_TIME_OF_DAY_PATTERN})\z"
)
_STAGED_TIME_PATTERN = (
    rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}[T ]{_TIME_OF_DAY_PATTERN}(\.[0-9]+)?Z?\z"
)


def to_naive_utc(moment: date) -> datetime:
    """Convert to a naive UTC datetime. Dates become midnight; naive datetimes are assumed UTC."""
    if not isinstance(moment, datetime):
        return datetime.combine(moment, time())
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def time_literal(moment: date) -> Column:
    """Return `moment` as a `timestamp_ntz` literal."""
    return F.lit(to_naive_utc(moment).isoformat()).cast("timestamp_ntz")


def duration_to_millis(duration: timedelta) -> int:
    """Convert `duration` to milliseconds."""
    return duration // timedelta(milliseconds=1)


def epoch_millis(moment: date) -> int:
    """Convert `moment` to epoch milliseconds."""
    return duration_to_millis(to_naive_utc(moment) - _EPOCH)


def shift_month(day: date, months: int) -> date:
    """Add `months` to `day` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_range(first: date, last: date) -> list[date]:
    """Return the first day of each month from `first` to `last`, inclusive."""
    num_months = (last.year - first.year) * 12 + last.month - first.month + 1
    return [shift_month(first, offset) for offset in range(num_months)]


def report_month_bounds(run_at: datetime, months_ago: int = 1) -> tuple[date, date]:
    """Return the start (inclusive) and end (exclusive) dates of a run's UTC reporting month."""
    start = shift_month(to_naive_utc(run_at), -months_ago)
    return start, shift_month(start, 1)


def millis_to_time(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC timestamp."""
    return F.timestamp_add("MILLISECOND", epoch_ms, time_literal(_EPOCH))


def millis_to_day(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(epoch_ms, DAY_MS).cast("int"))


def millis_to_month(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to the first day of the UTC month."""
    return F.trunc(millis_to_day(epoch_ms), "month")


def day_to_millis(day: Column) -> Column:
    """Convert a date to epoch milliseconds at midnight UTC."""
    return F.unix_date(day).cast("long") * DAY_MS


def time_to_micros(moment: Column) -> Column:
    """Convert a UTC timestamp to epoch microseconds."""
    return ((moment - time_literal(_EPOCH)).cast("decimal(20,6)") * 1_000_000).cast(
        "long"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, truncating any fraction."""
    return (end - start).cast("long")


def time_bucket(moment: Column, width: timedelta) -> Column:
    """Return the index, counted from the epoch, of the `width`-sized bucket containing `moment`."""
    return floor_div(time_to_micros(moment), width // timedelta(microseconds=1))


def utc_to_local(moment: Column, zone: str = SYDNEY) -> Column:
    """Convert a UTC timestamp to local time in `zone`, accounting for daylight saving."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), moment)


def local_day(moment: Column, zone: str = SYDNEY) -> Column:
    """Convert a UTC timestamp to the local date in `zone`."""
    return utc_to_local(moment, zone).cast("date")


def business_seconds(
    start: Column, end: Column, zone: str = SYDNEY, hours: tuple[int, int] = (9, 17)
) -> Column:
    """Count seconds between two UTC timestamps within local business `hours`, Monday to Friday."""
    open_secs = hours[0] * 3600
    workday_secs = (hours[1] - hours[0]) * 3600

    def cumulative_business_seconds(moment: Column) -> Column:
        elapsed = seconds_between(
            time_literal(_REFERENCE_MONDAY), utc_to_local(moment, zone)
        )
        days = floor_div(elapsed, 86_400)
        day_secs = F.least(
            F.greatest(elapsed - days * 86_400 - open_secs, F.lit(0)),
            F.lit(workday_secs),
        )
        week_secs = F.least(
            F.pmod(days, F.lit(7)) * workday_secs + day_secs, F.lit(5 * workday_secs)
        )
        return floor_div(days, 7) * (5 * workday_secs) + week_secs

    return cumulative_business_seconds(end) - cumulative_business_seconds(start)


def parse_stored_time(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as a timestamp; null for other formats and invalid dates."""
    return F.when(text.rlike(_STORED_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_display_date(text: Column) -> Column:
    """Parse `dd-MM-yyyy HH:mm:ss` as a date; null for other formats and invalid dates."""
    reordered = F.regexp_replace(text, _DISPLAY_TIME_PATTERN, "$3-$2-$1 $4")
    return F.when(
        text.rlike(_DISPLAY_TIME_PATTERN),
        reordered.try_cast("timestamp_ntz").cast("date"),
    )


def parse_load_time(text: Column) -> Column:
    """Parse a staging timestamp (`T` or space, optional fraction and `Z`); null if invalid."""
    return F.when(text.rlike(_STAGED_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_change_time(text: Column) -> Column:
    """Parse a finance change time's local part to the nearest microsecond; null if invalid."""
    local_part = F.substring(text, 1, _LOCAL_PART_END)
    round_up = F.substring(text, _LOCAL_PART_END, 1).between("5", "9").cast("int")
    rounded = F.timestamp_add("MICROSECOND", round_up, parse_load_time(local_part))
    return F.when(text == "", time_literal(_EMPTY_CHANGE_TIME)).otherwise(rounded)


def change_time_offset(text: Column) -> Column:
    """Extract a finance change time's raw UTC offset, which may be empty and is never applied."""
    return F.substring(text, _LOCAL_PART_END + 1, _OFFSET_PART_END)


def format_micros(moment: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss.SSSSSS`."""
    text = moment.cast("string")
    return F.concat(
        F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0")
    )


def format_month_first(moment: Column) -> Column:
    """Format a timestamp as `MM/dd/yyyy HH:mm:ss`."""
    return F.regexp_replace(
        moment.cast("string"), r"^(.+)-(..)-(..) (.{8}).*", "$2/$3/$1 $4"
    )


def format_duration(seconds: Column) -> Column:
    """Format whole seconds as `1d 2h 0m 4s`, always with all four units and no padding."""
    parts = (
        floor_div(seconds, 86_400),
        floor_div(seconds, 3600) % 24,
        floor_div(seconds, 60) % 60,
    )
    return F.when(
        seconds.isNotNull(), F.format_string("%dd %dh %dm %ds", *parts, seconds % 60)
    )
