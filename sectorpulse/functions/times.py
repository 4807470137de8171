"""Arithmetic on UTC timestamps stored as `timestamp_ntz`.

`date_trunc`, `date_format` and `timestampdiff` convert through the session time zone and give wrong results around
DST transitions, so this module uses interval arithmetic instead.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    regexp_extract,
    rpad,
    split,
    translate,
    unix_micros,
)

from sectorpulse.functions.columns import ColumnOrName, to_column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

NULL_DAY_PARTITION = "none"

# Periods are indexed from a Monday at midnight that predates all data.
_ORIGIN = datetime(1, 1, 1)
_UNIX_EPOCH = datetime(1970, 1, 1)


def moment(value: datetime | None) -> Column:
    """Return a timestamp literal. A naive `value` is treated as UTC. None gives null, which matches no row."""
    if value is not None and value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(None if value is None else value.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to a UTC `timestamp_ntz`."""
    return moment(_UNIX_EPOCH) + lit(MICROSECOND) * unix_micros(timestamp)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return call_function("div", to_column(end) - to_column(start), lit(MICROSECOND))


def period_index(time: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the fixed-length period (such as a minute, hour or week) that contains `time`."""
    return call_function("div", to_column(time) - moment(_ORIGIN), lit(duration))


def period_start(index: ColumnOrName, duration: timedelta) -> Column:
    """Return the start timestamp of a period, given its index from `period_index`."""
    return moment(_ORIGIN) + lit(duration) * to_column(index)


def floor_to_period(time: ColumnOrName, duration: timedelta) -> Column:
    return period_start(period_index(time, duration), duration)


def day_partition(time: ColumnOrName) -> Column:
    """Return the row's day partition value: the date as YYYY-MM-DD, or 'none' for null."""
    return coalesce(
        to_column(time).cast("date").cast("string"), lit(NULL_DAY_PARTITION)
    )


def shift_day_partitions(
    partitions: Iterable[str], day_offsets: Iterable[int]
) -> set[str]:
    """Shift every day partition value by each of `day_offsets`, dropping dates outside the supported range."""
    ordinals = [date.fromisoformat(partition).toordinal() for partition in partitions]
    shifted = {ordinal + offset for offset in day_offsets for ordinal in ordinals}
    return {
        str(date.fromordinal(ordinal))
        for ordinal in shifted
        if 1 <= ordinal <= date.max.toordinal()
    }


def date_range_partition(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the partition value for a time range: its start and end dates joined by an underscore."""
    return concat_ws("_", day_partition(start), day_partition(end))


def find_overlapping_partitions(
    range_partitions: Iterable[str], days: set[str]
) -> list[str]:
    """Return the date range partitions that contain any of `days`."""
    date_ranges = (
        partition_value.partition("_") for partition_value in range_partitions
    )
    return [
        f"{start}_{end}"
        for start, _, end in date_ranges
        if any(start <= day <= end for day in days)
    ]


_ISO_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A((?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T{_ISO_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:\.[0-9]{{1,6}})?)"
    rf"(?:(?<=\.[0-9]{{6}})[0-9]+)?(?:Z|([+-]{_ISO_HOUR_MINUTE_PATTERN}))?\z"
)


def parse_iso(text: ColumnOrName) -> Column:
    """Parse YYYY-MM-DDThh:mm:ss with an optional fraction and offset as a UTC timestamp, or return null if invalid.

    A missing offset means UTC. Fractional seconds are truncated to microseconds.
    """
    local_time = regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    offset = nullif(regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 2), lit(""))
    return local_time - coalesce(offset, lit("00:00")).cast("interval hour to minute")


def format_iso(time: ColumnOrName, suffix: str = "") -> Column:
    """Format a timestamp as YYYY-MM-DDThh:mm:ss, followed by a six-digit fraction (if non-zero) and `suffix`."""
    parts = split(translate(to_column(time).cast("string"), " ", "T"), r"\.")
    fraction = concat(lit("."), rpad(get(parts, 1), 6, "0"))
    return concat(get(parts, 0), coalesce(fraction, lit("")), lit(suffix))
