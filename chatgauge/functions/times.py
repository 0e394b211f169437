"""UTC time arithmetic. All calculations are epoch-based and independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_replace,
    replace,
    struct,
    timestamp_micros,
    timestamp_seconds,
    to_csv,
    unix_micros,
    unix_seconds,
    upper,
    when,
)

from chatgauge.functions.common import ColumnOrName, as_column

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_CANONICAL_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?Z\z"
# Groups: year, month, day, hour, minute, second, fraction and zone, with or without separators.
_ISO_TIMESTAMP_PATTERN = r"^(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"


def floor_timestamp(timestamp: ColumnOrName, seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window of length ``seconds``."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def add_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    """Add ``seconds`` to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds between two window boundaries."""
    return unix_seconds(end) - unix_seconds(start)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def format_utc_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``HH:MM:SS`` in UTC."""
    return to_csv(struct(timestamp), {"timestampFormat": "HH:mm:ss", "timeZone": "UTC"})


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with microsecond precision. Defaults to UTC and returns null for invalid input.

    Format variants are normalized before casting. A plain cast would accept a bare year or a time without a date,
    and would default to the session time zone.
    """
    text = as_column(text)
    with_separators = regexp_replace(
        upper(text), _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$7 $8"
    )
    with_defaults = regexp_replace(
        replace(with_separators, lit(":."), lit(":00.")), " $", "Z"
    )
    normalized = when(text.rlike(_CANONICAL_TIMESTAMP_PATTERN), text).when(
        upper(text).rlike(_ISO_TIMESTAMP_PATTERN), with_defaults
    )
    return normalized.try_cast("timestamp")
