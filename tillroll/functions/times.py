"""UTC time arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, to_column

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"
)
_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def floor_ms(epoch_ms: ColumnOrName, size_ms: int) -> Column:
    return to_column(epoch_ms) - F.pmod(epoch_ms, F.lit(size_ms))


def window_start(time: ColumnOrName, size_ms: int = MINUTE_MS) -> Column:
    """Return the start of the epoch-aligned tumbling window containing `time`, in epoch milliseconds."""
    return floor_ms(F.unix_millis(time), size_ms)


def utc_hour(time: ColumnOrName) -> Column:
    return F.timestamp_millis(window_start(time, HOUR_MS))


def epoch_ms_to_date(epoch_ms: ColumnOrName) -> Column:
    return F.date_from_unix_date(F.floor(to_column(epoch_ms) / DAY_MS).cast("int"))


def utc_day(time: ColumnOrName) -> Column:
    return epoch_ms_to_date(F.unix_millis(time))


def utc_week(time: ColumnOrName) -> Column:
    """Return the Monday of the week containing `time`."""
    day = utc_day(time)
    return F.date_sub(day, F.weekday(day))


def iso_text(time: ColumnOrName) -> Column:
    """Format `time` in the wire format YYYY-MM-DDTHH:MM:SSZ, truncating fractional seconds."""
    timestamp_ntz = F.timestamp_add("SECOND", F.unix_seconds(time), F.expr(_EPOCH_NTZ))
    return F.concat(
        F.replace(timestamp_ntz.cast("string"), F.lit(" "), F.lit("T")), F.lit("Z")
    )


def iso_seconds(text: ColumnOrName) -> Column:
    """Parse YYYY-MM-DDTHH:MM:SSZ to epoch seconds; null for any other format or an invalid date."""
    text = to_column(text)
    timestamp_ntz = F.substring(text, 1, 19).try_cast("timestamp_ntz")
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        F.timestamp_diff("SECOND", F.expr(_EPOCH_NTZ), timestamp_ntz),
    )


def current_iso_timestamp() -> Column:
    """Return the current timestamp in the ISO 8601 wire format."""
    return iso_text(F.current_timestamp())
