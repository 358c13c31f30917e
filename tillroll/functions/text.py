"""Text and byte helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, to_column

UNKNOWN = "UNKNOWN"


def coalesce_unknown(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(UNKNOWN))


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes to a string; null if they are not valid UTF-8."""
    text = to_column(data).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def key_text(key: ColumnOrName) -> Column:
    """Decode a message key to a string; null if it is missing, empty or not valid UTF-8."""
    return F.when(F.length(key) > 0, decode_utf8(key))


def to_hex(data: ColumnOrName) -> Column:
    return F.lower(F.hex(data))
