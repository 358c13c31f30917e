"""Time-based holdout split: the last seven calendar days of the archive are excluded from training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import utc_day

HELD_OUT_DAYS = 7


def epoch_day() -> Column:
    """Return the UTC date of `msg_time` as days since the epoch."""
    return F.unix_date(utc_day("msg_time"))


def first_held_out_day(orders: DataFrame) -> int:
    last_day = orders.select(F.unix_date(utc_day(F.max("msg_time")))).first()[0] or 0
    return last_day - HELD_OUT_DAYS + 1
