import math
import random
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from tests.rows import make_df, values
from tillroll.functions import money, text, times


def apply(spark, column_fn, dtype, inputs):
    df = make_df(
        spark,
        {"place": "int", "value": dtype},
        ({"place": i, "value": x} for i, x in enumerate(inputs)),
    )
    return [
        result
        for _, result in values(df.select("place", column_fn("value").alias("result")))
    ]


def test_round_money_matches_python_round(spark):
    rng = random.Random(1)
    amounts = [
        cents / 100 * (1 - rate)
        for cents in range(1, 30_000)
        for rate in (0.1, 0.2, 0.5)
    ]
    amounts += [rng.uniform(-1, 1) * 10 ** rng.randint(-4, 18) for _ in range(30_000)]
    amounts += [
        0.005,
        0.125,
        0.375,
        -0.125,
        2.675,
        5e-324,
        1e300,
        2.0**45 + 0.125,
        2.0**46 - 0.375,
    ]
    assert apply(spark, money.round_money, "double", amounts) == [
        round(amount, 2) for amount in amounts
    ]


def test_to_cents_returns_null_for_non_finite_amounts(spark):
    amounts = [1.03, -4.95, 0.004, math.nan, math.inf, -math.inf, None]
    assert apply(spark, money.to_cents, "double", amounts) == [
        103,
        -495,
        0,
        None,
        None,
        None,
        None,
    ]


def test_sums_do_not_accumulate_floating_point_error(spark):
    amounts_df = make_df(
        spark, {"net": "double"}, [{"net": 4.95}] * 10 + [{"net": 0.5}]
    )
    assert (
        amounts_df.select(money.sum_pounds_or_zero(money.to_cents("net"))).first()[0]
        == 50.0
    )


def test_nan_and_infinity_are_not_positive(spark):
    amounts = [0.004, 0.0, -0.0, -1.0, math.nan, math.inf]
    assert apply(spark, money.is_positive, "double", amounts) == [
        True,
        False,
        False,
        False,
        False,
        False,
    ]


def test_money_text_uses_fixed_notation_with_one_or_two_decimals(spark):
    actual = apply(spark, money.money_text, "double", [60.0, 52.5, 50.01, 123456789.1])
    assert actual == ["60.0", "52.5", "50.01", "123456789.1"]


def test_iso_seconds_parses_only_valid_timestamps_in_exact_wire_format(spark):
    valid = {
        "1970-01-01T00:00:00Z": 0,
        "1969-12-31T23:59:59Z": -1,
        "2024-02-29T23:59:59Z": 1709251199,
    }
    invalid = [
        None,
        "",
        "2025-02-30T00:00:00Z",
        "2025-01-01T24:00:00Z",
        "2025-01-01T00:00:60Z",
        "2025-01-01 00:00:00Z",
        " 2025-01-01T00:00:00Z",
        "2025-01-01T00:00:00Z\n",
        "2025-01-01T00:00:00.5Z",
        "2025-01-01T00:00:00+00:00",
        "2025-1-01T00:00:00Z",
    ]
    assert apply(spark, times.iso_seconds, "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_iso_text_formats_as_utc_and_truncates_fractional_seconds(spark):
    timestamps = [
        datetime(2025, 4, 5, 16, 30, 0, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    assert apply(spark, times.iso_text, "timestamp", timestamps) == [
        "2025-04-05T16:30:00Z",
        "1969-12-31T23:59:59Z",
    ]


def test_day_week_and_hour_truncation_uses_utc(spark):
    sunday_night = [datetime(2025, 4, 6, 23, 59, 59, tzinfo=UTC)]
    assert apply(spark, times.utc_day, "timestamp", sunday_night) == [date(2025, 4, 6)]
    assert apply(spark, times.utc_week, "timestamp", sunday_night) == [
        date(2025, 3, 31)
    ]
    assert apply(spark, times.utc_hour, "timestamp", sunday_night) == [
        datetime(2025, 4, 6, 23, tzinfo=UTC)
    ]


def test_window_start_is_inclusive_and_handles_pre_epoch_timestamps(spark):
    actual = apply(
        spark,
        lambda ms: times.window_start(F.timestamp_millis(ms)),
        "bigint",
        [-1, 0, 59_999, 60_000],
    )
    assert actual == [-60_000, 0, 0, 60_000]


def test_key_text_decodes_only_non_empty_utf8_keys(spark):
    keys = [" é ".encode(), b"", None, b"\xff\xfe", b"\xed\xa0\x80"]
    assert apply(spark, text.key_text, "binary", keys) == [
        " é ",
        None,
        None,
        None,
        None,
    ]
