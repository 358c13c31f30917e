import json
import math

from tests.rows import archived, at, make_envelope, make_df, values
from tillroll.operators import audits, messages
from tillroll.schemas import PROCESSED_ORDER

VALID_PAYLOADS = {
    b"{}": (None, None, None),
    b' {\n"amount" : 5 , "order_id":-2147483648}\n': (-(2**31), None, 5.0),
    b'{"order_id": null, "amount": 1e2, "AMOUNT": "x", "Item": "x"}': (
        None,
        None,
        100.0,
    ),
    b'{"it\\u0065m": " \\ud83c\\udf75}\\n"}': (None, " 🍵}\n", None),
    b'{"item": "first", "item": "last"}': (None, "last", None),
    b'{"amount": "wrong", "amount": 2.5}': (None, None, 2.5),
    b'{"amount": 2.5, "amount": null}': (None, None, None),
    b'{"extra": {"amount": "nested"}, "corrupt": "just a field"}': (None, None, None),
    b'{"item": 12}': (None, "12", None),
    b'{"item": 1.50, "amount": 1.50, "order_id": 7}': (7, "1.50", 1.5),
    b'{"user_id": "a \\" 2.0", "item": 1e999}': (None, "1e999", None),
    b'{"item": 12345678901234567890.123}': (None, "12345678901234567890.123", None),
    b'{"item": -0}': (None, "-0", None),
    b'{"item": [1.50,"2.50"]}': (None, '[1.50,"2.50"]', None),
    b'{"item": "1.50 \\"off\\""}': (None, '1.50 "off"', None),
    b'{"item": [true,{"a":null}]}': (None, '[true,{"a":null}]', None),
}

# Synthetic test data: each payload is deliberately malformed in one way.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"7",
    b"[]",
    b"[{}]",
    b"not json",
    b'{"item": "cut of',
    b'{"item": "tea"',
    b'{"item": "}',
    b'{"item": "tea"} and more',
    b'{"item": "tea"}}',
    b"{}{}",
    b"{},{}",
    b"{}]",
    b"{'item': 'tea'}",
    b"{'amount': 'x', 'amount': 1}",
    b'{"item": "\xff"}',
    b'{"item": "tea",}',
    b'{"amount": "3.0"}',
    b'{"amount": ""}',
    b'{"amount": "NaN"}',
    b'{"amount": NaN}',
    b'{"amount": true}',
    b'{"amount": 2.5, "amount": "wrong"}',
    b'{"discount": Infinity}',
    b'{"amount_after_discount": 1e999}',
    b'{"order_id": 2147483648}',
    b'{"order_id": 1.5}',
]


def make_processed_log_df(spark, payloads):
    return make_df(
        spark,
        "processed_log",
        (make_envelope(i) | {"msg_value": value} for i, value in enumerate(payloads)),
    )


def test_decodes_top_level_fields_of_valid_payloads(spark):
    orders_df = messages.decode_declared_orders(
        make_processed_log_df(spark, VALID_PAYLOADS)
    )
    actual = values(orders_df, "msg_offset", "order_id", "item", "amount")
    assert actual == [(i, *fields) for i, fields in enumerate(VALID_PAYLOADS.values())]


def test_flags_malformed_payloads_as_unreadable(spark):
    decoded_df = messages.decode_json(make_processed_log_df(spark, MALFORMED_PAYLOADS))
    assert dict(values(decoded_df, "msg_value", "is_readable")) == dict.fromkeys(
        MALFORMED_PAYLOADS, False
    )


def test_decoding_field_subset_still_drops_malformed_payloads(spark):
    orders_df = messages.decode_declared_orders(
        make_processed_log_df(spark, [*VALID_PAYLOADS, *MALFORMED_PAYLOADS]), "user_id"
    )
    assert values(orders_df, "msg_offset") == list(range(len(VALID_PAYLOADS)))


def test_encode_json_writes_all_fields_in_order_and_round_trips(spark):
    orders = [
        archived(
            0, item='a "note"\\\n\t🍵\u2028' * 500, amount=0.1 + 0.2, discount=1e-7
        ),
        archived(1, math.inf, amount=math.nan, user_id=""),
        make_envelope(2) | dict.fromkeys(PROCESSED_ORDER),
    ]
    sanitized_orders = [
        orders[0],
        orders[1] | {"amount": None, "amount_after_discount": None},
        orders[2],
    ]
    expected = [
        [(name, order[name]) for name in PROCESSED_ORDER] for order in sanitized_orders
    ]

    log_df = messages.encode_json(
        make_df(spark, "order_history", orders), PROCESSED_ORDER, "user_id"
    )
    encoded = values(log_df, "msg_offset", "msg_key", "msg_value")
    assert [key for _, key, _ in encoded] == [b"ana", b"", None]
    assert [list(json.loads(value).items()) for *_, value in encoded] == expected
    for decode in (messages.decode_json, messages.written_records):
        decoded = values(
            decode(log_df.select("msg_offset", "msg_value"), PROCESSED_ORDER),
            "msg_offset",
            *PROCESSED_ORDER
        )
        assert [
            list(zip(PROCESSED_ORDER, fields)) for _, *fields in decoded
        ] == expected


def test_field_profile_counts_last_occurrence_of_each_top_level_key(spark):
    valid_payloads = [b'{"amount": NaN, "source": null, "x": {"y": 1, "y": 2}}']
    valid_payloads += [b'{"amount": "a", "\\u0061mount": 1, "x": [true]}']
    # Synthetic test data: none of these is a single well-formed JSON object.
    invalid_payloads = [
        None,
        b"null",
        b"[{}]",
        b'{"x": 1',
        b'{"x": 1}, "found": {"z": 1}',
        b'{"x": +INF}',
        b'{"x": "\xff"}',
    ]
    log_df = make_processed_log_df(spark, [*valid_payloads, b"{}", *invalid_payloads])
    assert values(audits.profile_json_fields(log_df.union(log_df))) == [
        ("amount", "number", "declared", 2, at(0), at(1)),
        ("source", "null", "undeclared", 1, at(0), at(0)),
        ("x", "array", "unknown", 1, at(1), at(1)),
        ("x", "object", "unknown", 1, at(0), at(0)),
    ]
