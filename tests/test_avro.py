import io
import math
import random
import struct

import pytest
from pyspark.sql import functions as F

from tests.rows import (
    ORDER,
    avro_frame,
    encode_avro_long,
    make_envelope,
    make_df,
    values,
)
from tillroll import schemas
from tillroll.functions import avro
from tillroll.operators import messages

EDGE_CASE_ORDERS = [
    ORDER,
    ORDER | {"source": None},
    ORDER | {"order_id": -(2**31), "user_id": "", "item": "", "source": ""},
    ORDER | {"order_id": 2**31 - 1, "item": 'caffè "x"\n🍵' * 3000, "amount": -0.0},
    ORDER | {"order_id": 64, "amount": math.inf, "category": "\x00"},
    ORDER | {"order_id": 0, "amount": math.nan},
]


def make_order_log_df(spark, payloads):
    return make_df(
        spark,
        "order_log",
        (make_envelope(i) | {"msg_value": value} for i, value in enumerate(payloads)),
    )


def collect_decoded(spark, payloads):
    """Map each decoded message's offset to its fields, using repr so that NaN and -0.0 compare exactly."""
    orders_df = messages.decode_avro(make_order_log_df(spark, payloads)).filter(
        "is_decoded"
    )
    return {
        offset: repr(fields)
        for offset, *fields in values(orders_df, "msg_offset", *ORDER)
    }


def reference_decode(payload):
    """Decode a single message byte by byte, returning None if it is malformed."""
    stream = io.BytesIO(payload)

    def read_bytes(size):
        if not 0 <= size <= len(payload) - stream.tell():
            raise ValueError("cut off")
        return stream.read(size)

    def read_long():
        zigzag = 0
        for shift in range(0, 70, 7):
            byte = read_bytes(1)[0]
            zigzag |= (byte & 0x7F) << shift
            if byte < 0x80:
                return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
        raise ValueError("too long")

    def read_string():
        return read_bytes(read_long()).decode()

    try:
        magic, schema_id = struct.unpack(">BI", read_bytes(5))
        fields = [
            read_long(),
            read_string(),
            read_string(),
            struct.unpack("<d", read_bytes(8))[0],
            read_string(),
            read_string(),
        ]
        union_index = read_long() if schema_id == 1 else 0
        fields.append(read_string() if union_index == 1 else None)
    except ValueError:
        return None
    is_valid = (
        magic == 0
        and schema_id in (1, 7)
        and union_index in (0, 1)
        and -(2**31) <= fields[0] < 2**31
    )
    return fields if is_valid else None


def test_reference_encoder_matches_avro_java_library():
    order = ORDER | {
        "user_id": "user-01",
        "category": "hot-drinks",
        "created_at": "2024-01-01T00:00:00Z",
    }
    assert avro_frame(order | {"source": None}).hex() == (
        "0000000001020e757365722d303106746561000000000000084014686f742d6472696e6b73"
        "28323032342d30312d30315430303a30303a30305a00"
    )


def test_encode_frame_matches_reference_encoder(spark):
    encoded_df = make_df(spark, schemas.ORDER, EDGE_CASE_ORDERS).select(
        avro.encode_frame(F.struct(*ORDER)).alias("value")
    )
    assert values(encoded_df) == sorted(map(avro_frame, EDGE_CASE_ORDERS))


@pytest.mark.parametrize("schema_id", [1, 7])
def test_decodes_both_schema_versions_and_ignores_trailing_bytes(spark, schema_id):
    payloads = [
        avro_frame(order, schema_id) + b"\xff" * (i % 2)
        for i, order in enumerate(EDGE_CASE_ORDERS)
    ]
    orders = [
        order if schema_id == 1 else order | {"source": None}
        for order in EDGE_CASE_ORDERS
    ]
    assert collect_decoded(spark, payloads) == {
        i: repr(list(order.values())) for i, order in enumerate(orders)
    }


def test_reports_failure_reason_for_each_malformed_message(spark):
    valid_frame = avro_frame(ORDER | {"source": None})
    # Synthetic test data: each payload has one intentional defect.
    cases = [
        (None, "no_value"),
        (b"", "no_value"),
        (valid_frame[:4], "bad_frame"),
        (b"\x01" + valid_frame[1:], "bad_frame"),
        (b'{"order_id": 1}', "bad_frame"),
        (avro_frame(ORDER, 2**32 - 1), "unknown_schema"),
        (valid_frame[:5], "bad_body"),
        (valid_frame[:-1], "bad_body"),
        (valid_frame[:-1] + encode_avro_long(2), "bad_body"),
        (valid_frame[:6] + encode_avro_long(-1) + valid_frame[7:], "bad_body"),
        (valid_frame[:6] + encode_avro_long(2**62) + valid_frame[7:], "bad_body"),
        (valid_frame[:5] + b"\xff" * 11, "bad_body"),
        (avro_frame(ORDER | {"order_id": 2**31}), "bad_body"),
        (avro_frame(ORDER | {"item": b"\xc3("}), "bad_body"),
    ]
    log_df = make_order_log_df(spark, [*(payload for payload, _ in cases), valid_frame])
    assert values(messages.find_undecodable(log_df), "msg_offset", "reason") == list(
        enumerate(reason for _, reason in cases)
    )


def test_batch_decoder_matches_reference_on_fuzzed_messages(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    rng, payloads = random.Random(2), []
    # Synthetic test data: valid messages with random byte substitutions, insertions and deletions.
    for _ in range(5000):
        payload = bytearray(
            avro_frame(ORDER | {"source": rng.choice([None, "é"])}, rng.choice([1, 7]))
        )
        for _ in range(rng.randint(0, 2)):
            position = rng.randrange(len(payload))
            payload[position : position + rng.randint(0, 2)] = rng.randbytes(
                rng.randint(0, 2)
            )
        payloads.append(bytes(payload))
    expected = {
        i: repr(fields)
        for i, payload in enumerate(payloads)
        if (fields := reference_decode(payload))
    }
    assert 1000 < len(expected) < 4000
    assert collect_decoded(spark, payloads) == expected


def test_envelope_schema_id_is_unsigned(spark):
    envelopes_df = messages.extract_envelopes(
        make_order_log_df(spark, [b"\x00\xff\xff\xff\xff", b"\x00\x00", None])
    )
    assert values(envelopes_df, "msg_offset", "value_bytes", "schema_id") == [
        (0, 5, 2**32 - 1),
        (1, 2, None),
        (2, None, None),
    ]
