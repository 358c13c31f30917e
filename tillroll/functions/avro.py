"""Framed Avro orders: byte 0, a big-endian four-byte schema id, then the binary record.

Spark's `from_avro` is in an optional connector, takes one writer schema per column and lets invalid UTF-8 through.
The record is flat, so it is read here a field at a time for a whole Arrow batch, with no loop over rows.
"""

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName
from tillroll.schemas import ORDER, to_ddl

# Writer schemas by id: the Avro type of each field, in wire order. "optional" is the union of null and string.
_BASE_ORDER_SCHEMA = {
    "order_id": "int",
    "user_id": "string",
    "item": "string",
    "amount": "double",
    "category": "string",
    "created_at": "string",
}
WRITER_SCHEMAS = {1: _BASE_ORDER_SCHEMA | {"source": "optional"}, 7: _BASE_ORDER_SCHEMA}
CURRENT_SCHEMA_ID = 1

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
_HEADER_BYTES = 5

# Strings leave the task as bytes; Spark checks that they are UTF-8.
_RAW_ORDER_SCHEMA = {
    name: "binary" if kind == "string" else kind for name, kind in ORDER.items()
}
_ARROW_TYPES = {"int": pa.int32(), "double": pa.float64(), "binary": pa.binary()}


def schema_id(value: ColumnOrName) -> Column:
    """The id in the frame's header; null if there is no such header."""
    framed = (F.length(value) >= _HEADER_BYTES) & (
        F.substring(value, 1, 1) == F.lit(b"\x00")
    )
    return F.when(
        framed, F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")
    )


def get_frame_error(value: ColumnOrName) -> Column:
    """Why the record inside `value` cannot even be looked at, or null."""
    writer = schema_id(value)
    return (
        F.when(F.coalesce(F.length(value), F.lit(0)) == 0, "no_value")
        .when(writer.isNull(), "bad_frame")
        .when(~writer.isin(*WRITER_SCHEMAS), "unknown_schema")
    )


def decode_record(value: ColumnOrName) -> Column:
    """The record in a frame, its strings still bytes; null if frame or record is broken."""
    return F.arrow_udf(_decode_frames, f"struct<{to_ddl(_RAW_ORDER_SCHEMA)}>")(value)


def record_to_order(record: Column) -> Column:
    """The result of `read_record` as a typed order; null if one of its strings is not UTF-8."""
    texts = [
        record[name].cast("string") for name, kind in ORDER.items() if kind == "string"
    ]
    is_utf8 = reduce(and_, (text.isNull() | F.is_valid_utf8(text) for text in texts))
    return F.when(is_utf8, record.cast(f"struct<{to_ddl(ORDER)}>"))


def encode_frame(order: Column) -> Column:
    """A struct that fits the current schema as a framed message."""
    return F.arrow_udf(_encode_frames, "binary")(order)


class _VectorizedReader:
    """One read position per message. `intact` turns false for a message once a read leaves it or makes no sense."""

    def __init__(self, frames: pa.LargeBinaryArray):
        _, offsets, self.buffer = frames.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            frames.offset : frames.offset + len(frames) + 1
        ]
        self.bytes = np.frombuffer(self.buffer, np.uint8)
        self.at = bounds[:-1] + _HEADER_BYTES
        self.end = bounds[1:]
        self.intact = np.ones(len(frames), bool)

    def read(self, kind: str) -> pa.Array:
        if kind == "int":
            number = self._long(self.intact)
            self.intact &= (number >= INT_MIN) & (number <= INT_MAX)
            return pa.array(number.astype(np.int32))
        if kind == "double":
            start = self._skip(8)
            return pa.array(
                self.bytes.take(start[:, None] + np.arange(8), mode="clip")
                .view("<f8")
                .ravel()
            )
        if kind == "string":
            return self._string(self.intact)
        branch = self._long(self.intact)
        self.intact &= (branch == 0) | (branch == 1)
        return self._string(self.intact & (branch == 1))

    def _long(self, present: np.ndarray) -> np.ndarray:
        """A zigzag number of up to 64 bits, seven to a byte; 0 where not `present`."""
        zigzag = np.zeros(len(self.at), np.uint64)
        rows = np.flatnonzero(present)
        for shift in range(0, 64, 7):
            cut_off = self.at[rows] >= self.end[rows]
            self.intact[rows[cut_off]] = False
            rows = rows[~cut_off]
            byte = self.bytes[self.at[rows]].astype(np.uint64)
            self.at[rows] += 1
            zigzag[rows] |= (byte & 0x7F) << shift
            rows = rows[byte > (0x7F if shift < 63 else 1)]
        self.intact[rows] = False
        return (zigzag >> 1).astype(np.int64) ^ -(zigzag & 1).astype(np.int64)

    def _skip(self, size: np.ndarray | int) -> np.ndarray:
        self.intact &= (size >= 0) & (size <= self.end - self.at)
        start, self.at = self.at, self.at + np.where(self.intact, size, 0)
        return start

    def _string(self, present: np.ndarray) -> pa.Array:
        start = self._skip(self._long(present))
        # Cut the buffer at both ends of every string: the strings are the even pieces.
        pieces = _to_binary_array(
            self.buffer, np.column_stack([start, self.at]).ravel()
        )
        return pieces.take(pa.array(np.arange(0, len(pieces), 2), mask=~present)).cast(
            pa.binary()
        )


def _to_binary_array(buffer: pa.Buffer, offsets: np.ndarray) -> pa.LargeBinaryArray:
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), buffer]
    )


def _decode_frames(values: pa.Array) -> pa.Array:
    values = values.cast(pa.large_binary())
    layout = [
        pa.field(name, _ARROW_TYPES[kind]) for name, kind in _RAW_ORDER_SCHEMA.items()
    ]
    records = [pa.nulls(1, pa.struct(layout))]
    record_of_row = np.zeros(len(values), np.int64)
    for writer_id, fields in WRITER_SCHEMAS.items():
        rows = pc.indices_nonzero(
            pc.starts_with(values, _encode_header(writer_id))
        ).to_numpy()
        if len(rows) == 0:
            continue
        reader = _VectorizedReader(values.take(rows))
        found = {name: reader.read(kind) for name, kind in fields.items()}
        columns = [
            found.get(field.name, pa.nulls(len(rows), field.type)) for field in layout
        ]
        record_of_row[rows] = sum(map(len, records)) + np.arange(len(rows))
        records.append(
            pa.StructArray.from_arrays(
                columns, fields=layout, mask=pa.array(~reader.intact)
            )
        )
    return pa.concat_arrays(records).take(record_of_row)


def _encode_header(writer_id: int) -> bytes:
    return b"\x00" + writer_id.to_bytes(4, "big")


def _encode_longs(numbers: pa.Array) -> pa.LargeBinaryArray:
    signed = numbers.fill_null(0).to_numpy().astype(np.int64)
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    shifts = np.arange(0, int(zigzag.max(initial=1)).bit_length(), 7, dtype=np.uint64)
    remaining = zigzag[:, None] >> shifts
    encoded = np.where(remaining > 0x7F, remaining | 0x80, remaining).astype(np.uint8)
    used = ((remaining > 0) | (shifts == 0)) & numbers.is_valid().to_numpy(
        zero_copy_only=False
    )[:, None]
    return _to_binary_array(
        pa.py_buffer(encoded[used]), np.append(0, used.sum(axis=1).cumsum())
    )


def _encode_field(kind: str, values: pa.Array) -> list[pa.LargeBinaryArray]:
    if kind == "int":
        return [_encode_longs(values)]
    if kind == "double":
        numbers = values.to_numpy()
        one_nan = np.where(np.isnan(numbers), np.nan, numbers).astype("<f8")
        return [_to_binary_array(pa.py_buffer(one_nan), np.arange(len(values) + 1) * 8)]
    string = [
        _encode_longs(pc.binary_length(values)),
        values.cast(pa.large_binary()).fill_null(b""),
    ]
    return (
        string
        if kind == "string"
        else [_encode_longs(values.is_valid().cast(pa.int8())), *string]
    )


def _encode_frames(orders: pa.Array) -> pa.Array:
    fields = WRITER_SCHEMAS[CURRENT_SCHEMA_ID].items()
    pieces = [
        piece
        for name, kind in fields
        for piece in _encode_field(kind, orders.field(name))
    ]
    header, separator = (
        pa.scalar(data, pa.large_binary())
        for data in (_encode_header(CURRENT_SCHEMA_ID), b"")
    )
    return pc.binary_join_element_wise(header, *pieces, separator).cast(pa.binary())
