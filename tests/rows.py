"""Helpers for building small test inputs. All names, orders and addresses in the tests are synthetic."""

import json
import os
import struct
import time
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.schemas import INPUT_TABLES, Schema, to_ddl
from tillroll.sources.inputs import stream_location

START = datetime(2025, 1, 6, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000
HOUR, DAY = 3600, 86_400

ORDER = {
    "order_id": 1,
    "user_id": "ana",
    "item": "tea",
    "amount": 3.0,
    "category": "drinks",
    "created_at": "2025-01-06T00:00:00Z",
    "source": "till",
}
PROFILES = [
    {"user_id": "ana", "name": "Ana", "tier": "GOLD"},
    {"user_id": "bo", "name": "Bo", "tier": "gold"},
    {"user_id": "cy", "name": None, "tier": None},
]
DISCOUNTS = [{"tier": "GOLD", "discount": 0.1}, {"tier": "PLATINUM", "discount": 0.2}]


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_envelope(
    offset: int, seconds: float | None = None, partition: int = 0, topic: str = "log"
) -> dict:
    """Build a message envelope timestamped `seconds` after START. `seconds` defaults to `offset`."""
    msg_time = at(offset if seconds is None else seconds)
    return {
        "topic": topic,
        "partition_id": partition,
        "msg_offset": offset,
        "msg_time": msg_time,
    }


def make_processed_fields(net: float | None = 3.0, **fields: object) -> dict:
    pricing = {
        "customer_name": "Ana",
        "customer_tier": "GOLD",
        "discount": 0.0,
        "amount_after_discount": net,
    }
    return (
        ORDER
        | pricing
        | {"processed_at": "2025-01-06T00:00:01Z", "processor_version": "processor-v1"}
        | fields
    )


def archived(
    offset: int, net: float | None = 3.0, seconds: float | None = None, **fields: object
) -> dict:
    return make_envelope(offset, seconds) | make_processed_fields(net, **fields)


def json_message(
    offset: int, net: float | None = 3.0, seconds: float | None = None, **fields: object
) -> dict:
    value = json.dumps(make_processed_fields(net, **fields)).encode()
    return make_envelope(offset, seconds) | {"msg_key": b"key", "msg_value": value}


def avro_message(offset: int, key: bytes | None = b"key", **fields: object) -> dict:
    return make_envelope(offset) | {
        "msg_key": key,
        "msg_value": avro_frame(ORDER | fields),
    }


def make_request(
    request_id: int, seconds: float | None = None, **fields: object
) -> dict:
    return (
        {
            "request_id": request_id,
            "received_at": at(request_id if seconds is None else seconds),
        }
        | ORDER
        | fields
    )


def make_profile_change(
    offset: int, tier: str | None, seconds: float | None = None, user_id: str = "ana"
) -> dict:
    """Build a profile change record, or a tombstone if `tier` is None."""
    profile = tier and {"name": user_id.title(), "tier": tier, "email": None}
    return make_envelope(offset, seconds) | {"user_id": user_id, "profile": profile}


def make_dead_letter(offset: int, about: int, seconds: float | None = None) -> dict:
    original = {
        "original_topic": "log",
        "original_partition": 0,
        "original_offset": about,
    }
    error = {
        "error_type": "PersistentError",
        "error_message": "timed out",
        "failed_at": "2025-01-06T00:00:00Z",
    }
    return make_envelope(offset, seconds, topic="letters") | original | error


def encode_avro_long(number: int) -> bytes:
    zigzag = 2 * number if number >= 0 else -2 * number - 1
    encoded = b""
    while zigzag > 0x7F:
        encoded += bytes([zigzag & 0x7F | 0x80])
        zigzag >>= 7
    return encoded + bytes([zigzag])


def encode_avro_string(text: str | bytes) -> bytes:
    data = text.encode() if isinstance(text, str) else text
    return encode_avro_long(len(data)) + data


def avro_frame(order: dict, schema_id: int = 1) -> bytes:
    """Serialize an order as a framed message, encoding each field per the Avro specification."""
    body = (
        encode_avro_long(order["order_id"])
        + encode_avro_string(order["user_id"])
        + encode_avro_string(order["item"])
    )
    body += (
        struct.pack("<d", order["amount"])
        + encode_avro_string(order["category"])
        + encode_avro_string(order["created_at"])
    )
    if schema_id != 7:
        body += (
            encode_avro_long(0)
            if order["source"] is None
            else encode_avro_long(1) + encode_avro_string(order["source"])
        )
    return struct.pack(">BI", 0, schema_id) + body


def make_arrow_table(schema: Schema, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def make_df(
    spark: SparkSession, table_or_schema: str | Schema, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame from `rows`, given an input table name or a schema. Missing fields are null."""
    schema = (
        INPUT_TABLES[table_or_schema]
        if isinstance(table_or_schema, str)
        else table_or_schema
    )
    return spark.createDataFrame(make_arrow_table(schema, rows), to_ddl(schema))


def make_pricing_dfs(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    return make_df(spark, "user_profiles", PROFILES), make_df(
        spark, "tier_discounts", DISCOUNTS
    )


def values(rows: DataFrame, *columns: str) -> list:
    """Collect columns or expressions into a sorted list: scalars for one column, tuples for several."""
    selected_df = rows.selectExpr(*(columns or rows.columns))
    table = selected_df.toDF(
        *(f"c{i}" for i in range(len(selected_df.columns)))
    ).toArrow()
    sorted_rows = sorted(
        zip(*table.to_pydict().values()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows


def with_read_counter(rows: DataFrame, counter: Accumulator) -> DataFrame:
    """Wrap `rows` so that `counter` is incremented each time a row is read."""
    increment_udf = F.udf(
        lambda: counter.add(1) or True, "boolean"
    ).asNondeterministic()
    return rows.where(increment_udf())


class Feed:
    """A file-based streaming source that appends one Parquet file per `send` call."""

    def __init__(self, spark: SparkSession, base_dir: Path, table_name: str):
        self.spark = spark
        self.folder = base_dir / table_name
        self.schema = INPUT_TABLES[table_name]
        self.folder.mkdir()
        self._files, self._created = 0, time.time()

    def send(self, *rows: dict) -> "Feed":
        self._files += 1
        staging_path = self.folder / "_unfinished"
        pq.write_table(make_arrow_table(self.schema, rows), staging_path)
        os.utime(staging_path, (self._created + self._files,) * 2)
        staging_path.rename(self.folder / f"{self._files}.parquet")
        return self

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads one file per micro-batch."""
        return stream_location(self.spark, str(self.folder), self.schema, max_files=1)
