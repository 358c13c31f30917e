"""Count, encode and decode the tokens of a corpus. Each operation is a single pass with no shuffle.

All three return one row per input row, so duplicates are preserved and empty input gives empty output. Other columns
pass through, nulls included, unless they share an output column's name. `vocabulary_path` goes to `read_vocabulary`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.cluster import build_and_broadcast_model
from tillroll.llm.texts import (
    map_text_blocks,
    rebatch_by_size,
    utf8_bytes,
    sanitized_text,
)
from tillroll.llm.tokenizer import compile_tokenizer, read_vocabulary

ID_BYTES = 4
_DECODE_BATCH_ROWS = 256


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each untruncated `text`. Null is treated as empty and has no tokens.

    Uses two deterministic transducers. The first finds word boundaries by composing the state maps of a text's chunks
    with a parallel prefix scan. The second stores the number of tokens emitted on each transition. It resets to its
    start state at every word, so all words run in parallel, and a prefix sum over the transitions gives per-text counts.
    """
    tokenizer = _broadcast_tokenizer(docs, vocabulary_path)
    n_tokens = map_text_blocks(
        lambda texts: pa.array(tokenizer.value.count(texts)), "long"
    )
    return docs.withColumns(
        {"n_bytes": F.octet_length(sanitized_text()).cast("long"), "n_tokens": n_tokens}
    )


def encode(
    docs: DataFrame, vocabulary_path: str | None = None, packed: bool = False
) -> DataFrame:
    """Replace `text` with its untruncated `token_ids`, computed by the merge automaton. Null text produces no ids.

    The ids are an array or, if `packed`, little-endian 32-bit integers that a data loader can memory-map.
    """
    tokenizer = _broadcast_tokenizer(docs, vocabulary_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches):
            ids = tokenizer.value.encode(block["text"])
            yield block.drop_columns("text").append_column(
                "token_ids", _pack_token_ids(ids) if packed else ids
            )

    texts = docs.drop("token_ids").withColumn("text", sanitized_text())
    return texts.mapInArrow(
        encode_batches,
        _replace_schema_field(
            texts, "text", "token_ids", "binary" if packed else "array<int>"
        ),
    )


def decode(encoded: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add `text` decoded from `token_ids`, in either array or packed format. Null decodes to an empty string.

    Null and out-of-vocabulary ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    tokenizer = _broadcast_tokenizer(encoded, vocabulary_path)
    packed = encoded.schema["token_ids"].dataType.typeName() == "binary"

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                block = batch.slice(start, _DECODE_BATCH_ROWS)
                ids = (
                    _unpack_token_ids(block["token_ids"])
                    if packed
                    else block["token_ids"]
                )
                yield block.append_column("text", tokenizer.value.decode(ids))

    return encoded.drop("text").mapInArrow(
        decode_batches, _replace_schema_field(encoded, "text", "text", "string")
    )


def _broadcast_tokenizer(df: DataFrame, vocabulary_path: str | None) -> Broadcast:
    return build_and_broadcast_model(
        df.sparkSession, partial(compile_tokenizer, read_vocabulary(vocabulary_path))
    )


def _replace_schema_field(
    df: DataFrame, old_name: str, new_name: str, data_type: str
) -> StructType:
    return df.drop(old_name).withColumn(new_name, F.lit(None).cast(data_type)).schema


def _pack_token_ids(id_lists: pa.ListArray) -> pa.Array:
    offsets = id_lists.offsets.to_numpy() * ID_BYTES
    ids = id_lists.values.to_numpy().astype("<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(id_lists), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    data, offsets = utf8_bytes(packed.fill_null(b""))
    if (offsets % ID_BYTES).any():
        raise ValueError(f"packed token ids take {ID_BYTES} bytes each")
    return pa.ListArray.from_arrays(offsets // ID_BYTES, np.frombuffer(data, "<i4"))
