"""Pack documents into training sequences of several allowed lengths using variable-sized best-fit decreasing.

Chunks are processed longest first. Each is assigned to the open sequence, of any length, with the least remaining
capacity that fits it. If none fits, a new sequence is opened at the length with the lowest cost per token. Finally,
each sequence is resized to the cheapest length that holds its contents (Friesen and Langston, "Variable sized bin
packing", 1986).
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.cluster import compute_num_partitions, written_out
from tillroll.llm.tokens import ID_BYTES


def compute_training_costs(
    *lengths: int, overhead: int = 128, attention_parity: int = 32768
) -> dict[int, float]:
    """Map each length to its cost: `overhead` + tokens + attention, which equals token cost at `attention_parity`."""
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


DEFAULT_COSTS = compute_training_costs(512, 1024, 2048, 4096, 8192)

_CHUNK_SCHEMA = "doc_id long, token_start long, n_tokens long"


def pack_sequences(
    token_counts: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    pieces_per_shard: int = 50_000,
) -> DataFrame:
    """Build a plan that packs the `n_tokens` of each `doc_id` into sequences of the lengths listed in `costs`.

    Only documents that exceed the maximum sequence length are split, into chunks of that length plus a remainder. Each
    output row maps one chunk (`n_tokens` of `doc_id`, starting at `token_start`) to `sequence_offset` in `sequence_id`,
    whose length is `capacity`. Chunks are hash-partitioned into shards of about `pieces_per_shard` and packed in
    parallel, which wastes at most a few sequences per shard.

    Chunks of equal length are ordered by ascending `doc_id`, nulls last, so the result is independent of row order.
    Duplicate rows are packed once. A document whose `n_tokens` is null or not positive gets a row with 0 tokens and no
    sequence. Other columns are ignored.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    max_length, costs = max(costs), dict(costs)
    docs = written_out(
        token_counts.selectExpr(
            "bigint(doc_id)", "greatest(bigint(n_tokens), 0) AS length"
        ).distinct()
    )
    chunk_starts = docs.filter("length > 0").selectExpr(
        "*", f"explode(sequence(0L, length - 1, {max_length}L)) AS start"
    )
    chunks = chunk_starts.selectExpr(
        "doc_id",
        "start AS token_start",
        f"least(length - start, {max_length}) AS n_tokens",
    )
    num_shards = compute_num_partitions(chunks.count(), pieces_per_shard)

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("token_start", "ascending"),
        ]
        shard = shard.drop_columns("shard").sort_by(sort_keys)
        local_ids, offsets, capacities = pack_best_fit(
            shard["n_tokens"].to_pylist(), costs
        )
        global_ids = local_ids * num_shards + key[0].as_py()
        assignments = {
            "sequence_id": global_ids,
            "sequence_offset": offsets,
            "capacity": capacities,
        }
        return pa.table(dict(zip(shard.column_names, shard.columns)) | assignments)

    shards = chunks.withColumn(
        "shard", F.pmod(F.xxhash64(*chunks.columns), F.lit(num_shards))
    ).groupBy("shard")
    packed = shards.applyInArrow(
        pack_shard,
        f"{_CHUNK_SCHEMA}, sequence_id long, sequence_offset long, capacity long",
    )
    empty_docs = docs.filter("length = 0").selectExpr(
        "doc_id", "0L AS token_start", "0L AS n_tokens"
    )
    return packed.unionByName(empty_docs, allowMissingColumns=True)


def fill_sequences(
    plan: DataFrame, encoded_docs: DataFrame, pad_id: int = 0
) -> DataFrame:
    """Build the sequences in a `plan` from `pack_sequences`, using the packed `token_ids` of each `doc_id`.

    Each row has `sequence_id`, `capacity`, packed `token_ids` padded to that capacity, and `pieces`, the ordered chunk
    metadata a trainer needs for attention and padding masks. Rows of `encoded_docs` are deduplicated, and its other
    columns are ignored. A chunk whose `doc_id` is null, or has missing or conflicting `token_ids`, is filled with
    `pad_id` and omitted from `pieces`.
    """
    token_hash = F.xxhash64("token_ids")
    pad_literal = f"X'{pad_id.to_bytes(ID_BYTES, 'little').hex()}'"
    doc_tokens = encoded_docs.filter("token_ids IS NOT NULL").groupBy("doc_id")
    doc_tokens = doc_tokens.agg(
        F.when(F.min(token_hash) == F.max(token_hash), F.first("token_ids")).alias(
            "token_ids"
        )
    )
    slice_expr = f"substring(token_ids, int({ID_BYTES} * token_start + 1), int({ID_BYTES} * n_tokens))"
    chunks = plan.filter("sequence_id IS NOT NULL").join(doc_tokens, "doc_id", "left")
    chunk_expr = f"struct(struct(sequence_offset, n_tokens, doc_id, token_start) AS place, {slice_expr} AS ids)"
    chunks = chunks.selectExpr(
        "sequence_id", "capacity", f"IF(token_ids IS NULL, NULL, {chunk_expr}) AS piece"
    )
    sequences = chunks.groupBy("sequence_id", "capacity").agg(
        F.sort_array(F.collect_list("piece")).alias("pieces")
    )

    append_expr = f"concat(rpad(ids, int({ID_BYTES} * piece.place.sequence_offset), {pad_literal}), piece.ids)"
    padded_expr = f"rpad(aggregate(pieces, X'', (ids, piece) -> {append_expr}), int({ID_BYTES} * capacity), {pad_literal})"
    return sequences.selectExpr(
        "sequence_id",
        "capacity",
        f"{padded_expr} AS token_ids",
        "pieces.place AS pieces",
    )


def pack_best_fit(
    lengths: list[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sequence id, offset and final sequence capacity for each chunk, in input order."""
    free_sizes: list[int] = []
    sequences_by_free_size: dict[int, list[int]] = defaultdict(list)
    used_tokens, sequence_ids, offsets = [], [], []
    pending_tokens = sum(lengths)
    for length in lengths:
        best_fit_idx = bisect_left(free_sizes, length)
        if best_fit_idx < len(free_sizes):
            free_size = free_sizes[best_fit_idx]
            sequence_id = sequences_by_free_size[free_size].pop()
            if not sequences_by_free_size[free_size]:
                del free_sizes[best_fit_idx]
        else:
            _, free_size = min(
                (cost / min(size, pending_tokens), size)
                for size, cost in costs.items()
                if size >= length
            )
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(used_tokens[sequence_id])
        used_tokens[sequence_id] += length
        pending_tokens -= length
        if remaining := free_size - length:
            if not sequences_by_free_size[remaining]:
                insort(free_sizes, remaining)
            sequences_by_free_size[remaining].append(sequence_id)

    capacities = [
        min((cost, size) for size, cost in costs.items() if size >= used)[1]
        for used in used_tokens
    ]
    return (
        np.array(sequence_ids, np.int64),
        np.array(offsets, np.int64),
        np.array(capacities, np.int64)[sequence_ids],
    )
