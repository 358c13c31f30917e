import random
from collections import defaultdict

import numpy as np
import pytest

from tillroll.llm import queries
from tillroll.llm.packing import (
    DEFAULT_COSTS,
    pack_best_fit,
    fill_sequences,
    pack_sequences,
)

SIZES_SCHEMA = "doc_id long, n_tokens long, shard string, capacity string"
ENCODED_SCHEMA = "doc_id long, token_ids binary, capacity string, piece string"


def make_sizes_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "extra", "extra") for row in rows], SIZES_SCHEMA
    )


def validate_and_compute_fill_ratio(plan, doc_lengths, capacities):
    """Assert each token is packed once and each sequence has the smallest capacity that fits. Return the fill ratio."""
    tokens_per_doc = defaultdict(int)
    tokens_per_sequence = defaultdict(int)
    for row in sorted(plan, key=lambda row: row.token_start):
        assert (
            row.token_start == tokens_per_doc[row.doc_id]
            and row.token_start % max(capacities) == 0
        )
        tokens_per_doc[row.doc_id] += row.n_tokens
    assert tokens_per_doc == doc_lengths
    for row in sorted(
        (row for row in plan if row.n_tokens), key=lambda row: row.sequence_offset
    ):
        assert row.sequence_offset == tokens_per_sequence[row.sequence_id, row.capacity]
        tokens_per_sequence[row.sequence_id, row.capacity] += row.n_tokens
    assert len({sequence_id for sequence_id, _ in tokens_per_sequence}) == len(
        tokens_per_sequence
    )
    assert all(
        capacity == min(c for c in capacities if c >= used)
        for (_, capacity), used in tokens_per_sequence.items()
    )
    return sum(tokens_per_sequence.values()) / sum(
        capacity for _, capacity in tokens_per_sequence
    )


def test_picks_best_fit_and_shrinks_sequence_capacity():
    placements = pack_best_fit([15, 7, 7, 4, 4, 3, 1], {5: 6, 10: 10, 20: 30})
    assert [part.tolist() for part in placements] == [
        [0, 1, 2, 0, 3, 2, 3],
        [0, 0, 0, 15, 0, 7, 4],
        [20, 10, 10, 20, 5, 10, 5],
    ]
    assert pack_best_fit([6, 6, 6], {6: 9, 10: 10})[2].tolist() == [6, 6, 6]


@pytest.mark.parametrize(("costs", "capacity"), [({4: 4, 8: 7}, 8), ({4: 4, 8: 9}, 4)])
def test_picks_capacity_with_lowest_cost_per_token(costs, capacity):
    assert set(pack_best_fit([2] * 8, costs)[2]) == {capacity}


def test_sharded_packing_is_dense_and_independent_of_row_order(spark):
    rng = random.Random(1)
    rows = [(doc_id, 1 + int(rng.lognormvariate(6, 1.3))) for doc_id in range(3000)]
    plan = pack_sequences(make_sizes_df(spark, rows), pieces_per_shard=700).collect()
    assert validate_and_compute_fill_ratio(plan, dict(rows), DEFAULT_COSTS) > 0.99
    reordered_plan_df = pack_sequences(
        make_sizes_df(spark, rows[::-1]).repartition(5), pieces_per_shard=700
    )
    assert sorted(reordered_plan_df.collect()) == sorted(plan)


def test_edge_case_rows(spark):
    rows = [(1, None), (2, 0), (3, -4), (None, 5), (6, 5), (5, 5), (5, 5), (7, 20)]
    assert pack_sequences(make_sizes_df(spark, rows), {10: 10}).orderBy(
        "doc_id", "token_start"
    ).collect() == [
        (None, 0, 5, 3, 0, 10),
        *((doc_id, 0, 0, None, None, None) for doc_id in (1, 2, 3)),
        (5, 0, 5, 2, 0, 10),
        (6, 0, 5, 2, 5, 10),
        (7, 0, 10, 0, 0, 10),
        (7, 10, 10, 1, 0, 10),
    ]


def test_empty_input(spark):
    assert pack_sequences(make_sizes_df(spark, [])).collect() == []


def test_query_packs_every_token(spark, data_dir):
    doc_lengths = {
        row.doc_id: row.n_tokens
        for row in queries.token_counts(spark, data_dir).collect()
    }
    assert (
        validate_and_compute_fill_ratio(
            queries.sequence_packing(spark, data_dir).collect(),
            doc_lengths,
            DEFAULT_COSTS,
        )
        > 0.99
    )


def collect_filled_sequences(spark, documents, pad_id):
    sizes = [
        (doc_id, None if token_ids is None else len(token_ids))
        for doc_id, token_ids in documents
    ]
    plan_df = pack_sequences(make_sizes_df(spark, sizes), {4: 5, 8: 8})
    rows = [
        (
            doc_id,
            None if token_ids is None else np.array(token_ids, "<u4").tobytes(),
            "x",
            "y",
        )
        for doc_id, token_ids in documents
    ]
    sequences = (
        fill_sequences(plan_df, spark.createDataFrame(rows, ENCODED_SCHEMA), pad_id)
        .orderBy("sequence_id")
        .collect()
    )
    return [
        (np.frombuffer(row.token_ids, "<u4").tolist(), list(map(tuple, row.pieces)))
        for row in sequences
    ]


def test_sequences_contain_planned_tokens_followed_by_padding(spark):
    documents = [
        (1, list(range(100, 111))),
        (2, [50256] * 5),
        (3, [0, 255]),
        (3, [0, 255]),
        (4, []),
        (5, None),
    ]
    assert collect_filled_sequences(spark, documents, pad_id=70_000) == [
        (list(range(100, 108)), [(0, 8, 1, 0)]),
        ([50256] * 5 + [108, 109, 110], [(0, 5, 2, 0), (5, 3, 1, 8)]),
        ([0, 255, 70_000, 70_000], [(0, 2, 3, 0)]),
    ]


def test_pieces_with_null_or_ambiguous_doc_id_become_padding(spark):
    documents = [(None, [1, 2, 3]), (1, [4, 5]), (1, [6, 7]), (2, [8])]
    assert collect_filled_sequences(spark, documents, pad_id=9) == [
        ([9, 9, 9, 8], [(3, 1, 2, 0)]),
        ([9, 9, 9, 9], []),
    ]
    assert collect_filled_sequences(spark, [], pad_id=9) == []
