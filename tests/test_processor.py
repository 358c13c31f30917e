import json
import re
from dataclasses import replace

import pytest

from tests.rows import (
    ORDER,
    Feed,
    avro_message,
    make_envelope,
    make_df,
    make_dead_letter,
    make_pricing_dfs,
    values,
)
from tillroll.jobs import replay
from tillroll.schemas import DEAD_LETTER, PROCESSED_ORDER
from tillroll.streaming import processor

ISO_TIMESTAMP_PATTERN = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ")

# Synthetic test data: one valid order, one violation of each validation rule, and an undecodable payload.
MESSAGES = [
    avro_message(0, b"\xff", amount=1.25, source=None),
    avro_message(1, b"\xfe", amount=-1.0, item=""),
    avro_message(2, b"ana", item=""),
    make_envelope(3) | {"msg_key": b"", "msg_value": b"junk"},
]


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path, "order_log").send(*MESSAGES, *MESSAGES)


def test_routes_each_message_to_processed_log_or_dlq_with_original_key(
    spark, space, feed
):
    assert processor.run_processor(feed.stream(), *make_pricing_dfs(spark), space) == (
        1,
        3,
    )

    [(key, value, *columns)] = values(
        processor.processed_log(space).read(), "msg_key", "msg_value", *PROCESSED_ORDER
    )
    order = json.loads(value)
    assert key == b"\xff" and list(order.items()) == list(zip(PROCESSED_ORDER, columns))
    assert ISO_TIMESTAMP_PATTERN.fullmatch(order.pop("processed_at"))
    assert order == ORDER | {
        "amount": 1.25,
        "source": None,
        "customer_name": "Ana",
        "customer_tier": "GOLD",
        "discount": 0.1,
        "amount_after_discount": 1.12,
        "processor_version": "processor-v1",
    }

    dlq_rows = values(processor.dead_letter_log(space).read(), "msg_key", "msg_value")
    dead_letters = {key: json.loads(value) for key, value in dlq_rows}
    assert all(list(record) == list(DEAD_LETTER) for record in dead_letters.values())
    assert all(
        ISO_TIMESTAMP_PATTERN.fullmatch(record.pop("failed_at"))
        for record in dead_letters.values()
    )
    assert {key: tuple(record.values()) for key, record in dead_letters.items()} == {
        b"\xfe": ("log", 0, 1, None, "PersistentError", "Invalid amount: -1.0"),
        b"ana": ("log", 0, 2, "ana", "PersistentError", "Missing item field"),
        b"": ("log", 0, 3, None, "PersistentError", "Undecodable message"),
    }


def test_restart_without_new_input_writes_nothing(spark, space, feed):
    processor.run_processor(feed.stream(), *make_pricing_dfs(spark), space)
    parts_before = processor.processed_log(space).parts()
    assert processor.run_processor(feed.stream(), *make_pricing_dfs(spark), space) == (
        1,
        3,
    )
    assert processor.processed_log(space).parts() == parts_before


def test_rejects_output_written_with_different_checkpoint(spark, space, feed, tmp_path):
    processor.run_processor(feed.stream(), *make_pricing_dfs(spark), space)
    with pytest.raises(ValueError, match="another checkpoint"):
        processor.run_processor(
            feed.stream(),
            *make_pricing_dfs(spark),
            replace(space, checkpoint=str(tmp_path / "other"))
        )


def test_dead_letter_replay_is_idempotent(spark, space):
    dlq_df = make_df(
        spark,
        "dead_letter_log",
        [
            make_dead_letter(i, source_offset)
            for i, source_offset in enumerate([0, 0, 1, 3, 99])
        ]
        * 2,
    )
    order_log_df = make_df(spark, "order_log", [*MESSAGES, *MESSAGES, avro_message(4)])
    for _ in range(2):
        replay.replay_dead_letters(
            dlq_df, order_log_df, *make_pricing_dfs(spark), space
        )
        assert values(
            replay.recovered_log(space).read(), "msg_offset", "msg_key", "letters"
        ) == [(0, b"\xff", 2)]
        unrecovered = values(
            replay.unrecovered_table(space).read(), "msg_offset", "outcome"
        )
        assert unrecovered == [(1, "invalid"), (3, "undecodable"), (99, "expired")]
