import json
import math
import random
from collections import defaultdict

from tests.rows import archived, avro_frame, make_df, make_request, values
from tillroll.jobs import publish


def test_publish_rejects_only_schema_violations(spark, space):
    valid = [
        make_request(1, amount=math.nan),
        make_request(2, amount=-0.0, item="", user_id=""),
        make_request(3, source=None),
    ]
    invalid = [make_request(4, order_id=2**31), make_request(5, item=None)]
    counts = publish.publish_orders(
        make_df(spark, "order_requests", (valid + invalid) * 2), space
    )

    assert counts == (3, 2)
    assert values(
        publish.order_log(space).read(),
        "request_id",
        "msg_key",
        "msg_time",
        "msg_value",
    ) == [
        (
            row["request_id"],
            row["user_id"].encode(),
            row["received_at"],
            avro_frame(row),
        )
        for row in valid
    ]
    rejected = values(
        publish.rejected_requests_table(space).read(), "request_id", "reason"
    )
    assert rejected == [(4, "order_id exceeds 32 bits"), (5, "item is null")]


def test_offsets_follow_arrival_order_and_stay_contiguous_across_runs(
    spark, space, short_slices
):
    rng = random.Random(4)
    users = [rng.choice(["walk-in", f"user-{rng.randrange(30)}"]) for _ in range(400)]
    requests = [make_request(i, i // 7, user_id=user) for i, user in enumerate(users)]
    for rows, expected_count in ((requests[:250], 250), (requests, 150), (requests, 0)):
        requests_df = make_df(spark, "order_requests", rng.sample(rows, len(rows)))
        assert publish.publish_orders(requests_df, space) == (expected_count, 0)

    offsets_by_partition = defaultdict(list)
    partitions_by_key = defaultdict(set)
    for _, key, partition, offset in values(
        publish.order_log(space).read(),
        "request_id",
        "msg_key",
        "partition_id",
        "msg_offset",
    ):
        offsets_by_partition[partition].append(offset)
        partitions_by_key[key].add(partition)
    assert set(offsets_by_partition) == {0, 1, 2}
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert all(len(partitions) == 1 for partitions in partitions_by_key.values())


def test_archived_orders_are_republished_exactly_once(spark, space):
    orders_df = make_df(
        spark,
        "order_history",
        [archived(0, order_id=2**40), archived(1, None, user_id=None)] * 2,
    )
    publish.publish_json(orders_df.filter("msg_offset = 0"), space)
    published = values(
        publish.publish_json(orders_df, space).read(),
        "msg_offset",
        "msg_key",
        "msg_value",
    )
    assert [(key, json.loads(value)["order_id"]) for _, key, value in published] == [
        (b"ana", 2**40),
        (None, 1),
    ]
