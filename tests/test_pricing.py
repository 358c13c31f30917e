import math

from tests.rows import (
    make_df,
    make_pricing_dfs,
    make_profile_change,
    make_request,
    values,
)
from tillroll.operators import enrichment, validation
from tillroll.schemas import NET


def test_error_message_comes_from_first_failed_rule(spark):
    cases = [
        (3.0, "tea", None),
        (0.004, " ", None),
        (-1.0, "tea", "Invalid amount: -1.0"),
        (0.0, "tea", "Invalid amount: 0.0"),
        (-3.25, "", "Invalid amount: -3.25"),
        (None, "tea", "Invalid amount: null"),
        (math.nan, "tea", "Invalid amount: NaN"),
        (math.inf, None, "Invalid amount: Infinity"),
        (3.0, "", "Missing item field"),
        (3.0, None, "Missing item field"),
    ]
    requests = [
        make_request(i, amount=amount, item=item, user_id=None)
        for i, (amount, item, _) in enumerate(cases)
    ]
    validated_df = validation.apply_rules(
        make_df(spark, "order_requests", requests), validation.business_rules()
    )
    actual = values(
        validated_df.withColumn("is_valid", validation.is_valid()),
        "request_id",
        "error_message",
        "is_valid",
    )
    assert actual == [
        (i, message, message is None) for i, (*_, message) in enumerate(cases)
    ]


def test_enrichment_matches_keys_exactly_and_keeps_unmatched_orders(spark):
    users = ["ana", "ANA", "bo", "cy", None]
    requests_df = make_df(
        spark,
        "order_requests",
        (make_request(i, user_id=user, amount=1.15) for i, user in enumerate(users)),
    )
    enriched_df = enrichment.enrich(requests_df, *make_pricing_dfs(spark))
    assert values(
        enriched_df, "request_id", "customer_name", "customer_tier", "discount", NET
    ) == [
        (0, "Ana", "GOLD", 0.1, 1.03),
        (1, "UNKNOWN", "UNKNOWN", 0.0, 1.15),
        (2, "Bo", "gold", 0.0, 1.15),
        (3, "UNKNOWN", "UNKNOWN", 0.0, 1.15),
        (4, "UNKNOWN", "UNKNOWN", 0.0, 1.15),
    ]


def test_as_of_join_uses_profile_in_effect_at_order_time(spark):
    changes = [
        make_profile_change(0, "SILVER", 10),
        make_profile_change(1, "GOLD", 10),
        make_profile_change(2, "PLATINUM", 30),
        make_profile_change(3, None, 20),
    ]
    requests = [
        *(make_request(second) for second in (9, 10, 19, 20, 30)),
        make_request(31, user_id=None),
    ]
    profile_log_df = make_df(spark, "profile_log", changes * 2)
    enriched_df = enrichment.with_customer_as_of(
        make_df(spark, "order_requests", requests), profile_log_df
    )
    tiers = dict(values(enriched_df, "request_id", "customer_tier"))
    assert tiers == {
        9: "UNKNOWN",
        10: "GOLD",
        19: "GOLD",
        20: "UNKNOWN",
        30: "PLATINUM",
        31: "UNKNOWN",
    }
