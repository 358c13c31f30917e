"""Group accounts into households by shared email addresses."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import sum_pounds_or_zero
from tillroll.operators.components import connected_components
from tillroll.operators.joins import join_aggregates
from tillroll.operators.spend import spend_by_user
from tillroll.session import materialize

# Prefixes that distinguish user nodes from email address nodes in the same graph.
_USER, _ADDRESS = "u", "@"


def assign_households(
    profiles: DataFrame, profile_log: DataFrame, orders: DataFrame
) -> DataFrame:
    """Assign each account to a household: all accounts transitively connected by shared email addresses.

    Edges connect users to addresses rather than to each other, so an address shared by a million accounts produces
    only a million edges. A user without an address gets a self-loop.
    """
    emails = profiles.select("user_id", "email").unionByName(
        profile_log.select("user_id", "profile.email")
    )
    address = F.translate(
        F.trim("email"), string.ascii_uppercase, string.ascii_lowercase
    )
    user_node = F.concat(F.lit(_USER), "user_id")
    target_node = F.when(address != "", F.concat(F.lit(_ADDRESS), address)).otherwise(
        user_node
    )
    edges = emails.select(user_node.alias("a"), target_node.alias("b")).distinct()

    members = materialize(
        connected_components(edges)
        .filter(F.col("node").startswith(_USER))
        .select(F.substr("node", F.lit(len(_USER) + 1)).alias("user_id"), "component")
        .join(spend_by_user(orders), "user_id", "left")
    )
    totals = members.groupBy("component").agg(
        F.min("user_id").alias("household_id"),
        F.count("*").alias("accounts"),
        sum_pounds_or_zero("spent_cents").alias("household_spend"),
    )
    return join_aggregates(members, totals, ["component"]).drop(
        "component", "spent_cents"
    )
