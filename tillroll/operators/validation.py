"""Order validation: wire schema checks for publishing and business rules for processing."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import avro
from tillroll.functions.money import is_positive

# Consumers of the dead-letter log depend on these exact error messages.
INVALID_AMOUNT = "Invalid amount: "
MISSING_ITEM = "Missing item field"
UNDECODABLE = "Undecodable message"


class Rule(NamedTuple):
    cause: str
    is_broken: Column
    message: Column


def business_rules() -> list[Rule]:
    """Return the business rules in evaluation order. A whitespace-only item is valid."""
    amount, item = F.col("amount"), F.col("item")
    amount_text = F.coalesce(amount.cast("string"), F.lit("null"))
    return [
        Rule(
            "invalid_amount",
            amount.isNull() | ~is_positive(amount),
            F.concat(F.lit(INVALID_AMOUNT), amount_text),
        ),
        Rule("missing_item", item.isNull() | (item == ""), F.lit(MISSING_ITEM)),
    ]


def is_valid() -> Column:
    """Return whether an order passes all business rules. The result is never null."""
    valid = F.lit(True)
    for rule in business_rules():
        valid &= ~rule.is_broken
    return valid


def apply_rules(orders: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Add the `cause` and `error_message` of the first rule each order violates. Both are null for valid orders."""
    rules = list(rules)
    return orders.withColumns(
        {
            "cause": F.coalesce(
                *(F.when(rule.is_broken, rule.cause) for rule in rules)
            ),
            "error_message": F.coalesce(
                *(F.when(rule.is_broken, rule.message) for rule in rules)
            ),
        }
    )


def schema_violation() -> Column:
    """Return the reason an order cannot be serialized with the current Avro schema, or null if it conforms."""
    fields = avro.WRITER_SCHEMAS[avro.CURRENT_SCHEMA_ID].items()
    null_errors = [
        F.when(F.col(name).isNull(), f"{name} is null")
        for name, field_type in fields
        if field_type != "optional"
    ]
    overflow_errors = [
        F.when(
            ~F.col(name).between(avro.INT_MIN, avro.INT_MAX), f"{name} exceeds 32 bits"
        )
        for name, field_type in fields
        if field_type == "int"
    ]
    return F.coalesce(*null_errors, *overflow_errors)
