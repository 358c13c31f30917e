"""Helpers that let this package's functions accept a column or a column name, like Spark's built-ins."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row.

    Predicate pushdown moves a filter below the projection and duplicates the column's expression. A filter on a
    generator's output is not pushed down.
    """
    return F.explode(F.array(expr))
