"""Join per-key aggregates back to their source rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` with `aggregates`, which must have one row per key. The join is null-safe.

    Adaptive query execution only splits a skewed key across tasks if the join does not share its shuffle with an
    upstream or downstream aggregation on the same keys. Using a struct as the join key forces a separate shuffle.
    """
    join_key = F.struct(*keys)
    keyed_aggregates = aggregates.withColumn("_key", join_key).drop(*keys)
    return df.join(keyed_aggregates, join_key == F.col("_key"), how).drop("_key")
