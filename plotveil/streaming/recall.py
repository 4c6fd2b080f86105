"""Key-value lookups across micro-batches, backed by Spark's state store.

In update mode, an aggregation emits the full group for each key in the batch and reads no other
groups. Set aggregations can also be chained, since adding a value to a set is idempotent. Spark's
correctness check can't distinguish them from sums, so jobs must start with `CHAINED_STATE_CONFIG`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotveil.operators.joins import union_all

CHAINED_STATE_CONFIG = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}

_NUM_BUCKETS = 4096


def _explode_group(df: DataFrame, column: str, *group_columns: str) -> DataFrame:
    grouped = df.groupBy(*group_columns).agg(F.collect_set(column).alias(column))
    return grouped.withColumn(column, F.explode(column))


def lookup_values_by_key(entries: DataFrame, *lookup_keys: DataFrame) -> DataFrame:
    """Return every distinct `value` seen for each `key` in this batch's `entries` or `lookup_keys`.

    Each key's values are hashed into buckets (the `page` column), and the key stores only the ids
    of its non-empty buckets. Most keys therefore cost two state reads, and a hot key's values are
    spread across tasks.
    """
    bucketed = entries.withColumn("page", F.pmod(F.hash("value"), F.lit(_NUM_BUCKETS)))
    batch_keys = union_all([bucketed.drop("value"), *lookup_keys], allow_missing=True)
    buckets = _explode_group(batch_keys, "page", "key")
    values = _explode_group(
        union_all([bucketed, buckets], allow_missing=True), "value", "key", "page"
    )
    return values.drop("page")
