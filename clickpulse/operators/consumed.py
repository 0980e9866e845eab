"""Which offsets of a topic were read, as ranges, so that reading them again counts nothing.

Ranges are kept within blocks of offsets. All work on them is therefore split
by partition and block, however long a partition is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Offsets per block.
BLOCK = 1 << 20
KEY = ["topic", "kafka_partition", "block"]
RANGES = "topic string, kafka_partition int, block long, first long, last long"


def _with_block(records: DataFrame) -> DataFrame:
    return records.withColumn("block", F.expr(f"kafka_offset div {BLOCK}"))


def consumed_ranges(records: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The offsets of ``records`` and of the ``known`` ranges as gapless ranges
    (``first`` to ``last``, both included)."""
    offsets = _with_block(records.select("topic", "kafka_partition", "kafka_offset").distinct())
    ranges = offsets.select(*KEY, F.col("kafka_offset").alias("first"), F.col("kafka_offset").alias("last"))
    if known is not None:
        ranges = ranges.union(known.select(*KEY, "first", "last"))
    order = Window.partitionBy(*KEY).orderBy("first", "last")
    so_far = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first") <= so_far + 1, 0).otherwise(1)
    numbered = ranges.withColumn("_opens", opens).withColumn(
        "_range", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*KEY, "_range").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_range")


def not_consumed(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The ``records`` whose offset lies in none of the ``ranges``."""
    starts = ranges.select(*KEY, F.col("first").alias("kafka_offset"), F.col("last").alias("_last"), F.lit(0).alias("_record"))
    both = _with_block(records).withColumn("_record", F.lit(1)).unionByName(starts, allowMissingColumns=True)
    # Ranges of a block do not overlap, so the last one that began is the only one that can hold an offset.
    reached = F.max("_last").over(Window.partitionBy(*KEY).orderBy("kafka_offset", "_record").rowsBetween(
        Window.unboundedPreceding, 0))
    return both.withColumn("_reached", reached).where(
        (F.col("_record") == 1) & (F.col("_reached").isNull() | (F.col("_reached") < F.col("kafka_offset")))).select(
        *records.columns)
