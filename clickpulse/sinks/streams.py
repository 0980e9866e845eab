"""Streaming outputs: idempotent per-batch writes for update-mode results and
the tap log, and reading their final state back."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.errors import AnalysisException

BATCH = "batch_id"


class BatchChanges:
    """``foreachBatch`` target that stores each micro-batch's rows under
    ``batch_id=<id>``. A batch replayed after a failure overwrites its own
    folder, so the stored changes are exactly-once."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")


def read_output(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """A sink's output folder, or an empty result when nothing was written."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def latest_per_key(spark: SparkSession, path: str, key: list[str], schema: StructType) -> DataFrame:
    """The newest stored change of every key: the final state of an
    update-mode stream written by :class:`BatchChanges` with row ``schema``."""
    stored = StructType([*schema.fields, StructField(BATCH, IntegerType())])
    changes = read_output(spark, path, stored)
    values = [c for c in schema.fieldNames() if c not in key]
    newest = F.max_by(F.struct(*values), F.col(BATCH))
    return changes.groupBy(*key).agg(newest.alias("_v")).select(*key, *[f"_v.{c}" for c in values])


class TapLog:
    """``foreachBatch`` target for the tap: the templated lines as a text log
    under ``<log>/batch_id=<id>``, and the same lines with their record's coordinates under
    ``<index>/batch_id=<id>``. Each batch overwrites its own folders, so a
    replayed batch logs once."""

    def __init__(self, log_path: str, index_path: str):
        self.log_path = log_path
        self.index_path = index_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows.select("line").write.mode("overwrite").text(f"{self.log_path}/{BATCH}={batch_id}")
            rows.write.mode("overwrite").parquet(f"{self.index_path}/{BATCH}={batch_id}")
        finally:
            rows.unpersist()
