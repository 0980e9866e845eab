"""Archived tables stored as one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``).

    Known tables are read with their declared schema, so a file written with
    extra columns or in another column order still yields the same columns,
    and only the columns a query uses are read from disk.
    """
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def click_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "click_events")


def click_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "click_messages")


def count_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "count_messages")


def offset_commits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "offset_commits")


def producer_sends(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "producer_sends")


def demo_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "demo_runs")


def job_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "job_log_lines")
