"""Jobs over the archived text logs of earlier job runs (``job_log_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import logs
from clickpulse.sources.tables import job_log_lines


def parse_tap_log(spark: SparkSession, folder: str) -> DataFrame:
    """Click events recovered from the tap's log lines."""
    return logs.parse_tap_lines(job_log_lines(spark, folder))


def parse_aggregation_log(spark: SparkSession, folder: str) -> DataFrame:
    """Window counts recovered from the aggregation log lines."""
    return logs.parse_aggregation_lines(job_log_lines(spark, folder))


def log_tap_vs_aggregation(spark: SparkSession, folder: str) -> DataFrame:
    """Host, article and window keys where logged counts and tapped events disagree."""
    lines = job_log_lines(spark, folder)
    return logs.tap_vs_aggregation(logs.parse_tap_lines(lines), logs.parse_aggregation_lines(lines))


def log_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Warning and error lines grouped by host, level and masked first line."""
    return logs.error_summary(job_log_lines(spark, folder))
