"""Jobs over demo run requests (``demo_runs``): generated skewed clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.formats import (
    AGGREGATION_TEMPLATE,
    TAP_TEMPLATE,
    count_json,
    event_text,
    templated,
)
from clickpulse.operators.windows import window_counts
from clickpulse.sources import generator
from clickpulse.sources.tables import demo_runs


def generate_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """The skewed clicks every valid demo run asks for."""
    return generator.generate_clicks(demo_runs(spark, folder))


def run_window_counts(clicks: DataFrame) -> DataFrame:
    """5-second counts per run and article of generated clicks."""
    return window_counts(clicks.select("run_id", "articleId", "eventTime"),
                         key=["run_id", "articleId"])


def click_counts_local_run(spark: SparkSession, folder: str) -> DataFrame:
    """The local demo job's log: one tap line per generated click and one
    aggregation line per run, article and 5-second window, all windows
    emitted when the bounded run ends. Runs with a non-positive rate are
    rejected and produce no lines."""
    clicks = generator.generate_clicks(demo_runs(spark, folder))
    events = clicks.select(
        "run_id", F.lit("event").alias("kind"),
        templated(TAP_TEMPLATE, event_text()).alias("line"))
    aggregations = run_window_counts(clicks).select(
        "run_id", F.lit("aggregation").alias("kind"),
        templated(AGGREGATION_TEMPLATE, count_json()).alias("line"))
    return events.unionByName(aggregations)
