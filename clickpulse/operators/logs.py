"""Recover events and counts from the text logs of earlier job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import json as J
from clickpulse.functions.formats import AGGREGATION_TEMPLATE, template_prefix
from clickpulse.functions.time import window_start
from clickpulse.operators.decode import PARSED, emit_fields, typed_fields

# A whole tap line: the article is everything up to the last ", Action: "
# before the final ", EventTime: <integer>".
TAP_LINE = r"(?s)^Received event: ArticleId: (.*), Action: (.*?), EventTime: (-?[0-9]+)\z"


def _null_word(c):
    return F.when(c == F.lit("null"), F.lit(None).cast("string")).otherwise(c)


def parse_tap_lines(lines: DataFrame) -> DataFrame:
    """Events from whole tap lines; ``null`` stands for a missing article or
    action. Other lines, truncated ones included, give no row."""
    m = F.col("message")
    return lines.where(m.rlike(TAP_LINE)).select(
        "line_id", "host", "logged_at",
        _null_word(F.regexp_extract(m, TAP_LINE, 1)).alias("articleId"),
        _null_word(F.regexp_extract(m, TAP_LINE, 2)).alias("action"),
        F.regexp_extract(m, TAP_LINE, 3).try_cast("bigint").alias("eventTime"),
    )


_AGG_FIELDS = ["articleId", "count", "windowStart", "windowEnd"]


def parse_aggregation_lines(lines: DataFrame) -> DataFrame:
    """Counts from lines holding ``Aggregation: `` and a count JSON object with
    a string article and integer count and bounds; truncated or other lines
    give no row."""
    prefix = template_prefix(AGGREGATION_TEMPLATE)
    candidates = lines.where(F.col("message").startswith(prefix)).select(
        "line_id", "host", F.expr(f"substring(message, {len(prefix) + 1})").alias("_body"))
    parsed = candidates.withColumn(PARSED, J.parse_fields("_body", _AGG_FIELDS))
    p = F.col(PARSED)
    ok = (
        ~J.is_malformed(p, "_body")
        & F.coalesce(F.col("_t_articleId") == F.lit("STRING"), F.lit(False))
    )
    for f in _AGG_FIELDS[1:]:
        ok = ok & F.coalesce(F.col(f"_t_{f}").isin(J.INTEGRAL_TYPES), F.lit(False))
    out = emit_fields(typed_fields(parsed, _AGG_FIELDS), ["line_id", "host"], [
        ("_ok", ok),
        ("articleId", J.as_text(p.getField("articleId"))),
        *[(f, J.as_long(p.getField(f))) for f in _AGG_FIELDS[1:]],
    ])
    return out.where(F.col("_ok")).drop("_ok")


def tap_vs_aggregation(taps: DataFrame, aggregations: DataFrame, size_ms: int = 5000) -> DataFrame:
    """Per host, article and window: events the tap logged against counts the
    aggregation logged; only keys where the two differ."""
    tapped = (
        taps.where(F.col("articleId").isNotNull() & F.col("eventTime").isNotNull())
        .select("host", "articleId", window_start("eventTime", size_ms).alias("windowStart"))
        .groupBy("host", "articleId", "windowStart")
        .agg(F.count(F.lit(1)).alias("tapped"))
    )
    logged = aggregations.groupBy("host", "articleId", "windowStart").agg(
        F.sum("count").cast("long").alias("logged"))
    zero = F.lit(0).cast("long")
    both = tapped.join(logged, ["host", "articleId", "windowStart"], "full_outer").select(
        "host", "articleId", "windowStart",
        F.coalesce("tapped", zero).alias("tapped"), F.coalesce("logged", zero).alias("logged"))
    return both.where(F.col("tapped") != F.col("logged"))


def error_summary(lines: DataFrame) -> DataFrame:
    """WARN and ERROR lines per host, level and first message line with
    digits masked as ``#``, with their count and first and last time."""
    head = F.regexp_replace(F.regexp_extract("message", r"^[^\r\n]*", 0), "[0-9]", "#")
    return (
        lines.where(F.col("level").isin("WARN", "ERROR"))
        .select("host", "level", head.alias("head"), "logged_at")
        .groupBy("host", "level", "head")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("logged_at").alias("first_at"),
             F.max("logged_at").alias("last_at"))
    )
