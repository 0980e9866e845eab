"""Decode raw topic records into typed clicks and counts, with a reason for
every record that is set aside.

Click reasons, the first that applies wins:

* ``null_payload``: the record has no value.
* ``malformed``: the value is not one UTF-8 JSON object (empty, ``null``,
  not JSON, truncated, an array, single-quoted). Text after a complete object
  is ignored.
* ``bad_action``: ``action`` is present and neither ``"CLICK"`` nor the
  number 0 (its ordinal). A missing or null action is accepted.
* ``bad_event_time``: ``eventTime`` is missing, null, not a number or an
  integer string, beyond 64 bits, or outside years 1 to 9999.
* ``bad_article_id``: ``articleId`` is missing, null, an object or an array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import json as J
from clickpulse.functions.time import in_timestamp_range

CLICK_REASONS = ["null_payload", "malformed", "bad_action", "bad_event_time", "bad_article_id"]
COUNT_REASONS = ["null_payload", "malformed", "bad_article_id", "bad_count", "bad_window"]

PARSED = "_payload"


def typed_fields(parsed: DataFrame, fields: list[str]) -> DataFrame:
    """Add ``_t_<field>``, the JSON type of each payload field, computed once."""
    p = F.col(PARSED)
    return parsed.select(
        "*", *[J.json_type(p.getField(f)).alias(f"_t_{f}") for f in fields]
    )


def emit_fields(df: DataFrame, keep: list[str], outputs: list[tuple[str, Column]]) -> DataFrame:
    """Project ``keep`` plus the decoded ``outputs``.

    The outputs leave through a one-row ``inline`` generator, so filters on
    them (``reason IS NULL``, say) stay above it instead of being rewritten
    onto the raw payload, which would parse each record once per reference.
    """
    computed = df.select(*keep, *[c.alias(n) for n, c in outputs])
    passed = F.struct(*[F.col(n) for n, _ in outputs])
    return computed.select(*keep, F.inline(F.array(passed)))


def _click_checks(value: str) -> list[Column]:
    """Per-field checks of a click payload, each a small expression over the
    parsed payload and its field types."""
    p = F.col(PARSED)
    action = p.getField("action")
    t_article, t_action = F.col("_t_articleId"), F.col("_t_action")
    action_absent = t_action.isNull() | (t_action == F.lit("VOID"))
    action_ok = (
        action_absent
        | ((t_action == F.lit("STRING")) & (J.as_text(action) == F.lit("CLICK")))
        | (t_action.isin(J.INTEGRAL_TYPES) & (J.as_long(action) == F.lit(0)))
    )
    article_ok = (
        t_article.isNotNull() & (t_article != F.lit("VOID"))
        & ~t_article.startswith("OBJECT") & ~t_article.startswith("ARRAY")
    )
    return [
        J.is_malformed(p, value).alias("_malformed"),
        action_absent.alias("_action_absent"),
        action_ok.alias("_action_ok"),
        J.integer_millis(p.getField("eventTime"), F.col("_t_eventTime")).alias("_millis"),
        article_ok.alias("_article_ok"),
    ]


def _click_reason(value: str) -> Column:
    """The first failing check, from the check columns."""
    millis = F.col("_millis")
    return (
        F.when(F.col(value).isNull(), F.lit("null_payload"))
        .when(F.col("_malformed"), F.lit("malformed"))
        .when(~F.col("_action_ok"), F.lit("bad_action"))
        .when(millis.isNull() | ~in_timestamp_range(millis), F.lit("bad_event_time"))
        .when(~F.col("_article_ok"), F.lit("bad_article_id"))
    )


def _click_fields(value: str) -> list[tuple[str, Column]]:
    """Reason and typed fields of a click payload, from the reason column."""
    accepted = F.col("_reason").isNull()
    article = F.col(PARSED).getField("articleId")
    # Only payloads with a numeric id are read a second time, for its text.
    is_text = F.col("_t_articleId").isin("STRING", "BOOLEAN")
    return [
        ("reason", F.col("_reason")),
        ("articleId", F.when(accepted & is_text, J.as_text(article))
         .when(accepted, J.number_text(value, "articleId"))),
        ("action", F.when(accepted & ~F.col("_action_absent"), F.lit("CLICK"))),
        ("eventTime", F.when(accepted, F.col("_millis"))),
    ]


_CLICK_FIELDS = ["articleId", "action", "eventTime"]
_COUNT_FIELDS = ["articleId", "count", "windowStart", "windowEnd"]


def _with_reason(messages: DataFrame, value: str) -> DataFrame:
    """Messages with their parsed payload, the checks of its fields and ``_reason``."""
    parsed = messages.withColumn(PARSED, J.parse_fields(value, _CLICK_FIELDS))
    # Small steps: field types, per-field checks, then the reason. One large
    # expression would exceed the size whole-stage code generation compiles and
    # fall back to interpreted evaluation.
    checked = typed_fields(parsed, _CLICK_FIELDS).select("*", *_click_checks(value))
    return checked.select("*", _click_reason(value).alias("_reason"))


def click_reasons(messages: DataFrame, value: str = "value") -> DataFrame:
    """Every record with its ``reason`` alone, for jobs that need no typed fields."""
    keep = [c for c in messages.columns if c != "reason"]
    return emit_fields(_with_reason(messages, value), keep, [("reason", F.col("_reason"))])


def classify_clicks(messages: DataFrame, value: str = "value") -> DataFrame:
    """Every record with ``reason`` (null when accepted) and, for accepted
    ones, ``articleId``, ``action`` and ``eventTime``. Other columns are kept.

    Each payload is parsed once. Works unchanged on a streaming DataFrame, so
    the live job and backfills decode alike.
    """
    keep = [c for c in messages.columns if c not in _CLICK_FIELDS + ["reason"]]
    return emit_fields(_with_reason(messages, value), keep, _click_fields(value))


ACCEPTED, REJECTED = "accepted", "rejected"


def with_outcome(classified: DataFrame) -> DataFrame:
    """Classified records with ``outcome`` (``accepted`` or ``rejected``) for
    partitioning one decoded table into the typed table and the quarantine.
    The raw value is kept only where it is needed, on rejected records."""
    rejected_row = F.col("reason").isNotNull()
    return classified.withColumn(
        "outcome", F.when(rejected_row, F.lit(REJECTED)).otherwise(F.lit(ACCEPTED))
    ).withColumn("value", F.when(rejected_row, F.col("value")))


def accepted_clicks(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).drop("reason")


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull())


def reason_counts(classified: DataFrame) -> DataFrame:
    """Records per reason, ``accepted`` standing for no reason."""
    return (
        classified.select(F.coalesce("reason", F.lit("accepted")).alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def classify_counts(messages: DataFrame, value: str = "value") -> DataFrame:
    """Output-topic records with ``reason`` and, when it is null, the typed
    ``articleId``, ``count``, ``windowStart`` and ``windowEnd``.

    Reasons, first that applies: ``null_payload``, ``malformed``,
    ``bad_article_id`` (missing, null or not a string), ``bad_count`` (missing,
    not a JSON integer or below 1; a quoted count is bad), ``bad_window``
    (a bound missing or not an integer, or the end not after the start).
    """
    p = F.col(PARSED)

    def integral(field: str) -> Column:
        return F.coalesce(F.col(f"_t_{field}").isin(J.INTEGRAL_TYPES), F.lit(False))

    keep = [c for c in messages.columns if c not in _COUNT_FIELDS + ["reason"]]
    parsed = messages.withColumn(PARSED, J.parse_fields(value, _COUNT_FIELDS))
    checked = typed_fields(parsed, _COUNT_FIELDS).select(
        "*",
        J.is_malformed(p, value).alias("_malformed"),
        F.coalesce(F.col("_t_articleId") == F.lit("STRING"), F.lit(False)).alias("_article_ok"),
        J.as_long(p.getField("count")).alias("_count"),
        J.as_long(p.getField("windowStart")).alias("_start"),
        J.as_long(p.getField("windowEnd")).alias("_end"),
        integral("count").alias("_count_int"),
        (integral("windowStart") & integral("windowEnd")).alias("_bounds_int"),
    )
    count_v, start_v, end_v = F.col("_count"), F.col("_start"), F.col("_end")
    reason = (
        F.when(F.col(value).isNull(), F.lit("null_payload"))
        .when(F.col("_malformed"), F.lit("malformed"))
        .when(~F.col("_article_ok"), F.lit("bad_article_id"))
        .when(~F.col("_count_int") | count_v.isNull() | (count_v < 1), F.lit("bad_count"))
        .when(~F.col("_bounds_int") | start_v.isNull() | end_v.isNull() | (end_v <= start_v),
              F.lit("bad_window"))
    )
    reasoned = checked.select("*", reason.alias("_reason"))
    ok = F.col("_reason").isNull()
    return emit_fields(reasoned, keep, [
        ("articleId", F.when(ok, J.as_text(p.getField("articleId")))),
        ("count", F.when(ok, count_v)),
        ("windowStart", F.when(ok, start_v)),
        ("windowEnd", F.when(ok, end_v)),
        ("reason", F.col("_reason")),
    ])
