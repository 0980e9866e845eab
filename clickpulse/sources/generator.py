"""Skewed demo clicks, generated from run requests.

A run asks for ``n_events`` clicks released at ``events_per_second``. Its
clicks come in decks of 55: article ``i`` appears exactly ``i`` times in each
deck for ``i`` = 1..10, so article 10 takes 10/55 of all clicks. The order
inside a deck is a permutation fixed by the run's ``order_key``; a final
partial deck is a prefix of a full one. Click ``seq`` is stamped
``start_ms + seq * (1000 div events_per_second)``.

Runs are cut into chunks of decks and the chunks spread over tasks, so a
run of any size is generated in parallel without passing through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.schemas import END_OF_INPUT

# Ten articles; article i is dealt i times per deck of 1 + 2 + ... + 10 = 55.
ARTICLES = 10
DECK_SIZE = ARTICLES * (ARTICLES + 1) // 2


def run_requests(runs: DataFrame) -> DataFrame:
    """Run requests with ``reason``: ``no_events`` when fewer than one click is
    asked for, ``bad_rate`` when the release rate is not positive, else null."""
    reason = (
        F.when(F.col("n_events").isNull() | (F.col("n_events") < 1), F.lit("no_events"))
        .when(F.col("events_per_second").isNull() | (F.col("events_per_second") <= 0),
              F.lit("bad_rate"))
    )
    return runs.withColumn("reason", reason)


def valid_runs(runs: DataFrame) -> DataFrame:
    return run_requests(runs).where(F.col("reason").isNull()).drop("reason")


def rejected_runs(runs: DataFrame) -> DataFrame:
    return run_requests(runs).where(F.col("reason").isNotNull())


def article_of_slot(slot: F.Column) -> F.Column:
    """Article dealt at ``slot`` (0..54) of an unshuffled deck: slots
    [i(i-1)/2, i(i+1)/2) hold article i, so i = floor((1 + sqrt(1 + 8 slot)) / 2)."""
    return F.floor((F.lit(1.0) + F.sqrt(F.lit(1.0) + F.lit(8.0) * slot)) / F.lit(2.0)).cast("int")


_SLOT_BITS = 63  # low six bits of a card hold its slot (0..54)


def _deck_order(order_key: F.Column, deck: F.Column) -> F.Column:
    """The 55 slots of ``deck`` in the run's dealing order, as cards: a hash
    of (order key, deck, slot) with the slot in its low six bits, sorted.
    Sorting plain 64-bit numbers is cheap, and equal hash bits fall back to
    slot order, so the order is fixed by the key alone."""
    return F.array_sort(F.transform(
        F.sequence(F.lit(0), F.lit(DECK_SIZE - 1)),
        lambda s: F.xxhash64(order_key, deck, s).bitwiseAND(F.lit(~_SLOT_BITS))
        .bitwiseOR(s.cast("long")),
    ))


def _slot(card: F.Column) -> F.Column:
    return card.bitwiseAND(F.lit(_SLOT_BITS)).cast("int")


def generate_clicks(runs: DataFrame, decks_per_chunk: int = 4096) -> DataFrame:
    """The clicks of every valid run: ``run_id, seq, articleId, action, eventTime``."""
    r = valid_runs(runs).select(
        "run_id", "n_events", "start_ms", "order_key",
        (F.lit(1000) / F.col("events_per_second")).cast("long").alias("step_ms"),
        F.ceil(F.col("n_events") / F.lit(DECK_SIZE)).cast("long").alias("decks"),
    )
    chunks = r.select(
        "*",
        F.explode(F.sequence(F.lit(0).cast("long"),
                             F.ceil(F.col("decks") / F.lit(decks_per_chunk)).cast("long") - 1))
        .alias("chunk"),
    )
    # One row per chunk is cheap to shuffle; hashing on (run, chunk) spreads
    # the expansion of large runs over all tasks. The partition count is
    # given, so adaptive execution does not merge the tiny chunk rows back
    # into one task.
    parts = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    spread = chunks.repartition(parts, "run_id", "chunk")
    first = F.col("chunk") * F.lit(decks_per_chunk)
    last = F.least(first + F.lit(decks_per_chunk), F.col("decks")) - 1
    decks = spread.select("run_id", "n_events", "start_ms", "order_key", "step_ms",
                          F.explode(F.sequence(first, last)).alias("deck"))
    shuffled = _deck_order(F.col("order_key"), F.col("deck"))
    dealt = decks.select("run_id", "n_events", "start_ms", "step_ms", "deck",
                         F.posexplode(shuffled).alias("pos", "card"))
    seq = F.col("deck") * F.lit(DECK_SIZE) + F.col("pos")
    return dealt.select(
        "run_id",
        seq.alias("seq"),
        article_of_slot(_slot(F.col("card"))).cast("string").alias("articleId"),
        F.lit("CLICK").alias("action"),
        (F.col("start_ms") + seq * F.col("step_ms")).alias("eventTime"),
        "n_events",
    ).where(F.col("seq") < F.col("n_events")).drop("n_events")


def rate_clicks(spark: SparkSession, n_events: int, events_per_second: int, start_ms: int,
                order_key: str, live: bool = False) -> DataFrame:
    """One run's clicks as a rate-limited stream, in ``seq`` order.

    Spark's rate source numbers rows 0, 1, 2, ...; row ``seq`` gets the click
    :func:`generate_clicks` gives it. The row after the last click is an
    end-of-input marker: only its ``end_of_input_ms`` is set, to the last
    click's time. Later rows are dropped. With ``live`` rows are released at ``events_per_second``; else
    each micro-batch holds one second's worth (the ``rate-micro-batch``
    source), which makes runs repeatable.
    """
    if n_events < 1 or events_per_second <= 0:
        raise ValueError("a run needs at least one event and a positive rate")
    reader = spark.readStream
    if live:
        raw = reader.format("rate").option("rowsPerSecond", events_per_second).load()
    else:
        raw = (reader.format("rate-micro-batch").option("rowsPerBatch", events_per_second)
               .option("startTimestamp", start_ms).option("advanceMillisPerBatch", 1000).load())
    step = 1000 // events_per_second
    seq = F.col("value")
    deck = (seq / F.lit(DECK_SIZE)).cast("long")
    pos = F.pmod(seq, F.lit(DECK_SIZE)).cast("int")
    slot = _slot(F.element_at(_deck_order(F.lit(order_key), deck), pos + 1))
    is_click = seq < F.lit(n_events)
    return raw.where(seq <= F.lit(n_events)).select(
        F.when(is_click, seq).alias("seq"),
        F.when(is_click, article_of_slot(slot).cast("string")).alias("articleId"),
        F.when(is_click, F.lit("CLICK")).alias("action"),
        F.when(is_click, F.lit(start_ms) + seq * F.lit(step)).cast("long").alias("eventTime"),
        F.when(~is_click, F.lit(start_ms + (n_events - 1) * step)).cast("long").alias(END_OF_INPUT),
    )
