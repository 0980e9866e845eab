"""Arrival-order rules: the largest event time seen before each row.

The zero-delay watermark makes a click late when an earlier arrival already
carried a time at or past the end of the click's window. Deciding that needs,
for every row, the largest event time among rows that arrived strictly
before it: a running maximum in arrival order.

A single ordered window would pull the whole archive into one task. Instead
the arrival order is cut into balanced ranges (from approximate quantiles of
the order column), each range takes its own running maximum in one task, the
small table of range maxima is turned into a prefix maximum, and that is
broadcast back. Only the ranges are shuffled, once; the broadcast holds one
row per range.
"""

from __future__ import annotations

from collections import Counter

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.time import WINDOW_MS, window_start
from clickpulse.operators.windows import valid_events, window_counts

_BUCKET = "_arrival_range"


def _range_count(df: DataFrame, ranges: int | None) -> int:
    if ranges is not None:
        return max(1, int(ranges))
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def with_seen_before(df: DataFrame, order: str, value: str = "eventTime",
                     out: str = "seen", ranges: int | None = None,
                     keys: list[str] | None = None, tiebreak: list[str] | None = None,
                     copies: bool = False) -> DataFrame:
    """Add ``out``: the largest ``value`` over earlier rows (null for the first).

    Rows are ordered by the numeric column ``order``; without ``tiebreak``,
    rows sharing an ``order`` value do not see each other, with it they are
    ordered by ``(order, *tiebreak)``, which must then be unique. With
    ``keys`` the scan runs separately within each key.

    ``ranges`` sets how many arrival ranges share the work (default: the
    session's shuffle partitions). Range cuts come from approximate
    quantiles of ``order`` over all rows, so even a key holding a large part
    of the rows is spread over many tasks.

    ``copies`` declares that rows sharing an ``order`` value are exact
    copies. An order value holding more than one range's worth of rows is
    then split over several ranges; a copy may see the other copies'
    ``value``, which is its own, so any comparison of ``out`` with the row's
    own ``value`` is unchanged.
    """
    keys = list(keys or [])
    n = _range_count(df, ranges)
    cut_list = (df.approxQuantile(order, [i / n for i in range(1, n)], 1.0 / (4 * n))
                if n > 1 else [])
    cuts = sorted(set(cut_list))
    if cuts:
        splits = [float("-inf"), *cuts, float("inf")]
        keyed = Bucketizer(
            splits=splits, inputCol="_arrival_order", outputCol=_BUCKET, handleInvalid="keep"
        ).transform(df.withColumn("_arrival_order", F.col(order).cast("double")))
        keyed = keyed.withColumn(_BUCKET, F.col(_BUCKET).cast("int"))
    else:
        keyed = df.withColumn(_BUCKET, F.lit(0)).withColumn("_arrival_order", F.lit(0.0))

    # Order values that fill more than one range. Bucketizer puts such a
    # value at the start of its range; with copies its rows are spread over
    # m ranges of their own, and all later rows move up by m.
    repeats = Counter(cut_list)
    hot = {v: m for v, m in repeats.items() if m > 1} if copies and not tiebreak else {}
    if hot:
        up = F.lit(0)
        for v, m in hot.items():
            order_value = F.col("_arrival_order")
            up = up + F.when(order_value == v, (F.rand(17) * m).cast("int")).when(order_value > v, m).otherwise(0)
        keyed = keyed.withColumn(_BUCKET, F.col(_BUCKET) + up)
    keyed = keyed.drop("_arrival_order")
    if not keys:
        # One task per range; hashed, several ranges could meet in one task.
        keyed = keyed.repartitionById(len(cuts) + 1 + sum(hot.values()), F.col(_BUCKET))

    # Running maximum inside each (key, range). Without a tie-break the frame
    # ends one order value before the current row, so equal orders are not
    # earlier; with one, it ends one row before.
    spec = Window.partitionBy(*keys, _BUCKET)
    if tiebreak:
        inside = spec.orderBy(F.col(order), *[F.col(c) for c in tiebreak]).rowsBetween(
            Window.unboundedPreceding, -1)
    else:
        inside = spec.orderBy(F.col(order)).rangeBetween(Window.unboundedPreceding, -1)
    ranged = keyed.withColumn("_seen_inside", F.max(value).over(inside))

    # Largest value of the earlier ranges of the same key: one row per key
    # and range.
    before = (Window.partitionBy(*keys).orderBy(_BUCKET)
              .rowsBetween(Window.unboundedPreceding, -1))
    prefix = (
        ranged.groupBy(*keys, _BUCKET)
        .agg(F.max(value).alias("_range_max"))
        .select(*keys, _BUCKET, F.max("_range_max").over(before).alias("_seen_ranges"))
    )
    # Without keys the table has one row per range, a bound fixed above, and
    # is broadcast. With keys it grows with the keys, so it is joined on
    # (keys, range), the partitioning the scan already has: only the small
    # side moves.
    prefix = F.broadcast(prefix) if not keys else prefix
    return (
        ranged.join(prefix, [*keys, _BUCKET], "left")
        .withColumn(out, F.greatest("_seen_inside", "_seen_ranges"))
        .drop(_BUCKET, "_seen_inside", "_seen_ranges")
    )


def mark_late(df: DataFrame, order: str, delay_ms: int = 0, size_ms: int = WINDOW_MS,
              ranges: int | None = None, copies: bool = True) -> DataFrame:
    """Add ``seen``, ``windowEnd`` and ``late``: a row is late when an earlier
    arrival's time minus ``delay_ms`` reached the end of the row's window.

    ``copies`` (the default) declares that rows sharing an arrival number
    are copies of one event, as in an archive a landing job wrote twice."""
    s = with_seen_before(df, order, ranges=ranges, copies=copies)
    w_end = window_start("eventTime", size_ms) + F.lit(size_ms).cast("long")
    return s.withColumn("windowEnd", w_end).withColumn(
        "late", F.coalesce(F.col("seen") - F.lit(delay_ms) >= F.col("windowEnd"), F.lit(False))
    )


def backfill_late_drop(events: DataFrame, ranges: int | None = None) -> DataFrame:
    """Valid archived events the zero-delay rule keeps, in the archive's form."""
    cols = ["seq", "articleId", "action", "eventTime"]
    m = mark_late(valid_events(events).select(*cols), "seq", ranges=ranges)
    return m.where(~F.col("late")).select(*cols)


def arrival_disorder_classes(events: DataFrame, ranges: int | None = None) -> DataFrame:
    """Every valid event as ``in_order``, ``out_of_order`` (behind an earlier
    arrival but in an open window) or ``late``, with how far behind it is."""
    m = mark_late(valid_events(events).select("seq", "articleId", "eventTime"), "seq",
                  ranges=ranges)
    behind = F.col("seen") > F.col("eventTime")
    status = (
        F.when(F.col("late"), F.lit("late"))
        .when(behind, F.lit("out_of_order"))
        .otherwise(F.lit("in_order"))
    )
    lag = F.when(behind, F.col("seen") - F.col("eventTime")).otherwise(F.lit(0).cast("long"))
    return m.select("seq", "articleId", "eventTime", status.alias("status"), lag.alias("lag_ms"))


def late_count_corrections(events: DataFrame, ranges: int | None = None) -> DataFrame:
    """Per article and window, the valid events the zero-delay rule drops."""
    m = mark_late(valid_events(events).select("seq", "articleId", "eventTime"), "seq",
                  ranges=ranges)
    late = window_counts(m.where(F.col("late")).select("articleId", "eventTime"),
                         count_col="late")
    return late.select("articleId", "windowStart", "windowEnd", "late")


def delayed_window_counts(events: DataFrame, delay_ms: int = 10000,
                          ranges: int | None = None) -> DataFrame:
    """Window counts of the events on time when the watermark trails the
    largest time seen by ``delay_ms``."""
    m = mark_late(valid_events(events).select("seq", "articleId", "eventTime"), "seq",
                  delay_ms=delay_ms, ranges=ranges)
    return window_counts(m.where(~F.col("late")).select("articleId", "eventTime"))


def late_clicks_by_partition(events: DataFrame, partition: str = "source_partition",
                             ranges: int | None = None) -> DataFrame:
    """Per source partition: valid clicks, those the zero-delay rule makes
    late, and their share; partitions whose producers buffer or misclock
    clicks stand out."""
    m = mark_late(valid_events(events).select("seq", partition, "eventTime"), "seq",
                  ranges=ranges)
    return m.groupBy(partition).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.sum(F.col("late").cast("long")).alias("late"),
    ).select(partition, "clicks", "late",
             (F.col("late").cast("double") / F.col("clicks").cast("double")).alias("late_share"))


_MINUTE_MS = 60_000


def watermark_delay_choice(events: DataFrame, max_late_per_1000: tuple[int, ...] = (0, 1, 10, 100, 1000),
                           ranges: int | None = None) -> DataFrame:
    """For each allowed share of late clicks, the smallest watermark delay that
    keeps to it, and how many clicks are late under that delay.

    A click is late under every delay up to its excess: the largest time seen
    before it less the end of its window. Excesses are counted per value and
    summed from the largest down, first by minute and then within each
    minute, so no task reads them all.
    """
    marked = mark_late(valid_events(events).select("seq", "eventTime", "articleId"), "seq", ranges=ranges)
    excess = F.col("seen") - F.col("windowEnd")
    clicks = marked.agg(F.count(F.lit(1))).scalar()
    counts = marked.where("late").groupBy(excess.alias("excess")).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "minute", F.floor(F.col("excess") / _MINUTE_MS))
    larger = Window.orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, -1)
    minutes = counts.groupBy("minute").agg(F.sum("n").alias("_n")).select(
        "minute", F.coalesce(F.sum("_n").over(larger), F.lit(0)).alias("above"))
    within = Window.partitionBy("minute").orderBy(F.desc("excess")).rowsBetween(Window.unboundedPreceding, -1)
    over = counts.join(minutes, "minute").withColumn(
        "late", F.col("above") + F.coalesce(F.sum("n").over(within), F.lit(0)))
    # A delay just above an excess leaves late what exceeds it more.
    least = [F.min(F.when(F.col("late") * 1000 <= F.col("events") * limit, F.struct("excess", "late"))).alias(f"_{limit}")
             for limit in max_late_per_1000]
    found = over.withColumn("events", clicks).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("all_late"), *least)
    zero = F.lit(0).cast("long")

    def choice(limit: int):
        fits = F.col("all_late") * 1000 <= F.col("events") * limit
        return F.struct(
            F.lit(limit).alias("max_late_per_1000"),
            F.when(fits, zero).otherwise(F.col(f"_{limit}.excess") + 1).alias("delay_ms"),
            F.when(fits, F.col("all_late")).otherwise(F.col(f"_{limit}.late")).alias("late"), F.col("events"))

    return found.withColumn("events", clicks).select(F.inline(F.array(*map(choice, max_late_per_1000))))


#: Arrival numbers that are counted together.
_NUMBERS = 1 << 20


def counted_up_to(numbers: DataFrame, points: DataFrame) -> DataFrame:
    """``number, n``: how many different ``numbers`` are at most each of the ``points``, which are among them.

    Numbers are counted within blocks; only the block totals are summed in one task.
    """
    different = numbers.distinct().withColumn("block", F.floor(F.col("number") / _NUMBERS))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = different.groupBy("block").agg(F.count(F.lit(1)).alias("_n")).select(
        "block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    placed = different.withColumn("_place", F.row_number().over(Window.partitionBy("block").orderBy("number")))
    return placed.join(points.distinct(), "number", "left_semi").join(totals, "block").select(
        "number", (F.col("_before") + F.col("_place")).alias("n"))


def first_arrivals(events: DataFrame, partition: str = "source_partition", size_ms: int = WINDOW_MS) -> DataFrame:
    """The smallest ``seq`` of a valid event per source partition and window."""
    return valid_events(events).groupBy(partition, window_start("eventTime", size_ms).alias("windowStart")).agg(
        F.min("seq").alias("seq"))


def window_close_delay(firsts: DataFrame, arrivals: DataFrame, partition: str = "source_partition",
                       size_ms: int = WINDOW_MS, ranges: int | None = None) -> DataFrame:
    """Per window, the arrivals at which the first and the last partition pass its end, and how many lie between.

    ``firsts`` comes from :func:`first_arrivals`, ``arrivals`` has the ``seq`` of
    all valid events. A partition passes a window with its earliest event of any
    later window: a running minimum from the last window back. Between two of
    its windows that arrival stays the same, so each partition gives one step per
    window it has, and the last partition to pass is the running maximum of all steps.
    """
    backwards = firsts.select(partition, "windowStart", "seq", (-F.col("windowStart")).alias("_back"), (-F.col("seq")).alias("_less"))
    later = with_seen_before(backwards, "_back", value="_less", out="_later", ranges=ranges, keys=[partition])
    steps = with_seen_before(later, "windowStart", value="windowStart", out="_from", ranges=ranges, keys=[partition]).select(
        F.col("_from").alias("windowStart"), F.least("seq", -F.col("_later")).alias("_step"))
    # A partition's first step also holds for all windows before its own.
    base = steps.where("windowStart is null").agg(F.max("_step")).scalar()
    last = firsts.groupBy(partition).agg(F.max("windowStart").alias("_last")).agg(F.min("_last")).scalar()
    windows = firsts.groupBy("windowStart").agg(F.min("seq").alias("seq")).select(
        "windowStart", (-F.col("windowStart")).alias("_back"), (-F.col("seq")).alias("_less"))
    passed = with_seen_before(windows, "_back", value="_less", out="_first", ranges=ranges).join(
        steps.groupBy("windowStart").agg(F.max("_step").alias("_step")), "windowStart", "left")
    bounds = with_seen_before(passed, "windowStart", value="_step", out="_steps", ranges=ranges).select(
        "windowStart", (-F.col("_first")).alias("first_seq"),
        F.when(F.col("windowStart") < last, F.greatest("_steps", "_step", base)).alias("all_seq"))
    ends = bounds.where("all_seq is not null").select(F.explode(F.array("first_seq", "all_seq")).alias("number"))
    ranks = counted_up_to(arrivals.select(F.col("seq").alias("number")), ends)
    first, all_ = (ranks.select(F.col("number").alias(f"{w}_seq"), F.col("n").alias(f"_{w}_n")) for w in ("first", "all"))
    return bounds.join(first, "first_seq", "left").join(all_, "all_seq", "left").select(
        "windowStart", (F.col("windowStart") + F.lit(size_ms).cast("long")).alias("windowEnd"), "first_seq", "all_seq",
        (F.col("_all_n") - F.col("_first_n")).cast("long").alias("delay_arrivals"))
