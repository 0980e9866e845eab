"""What the text operators share: reading documents, stored tables, counts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.session import new_work_dir
from clickpulse.sources.tables import read_table

#: Texts handled at a time inside a task, so that a batch of long ones stays small.
ROWS_AT_ONCE = 256


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps read the files instead of repeating the work, and survive the
    loss of any executor.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: The columns of documents that operators read.
OWN_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def any_columns(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``step``, which returns rows of its documents, take further columns of any name.

    Those may repeat each other or be called as a helper column of the step:
    it sees them numbered, and they get their names back. Of a repeated
    document column the first is read.
    """
    @wraps(step)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        names, numbered = docs.columns, []
        for at, name in enumerate(names):
            own = name.lower() in OWN_COLUMNS and name.lower() not in numbered
            numbered.append(name.lower() if own else f"_column_{at}")
        return step(docs.toDF(*numbered), *args, **options).toDF(*names)
    return run


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def text_bytes(name: str = "text") -> Column:
    """The text as UTF-8 bytes, a null text as none.

    ``bytes.split()`` cuts exactly at the ASCII white space that separates
    words here, and ``bytes.lower()`` changes A-Z only.
    """
    return F.coalesce(F.col(name), F.lit("")).cast("binary").alias(name)


def with_text_key(docs: DataFrame) -> DataFrame:
    """Add ``_text_key``, which tells rows of a repeated or missing ``doc_id`` apart."""
    return docs.withColumn("_text_key", F.xxhash64("text"))


def one_row_each(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """One row of ``docs`` for each ``doc_id, _text_key`` in ``wanted``, columns unchanged."""
    # As fields of one value, missing ids equal each other.
    row = F.struct("doc_id", "_text_key")
    rows = with_text_key(docs).withColumn("_row", row).drop("_text_key")
    return rows.join(wanted.select(row.alias("_row")), "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def byte_characters() -> dict[int, str]:
    """The character by which byte-level vocabularies write each byte.

    Printable Latin-1 bytes stand for themselves, the others for the
    characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


def groups_of(rows: int, size: int) -> int:
    """How many groups of about ``size`` rows ``rows`` rows make, at least one."""
    return max(1, -(-rows // size))


def running_total(df: DataFrame, order: list[Column], value: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows before this one in ``order``.

    The rows are range-partitioned and stored; each range is summed in its own
    task and shifted by the total of the ranges before it, of which there is
    one row per partition. Rows equal in ``order`` follow each other in any order.
    """
    ranged = stored(
        df.withColumn("_value", value).repartitionByRange(*order).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range").agg(F.sum("_value").alias("_total")).select(
        "_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_shift"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn(out, F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .join(F.broadcast(totals), "_range")
        .withColumn(out, F.col(out) + F.col("_shift"))
        .drop("_range", "_value", "_shift")
    )
