"""Which fields the payloads of a topic carry, and of which types."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The function that reads payloads travels to the executors with its code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TYPES = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def fields_of(payload: bytes) -> list[tuple[str, str]]:
    """Path and type of every field of a payload's first object and the objects in it.

    Names are joined by ``/``; ``~`` and ``/`` within a name are written ``~0`` and ``~1``.
    """
    text = payload.decode().lstrip(" \t\r\n")
    found, waiting = [], [("", json.JSONDecoder(strict=False, parse_int=float).raw_decode(text)[0])]
    while waiting:
        above, fields = waiting.pop()
        for name, value in fields.items():
            path = f"{above}/{name.replace('~', '~0').replace('/', '~1')}"
            found.append((path, _TYPES[type(value)]))
            if isinstance(value, dict):
                waiting.append((path, value))
    return found


def field_profile(messages: DataFrame, most: int = 100_000) -> DataFrame:
    """``path, type, messages, first_seq, last_seq`` over ``ingest_seq, value`` of well-formed payloads.

    Each task adds its messages up first, so little is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[str, str], list[int]] = {}

        def flush() -> pa.RecordBatch:
            rows = [(*key, *total) for key, total in totals.items()]
            totals.clear()
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.string()] * 2 + [pa.int64()] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                              ["path", "type", "messages", "first_seq", "last_seq"])

        for batch in batches:
            for seq, payload in zip(batch.column("ingest_seq").to_pylist(), batch.column("value").to_pylist()):
                for key in fields_of(payload):
                    total = totals.setdefault(key, [0, seq, seq])
                    total[0] += 1
                    total[1], total[2] = min(total[1], seq), max(total[2], seq)
            if len(totals) > most:
                yield flush()
        yield flush()

    found = messages.select("ingest_seq", "value").mapInArrow(
        run, "path string, type string, messages long, first_seq long, last_seq long")
    return found.groupBy("path", "type").agg(
        F.sum("messages").alias("messages"), F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"))
