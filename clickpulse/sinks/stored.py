"""Tables kept in Parquet folders that change from one state to the next at once.

A numbered state file names the folders each part of the table consists of.
Data is written to a new folder first and belongs to the table once the next
state file names it, so a reader sees all of a change or nothing, and a writer
that dies leaves the table as it was. One writer at a time is assumed, as a
streaming query is for its sink.
"""

from __future__ import annotations

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.session import hadoop_path, move

#: So many folders of about the same size are merged into one.
FAN = 8
#: A folder with more rows than this is left as it is.
FULL = 50_000_000
#: Rows per file of a merged folder, about.
FILE_ROWS = 5_000_000
#: Folders no longer named stay for this many further states, for those still reading them.
STATES_KEPT = 3

Entry = dict
State = dict


class StoredTable:
    """The table at ``path``. A state is ``{part: [entry, ...], "batch": number}``;
    an entry has its ``folder``, ``rows`` and any further statistics."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._made: dict[str, int] = {}

    def _numbers(self) -> list[int]:
        fs, folder = hadoop_path(self.spark, f"{self.path}/states")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))

    def state(self) -> State:
        """The current state; empty before the first."""
        numbers = self._numbers()
        if not numbers:
            return {}
        fs, place = hadoop_path(self.spark, f"{self.path}/states/{numbers[-1]}.json")
        stream = fs.open(place)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self, entries: list[Entry], schema: str) -> DataFrame:
        """The rows of ``entries``."""
        if not entries:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.path}/{e['folder']}" for e in entries))

    def add(self, rows: DataFrame, **statistics) -> list[Entry]:
        """Write ``rows`` to a new folder and return its entry, none if there are no rows.

        ``statistics`` are aggregates over the rows, kept as numbers in the entry.
        """
        folder = f"data/{uuid.uuid4().hex}"
        self._made[folder] = STATES_KEPT
        rows.write.parquet(f"{self.path}/{folder}")
        written = self.spark.read.schema(rows.schema).parquet(f"{self.path}/{folder}")
        found = written.agg(F.count(F.lit(1)).alias("rows"), *(c.alias(n) for n, c in statistics.items())).first().asDict()
        return [{"folder": folder} | found] if found["rows"] else []

    def merged(self, entries: list[Entry], schema: str, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
               **statistics) -> list[Entry]:
        """``entries`` with small folders merged, so that their number grows with the logarithm of the rows.

        ``combine`` may reduce the merged rows, as by adding up partial counts.
        """
        while True:
            sizes = defaultdict(list)
            for entry in entries:
                if entry["rows"] < FULL:
                    sizes[int(math.log(entry["rows"], FAN))].append(entry)
            many = next((some for some in sizes.values() if len(some) >= FAN), None)
            if many is None:
                return entries
            files = -(-sum(e["rows"] for e in many) // FILE_ROWS)
            rows = combine(self.read(many, schema)).repartition(files)
            entries = [e for e in entries if e not in many] + self.add(rows, **statistics)

    def switch(self, state: State) -> None:
        """Make ``state`` the current one.

        Of folders and states no longer needed, those are removed that this
        object made; :meth:`unused` lists the folders that earlier runs left.
        """
        number = (self._numbers() or [0])[-1] + 1
        new = f"{self.path}/{uuid.uuid4().hex}.tmp"
        fs, place = hadoop_path(self.spark, new)
        out = fs.create(place, False)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        move(self.spark, new, f"{self.path}/states/{number}.json")
        self._made[f"states/{number}.json"] = STATES_KEPT
        needed = self._folders(state) | {f"states/{number}.json"}
        for made in [m for m in self._made if m not in needed]:
            self._made[made] -= 1
            if not self._made[made]:
                fs.delete(hadoop_path(self.spark, f"{self.path}/{made}")[1], True)
                del self._made[made]

    def _folders(self, state: State) -> set[str]:
        return {e["folder"] for part in state.values() if isinstance(part, list) for e in part}

    def unused(self) -> list[str]:
        """Data folders that the current state does not name."""
        fs, folder = hadoop_path(self.spark, f"{self.path}/data")
        found = {f"data/{s.getPath().getName()}" for s in fs.listStatus(folder)} if fs.exists(folder) else set()
        return sorted(f"{self.path}/{name}" for name in found - self._folders(self.state()))
