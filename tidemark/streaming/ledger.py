"""Streaming jobs that carry tables from one micro-batch to the next.

Spark moves its own watermark once per micro-batch, keeps no open window for later corrections and
never closes what is open when the input ends.  A job here is a function over DataFrames instead: it
gets a micro-batch with the tables and numbers that the previous one left, and returns its outputs
with the next tables and numbers.  So a watermark can move row by row, across micro-batches.

All that a micro-batch writes becomes visible at once, by one commit record that names the folders.
A folder without a record, left by a failure halfway, is never read; a micro-batch that has a record
is not worked on again.  Outputs and state therefore agree after any stop, and nothing repeats.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.streaming.jobs import run_to_table

END = 1 << 62  # number of the record that closes what is open when the input has ended


@dataclass
class Carried:
    """What a micro-batch leaves for the next one.  ``held`` are cached tables to free once all is written."""

    tables: dict[str, DataFrame]
    numbers: dict[str, int | None] = field(default_factory=dict)
    held: list[DataFrame] = field(default_factory=list)


Step = Callable[[DataFrame | None, Carried], tuple[dict[str, DataFrame], Carried]]


class Ledger:
    """The commit records under ``place`` and the tables that they name."""

    def __init__(self, spark: SparkSession, place: str):
        self._spark, self._place = spark, place
        self._own: list[str] = []  # state folders written by this object, the oldest first

    def _path(self, name: str):
        path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._place}/{name}")
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path

    def batches(self) -> list[int]:
        files, folder = self._path("commits")
        return sorted(int(f.getPath().getName()) for f in files.listStatus(folder) if f.getPath().getName().isdigit()) if files.exists(folder) else []

    def _record(self, batch: int) -> dict:
        return json.loads(self._spark.read.text(f"{self._place}/commits/{batch}", wholetext=True).first().value)

    def carried(self, initial: Carried) -> Carried:
        """What the last commit left; ``initial`` before the first one."""
        done = self.batches()
        if not done:
            return initial
        record = self._record(done[-1])
        tables = {name: self._spark.read.schema(initial.tables[name].schema).parquet(path) for name, path in record["state"].items()}
        return Carried(tables, record["numbers"])

    def output(self, name: str) -> DataFrame:
        """The committed rows of one output, with the number of their micro-batch as ``batch``."""
        paths = [path for batch in self.batches() if (path := self._record(batch)["outputs"].get(name))]
        folder = F.regexp_extract(F.input_file_name(), r"/(\d+)-[0-9a-f]{32}/[^/]*$", 1).cast("long")
        return self._spark.read.parquet(*paths).withColumn("batch", folder)

    def commit(self, batch: int, outputs: dict[str, DataFrame], carried: Carried) -> None:
        """Write everything, then the record that makes it visible."""
        tables = {("outputs", name): table for name, table in outputs.items()} | {("state", name): table for name, table in carried.tables.items()}
        paths = {key: f"{self._place}/{'/'.join(key)}/{batch}-{uuid.uuid4().hex}" for key in tables}
        with ThreadPoolExecutor(max(1, len(tables))) as pool:  # small jobs, which one by one leave most cores idle
            list(pool.map(lambda key: tables[key].write.parquet(paths[key]), tables))
        written = {kind: {name: path for (k, name), path in paths.items() if k == kind} for kind in ("outputs", "state")}
        files, draft = self._path(f"drafts/{uuid.uuid4().hex}")
        stream = files.create(draft)
        stream.write(bytearray(json.dumps(written | {"numbers": carried.numbers}).encode()))
        stream.close()
        _, record = self._path(f"commits/{batch}")
        files.mkdirs(record.getParent())
        if not files.rename(draft, record):
            raise RuntimeError(f"micro-batch {batch} was committed by another run")
        self._forget(list(written["state"].values()))
        for table in carried.held:
            table.unpersist()

    def _forget(self, latest: list[str]) -> None:
        """Delete state that this object wrote and that newer state has replaced."""
        for path in self._own:
            files, folder = self._path(path.removeprefix(f"{self._place}/"))
            files.delete(folder, True)
        self._own = latest


def run_steps(stream: DataFrame, place: str, step: Step, initial: Carried, ended: bool = False) -> Ledger:
    """Work through the available input of ``stream`` and stop; a later call with the same ``place`` resumes.

    ``step(rows, carried)`` returns the outputs and what to carry on.  With ``ended`` the input is known to be
    complete: the step is called once more with ``rows`` None, to give out what is still open.
    """
    ledger = Ledger(stream.sparkSession, place)

    def work(rows: DataFrame, batch: int) -> None:
        if batch in ledger.batches():
            return
        rows = rows.persist()
        try:
            ledger.commit(batch, *step(rows, ledger.carried(initial)))
        finally:
            rows.unpersist()

    if END not in ledger.batches():
        run_to_table(stream, "", f"{place}/offsets", batch_fn=work)
        if ended:
            ledger.commit(END, *step(None, ledger.carried(initial)))
    return ledger
