"""Replay a stored Parquet log as a stream, in order of an integer column.

Each micro-batch covers the next range of the order column (``step`` units, or
the table's range cut into ``batches`` parts), so
rows arrive in the log's arrival order and a watermark advances between
batches as it would on a live feed.  Offsets are plain JSON (the range end),
kept in the query's checkpoint, so a restarted query resumes where it stopped
without losing or repeating rows.  Each range is read by ``splits`` parallel
partitions; Parquet row groups outside a range are skipped by their statistics.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

FORMAT = "tidemark_replay"
BATCH_ROWS = 1 << 14


class _Range(InputPartition):
    def __init__(self, lo: int, hi: int):
        super().__init__((lo, hi))
        self.lo, self.hi = lo, hi


class _ReplayReader(DataSourceStreamReader):
    def __init__(self, options: dict, schema):
        self.path = options["path"]
        self.order = options.get("order", "seq")
        self.splits = int(options.get("splits", "4"))
        self.columns = [f.name for f in schema.fields]
        self._lo, self._hi = self._bounds()
        if options.get("step"):
            self.step = int(options["step"])
        else:
            batches = max(1, int(options.get("batches", "8")))
            self.step = max(1, -(-(self._hi - self._lo + 1) // batches))

    def _bounds(self) -> tuple[int, int]:
        """The smallest and largest order value, from the statistics in the files' footers alone."""
        import pyarrow.dataset as ds

        found = []
        for fragment in ds.dataset(self.path, format="parquet").get_fragments():
            for group in fragment.row_groups:
                if group.num_rows:
                    known = (group.statistics or {}).get(self.order)
                    if known is None:
                        raise ValueError(f"{self.path}: the Parquet files hold no statistics of {self.order}")
                    found.append((int(known["min"]), int(known["max"])))
        return (min(f[0] for f in found), max(f[1] for f in found)) if found else (0, 0)

    def initialOffset(self) -> dict:
        return {"end": self._lo - 1}

    def _seen(self, end: int) -> None:
        self._planned = max(getattr(self, "_planned", self._lo - 1), end)

    def latestOffset(self) -> dict:
        # One range of ``step`` units past the furthest offset seen, capped at the table's end.
        # After a restart Spark re-plans the last logged batch through ``partitions`` first,
        # so the position is known before the next range is offered.
        end = min(getattr(self, "_planned", self._lo - 1) + self.step, self._hi)
        self._seen(end)
        return {"end": end}

    def partitions(self, start: dict, end: dict):
        lo, hi = int(start["end"]), int(end["end"])
        self._seen(hi)
        if hi <= lo:
            return []
        width = max(1, -(-(hi - lo) // self.splits))
        return [_Range(a, min(a + width, hi)) for a in range(lo, hi, width)]

    def read(self, partition: _Range) -> Iterator:
        import pyarrow.compute as pc
        import pyarrow.dataset as ds

        f = (pc.field(self.order) > partition.lo) & (pc.field(self.order) <= partition.hi)
        # Row groups may be large, so pages are read as they are needed and nothing is read ahead.
        pages = ds.ParquetFragmentScanOptions(use_buffered_stream=True, pre_buffer=False)
        scan = ds.dataset(self.path, format="parquet").scanner(
            columns=self.columns, filter=f, batch_size=BATCH_ROWS, batch_readahead=0, fragment_readahead=0, use_threads=False, fragment_scan_options=pages)
        for batch in scan.to_batches():
            if batch.num_rows:
                yield batch

    def commit(self, end: dict) -> None:
        self._seen(int(end["end"]))


class ReplaySource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return self.options["schema"]

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _ReplayReader(dict(self.options), schema)


def replay(spark: SparkSession, path: str, schema: str, order: str = "seq", step: int | None = None,
           splits: int = 4, batches: int = 8) -> DataFrame:
    """A streaming DataFrame over the Parquet table at ``path``.

    Each micro-batch takes the next ``step`` units of ``order``; by default the
    table's range is cut into ``batches`` ranges.
    """
    from tidemark.session import ship_package

    ship_package(spark)
    spark.dataSource.register(ReplaySource)
    return (spark.readStream.format(FORMAT).option("path", path).option("schema", schema)
            .option("order", order).option("step", "" if step is None else str(step))
            .option("batches", str(batches)).option("splits", str(splits)).load())
