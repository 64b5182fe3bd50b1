"""A parallel Python data source whose partitions each decide what they emit.

``ClickTaskSource`` reads a Parquet click table through ``n`` input partitions;
partition ``i`` emits exactly the rows whose task column equals ``i``, reading
only the columns asked for and skipping row groups by their statistics.  It is
the DataFrame form of a source function that runs once per parallel task.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FORMAT = "tidemark_task_source"


class _TaskPartition(InputPartition):
    def __init__(self, index: int):
        super().__init__(index)
        self.index = index


class _Reader(DataSourceReader):
    def __init__(self, options: dict, schema):
        self.path = options["path"]
        self.tasks = int(options.get("tasks", "5"))
        self.task_column = options.get("task_column", "src_task")
        self.columns = [f.name for f in schema.fields if f.name != "partition"]

    def partitions(self):
        return [_TaskPartition(i) for i in range(self.tasks)]

    def read(self, partition: _TaskPartition) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.dataset as ds

        data = ds.dataset(self.path, format="parquet")
        scan = data.scanner(columns=self.columns, filter=pc.field(self.task_column) == partition.index)
        for batch in scan.to_batches():
            if batch.num_rows:
                ids = pa.array([partition.index] * batch.num_rows, pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*self.columns, "partition"])


class ClickTaskSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return self.options.get("schema", "seq long, partition int")

    def reader(self, schema) -> DataSourceReader:
        return _Reader(dict(self.options), schema)


def read_by_task(spark: SparkSession, path: str, tasks: int = 5, columns: str = "seq long") -> DataFrame:
    """Rows of ``path`` read through ``tasks`` partitions, one per source task, with ``partition``."""
    from tidemark.session import ship_package

    ship_package(spark)
    spark.dataSource.register(ClickTaskSource)
    return (spark.read.format(FORMAT).option("path", path).option("tasks", str(tasks))
            .option("schema", f"{columns}, partition int").load())
