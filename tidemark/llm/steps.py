"""Tables that a job keeps between its steps, in a folder of its own within the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import checkpoint_root


class Steps:
    """Written tables cut the lineage, survive lost executors, and go as soon as their last reader has ended."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._name = f"steps_{uuid.uuid4().hex}"
        self._paths: dict[int, tuple[DataFrame, str, str | None]] = {}

    def keep(self, table: DataFrame, by: str | None = None) -> DataFrame:
        """Write ``table`` and return it as read back.  With ``by``, later joins on that column don't shuffle it again."""
        name = f"{self._name}_{len(self._paths)}"
        path = f"{checkpoint_root(self._spark)}/{self._name}/{len(self._paths)}"
        if by is None:
            table.write.parquet(path)
            kept = self._spark.read.schema(table.schema).parquet(path)
        else:
            parts = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
            table.repartition(parts, by).write.bucketBy(parts, by).sortBy(by).option("path", path).saveAsTable(name)
            kept = self._spark.table(name)
        self._paths[id(kept)] = (kept, path, name if by else None)
        return kept

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that :meth:`keep` returned."""
        for table in tables:
            _, path, name = self._paths[id(table)]
            if name:
                self._spark.sql(f"DROP TABLE {name}")
            place = self._spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(place, True)
