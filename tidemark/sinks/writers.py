"""Sinks for click rows: rolling text files, buffered chunks, key-value hashes, document indexes, JDBC.

Every writer is idempotent, so a retried task or a replayed micro-batch leaves
the same final content:

* files: Spark's file commit protocol (batch) or the file sink's commit log (streaming);
* buffered chunks: each chunk has a deterministic id (batch, shard, chunk number)
  and is written with an overwriting ``put``;
* key-value: a hash field is set, and only the latest value per key is sent;
* documents: each document is indexed under its own id;
* JDBC: rows are appended inside ``foreachBatch`` under a batch-id guard table.

External clients (key-value store, search index, chunk store) are passed in as
factories so the same code runs against a real service or the file-backed
clients used in tests.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.scan import Agg, running


# ---------------------------------------------------------------- rolling text files

def write_text_lines(df: DataFrame, column: str, path: str, max_lines_per_file: int = 1_000_000,
                     mode: str = "append") -> None:
    """Write one UTF-8 line per row; files roll every ``max_lines_per_file`` lines."""
    df.select(F.col(column).alias("value")).write.mode(mode).option(
        "maxRecordsPerFile", max_lines_per_file).text(path)


def stream_text_lines(df: DataFrame, column: str, path: str, checkpoint: str, roll_interval: str = "5 minutes",
                      max_lines_per_file: int = 1_000_000):
    """Streaming form: each trigger interval opens new files (time roll) and large batches roll by size."""
    return (df.select(F.col(column).alias("value")).writeStream.format("text").option("path", path)
            .option("checkpointLocation", checkpoint).option("maxRecordsPerFile", max_lines_per_file)
            .trigger(processingTime=roll_interval).start())


def _end(client: object, step: str) -> None:
    """Call ``commit`` (all requests were made) or ``close`` of clients that have it."""
    method = getattr(client, step, None)
    if method:
        method()


# ---------------------------------------------------------------- buffered chunks

def chunk_plan(df: DataFrame, shards: int, size: int = 10, order: str = "seq") -> DataFrame:
    """Assign each row a writer shard and a chunk: rows of a shard numbered from 1 in ``order``.

    Row ``k`` of a shard is in chunk ``(k - 1) div size``; the shard comes from
    a hash of ``order`` so a retry sends a row to the same shard.
    """
    sharded = df.withColumn("shard", F.pmod(F.xxhash64(F.col(order)), F.lit(shards)).cast("int"))
    numbered = running(sharded, ["shard"], order, [Agg("_k", "count", F.lit(1))])
    return numbered.withColumn("chunk", F.call_function("div", F.col("_k") - 1, F.lit(size))).drop("_k")


def deliver_chunks(df: DataFrame, client_factory: Callable[[], object], shards: int, size: int = 10,
                   order: str = "seq", batch_id: int = 0) -> None:
    """Send rows to ``client.put(chunk_id, rows)`` in chunks of ``size`` per shard, the last one partial.

    Each shard is one task; its rows are sorted by ``order`` and buffered; a
    full buffer is one write and the remainder is flushed when the task ends.
    Chunk ids are ``<batch>-<shard>-<chunk>``, so a retried task overwrites.
    """
    cols = df.columns
    placed = (df.withColumn("_shard", F.pmod(F.xxhash64(F.col(order)), F.lit(shards)).cast("int"))
              .repartitionById(shards, F.col("_shard")).sortWithinPartitions(order))

    def run(rows: Iterable) -> None:
        client = client_factory()
        buf, chunk, shard = [], 0, None
        try:
            for r in rows:
                shard = r["_shard"]
                buf.append({c: r[c] for c in cols})
                if len(buf) == size:
                    client.put(f"{batch_id}-{shard}-{chunk}", buf)
                    buf, chunk = [], chunk + 1
            if buf:
                client.put(f"{batch_id}-{shard}-{chunk}", buf)
            _end(client, "commit")
        finally:
            _end(client, "close")

    placed.foreachPartition(run)


def buffered_stream_writer(client_factory: Callable[[], object], shards: int, size: int = 10,
                           order: str = "seq"):
    """foreachBatch form of ``deliver_chunks``: every batch flushes its partial chunks; ids carry the batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        deliver_chunks(batch, client_factory, shards, size, order, batch_id)
    return write


# ---------------------------------------------------------------- key-value hash

def latest_per_key(df: DataFrame, key: str, value: str, order: str = "seq") -> DataFrame:
    """The value from each key's row with the largest ``order``: the hash content after all writes."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(value, order).alias(value))


def write_hash(df: DataFrame, key: str, value: str, hash_name: str, client_factory: Callable[[], object],
               order: str = "seq", batch: int = 500) -> None:
    """Set ``hash_name[key] = value`` for the latest value per key, pipelined ``batch`` fields at a time."""
    latest = latest_per_key(df, key, value, order)

    def run(rows: Iterable) -> None:
        client = client_factory()
        fields: dict = {}
        try:
            for r in rows:
                fields[r[key]] = r[value]
                if len(fields) >= batch:
                    client.hset(hash_name, fields)
                    fields = {}
            if fields:
                client.hset(hash_name, fields)
            _end(client, "commit")
        finally:
            _end(client, "close")

    latest.foreachPartition(run)


# ---------------------------------------------------------------- documents

def user_url_documents(df: DataFrame, user: str = "user_name", url: str = "url", ident: str = "seq") -> DataFrame:
    """One JSON document ``{user: url}`` per row with a user, keyed by the row id."""
    doc = F.to_json(F.create_map(F.col(user), F.col(url)), {"ignoreNullFields": "false"})
    return df.filter(F.col(user).isNotNull()).select(F.col(ident).alias("doc_id"), doc.alias("doc"))


def index_documents(docs: DataFrame, index: str, client_factory: Callable[[], object], bulk: int = 500) -> None:
    """Bulk-index (doc_id, doc) rows; indexing under the id makes retries overwrite, not duplicate."""
    def run(rows: Iterable) -> None:
        client = client_factory()
        ops = []
        for r in rows:
            ops.append((r["doc_id"], r["doc"]))
            if len(ops) >= bulk:
                client.bulk(index, ops)
                ops = []
        if ops:
            client.bulk(index, ops)

    docs.foreachPartition(run)


# ---------------------------------------------------------------- JDBC

def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append rows to a relational table through Spark's JDBC writer."""
    df.write.jdbc(url, table, mode="append", properties=properties)


def jdbc_stream_writer(url: str, table: str, properties: dict[str, str], guard_table: str):
    """foreachBatch writer appending each batch once: a batch id already in ``guard_table`` is skipped."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        try:
            done = spark.read.jdbc(url, guard_table, properties=properties).filter(
                F.col("batch_id") == batch_id).limit(1).count() > 0
        except Exception:
            done = False
        if done:
            return
        batch.write.jdbc(url, table, mode="append", properties=properties)
        spark.createDataFrame([(batch_id,)], "batch_id long").write.jdbc(url, guard_table, mode="append",
                                                                        properties=properties)
    return write


# ---------------------------------------------------------------- file-backed clients

class FileChunkStore:
    """A chunk store keeping each chunk as one JSON file named by its id (a put overwrites)."""

    def __init__(self, folder: str):
        self.folder = folder
        os.makedirs(folder, exist_ok=True)

    def put(self, chunk_id: str, rows: list[dict]) -> None:
        tmp = os.path.join(self.folder, f".{chunk_id}.tmp")
        with open(tmp, "w", encoding="utf-8") as f:
            json.dump(rows, f, default=str)
        os.replace(tmp, os.path.join(self.folder, f"{chunk_id}.json"))


class FileHashStore:
    """A key-value client storing each field of a hash as one file (a set overwrites)."""

    def __init__(self, folder: str):
        self.folder = folder

    def hset(self, name: str, fields: dict) -> None:
        d = os.path.join(self.folder, name)
        os.makedirs(d, exist_ok=True)
        for k, v in fields.items():
            fn = os.path.join(d, k.encode("utf-8").hex())
            with open(fn + ".tmp", "w", encoding="utf-8") as f:
                json.dump({"field": k, "value": v}, f)
            os.replace(fn + ".tmp", fn)


class _Segment:
    """A file of JSON lines, which readers see once it is complete."""

    def __init__(self, folder: str, name: str):
        os.makedirs(folder, exist_ok=True)
        self._path, self._draft = os.path.join(folder, name), os.path.join(folder, f".{uuid.uuid4().hex}.tmp")
        self._file = open(self._draft, "w", encoding="utf-8")

    def write(self, records: Iterable[dict]) -> None:
        self._file.write("".join(json.dumps(r, default=str) + "\n" for r in records))

    def commit(self) -> None:
        self._file.close()
        os.replace(self._draft, self._path)

    def close(self) -> None:
        """Drop what was not committed."""
        self._file.close()
        if os.path.exists(self._draft):
            os.remove(self._draft)


class _SegmentClient:
    """Keeps the requests of a task as lines of few files, however many requests there are."""

    def __init__(self, folder: str):
        self.folder = folder
        self._segments: dict[str, _Segment] = {}

    def _segment(self, folder: str, name: str) -> _Segment:
        key = os.path.join(folder, name)
        if key not in self._segments:
            self._segments[key] = _Segment(folder, name)
        return self._segments[key]

    def commit(self) -> None:
        for segment in self._segments.values():
            segment.commit()

    def close(self) -> None:
        for segment in self._segments.values():
            segment.close()


class ChunkSegments(_SegmentClient):
    """A chunk store with one file per batch and shard and a line per chunk; a retry replaces the file."""

    def put(self, chunk_id: str, rows: list[dict]) -> None:
        batch, shard, chunk = map(int, chunk_id.split("-"))
        self._segment(self.folder, f"{batch}-{shard}.json").write([{"shard": shard, "chunk": chunk, "rows": rows}])


def stored_chunks(spark: SparkSession, folder: str, row: str) -> DataFrame:
    """``shard, chunk, row`` for every row that :class:`ChunkSegments` hold; ``row`` lists its fields and types."""
    fields = ", ".join(f"{name}: {kind}" for name, kind in (f.split() for f in row.split(",")))
    return spark.read.schema(f"shard int, chunk long, rows array<struct<{fields}>>").json(folder).select("shard", "chunk", F.explode("rows").alias("row"))


class HashSegments(_SegmentClient):
    """A key-value client that logs the fields it sets; of each field the value of the latest ``version`` counts."""

    def __init__(self, folder: str, version: int):
        super().__init__(folder)
        self._version, self._name = version, f"{uuid.uuid4().hex}.json"

    def hset(self, name: str, fields: dict) -> None:
        self._segment(os.path.join(self.folder, name), self._name).write({"field": k, "value": v, "version": self._version} for k, v in fields.items())


def stored_hash(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``field, value`` of a hash of :class:`HashSegments`."""
    log = spark.read.schema("field string, value string, version long").json(f"{folder}/{name}")
    return log.groupBy("field").agg(F.max_by("value", "version").alias("value"))


class FileDocumentIndex:
    """A search-index client storing each document as one file named by its id."""

    def __init__(self, folder: str):
        self.folder = folder

    def bulk(self, index: str, ops: list[tuple]) -> None:
        d = os.path.join(self.folder, index)
        os.makedirs(d, exist_ok=True)
        for doc_id, doc in ops:
            fn = os.path.join(d, str(doc_id))
            with open(fn + ".tmp", "w", encoding="utf-8") as f:
                f.write(doc)
            os.replace(fn + ".tmp", fn)


class DocumentSegments:
    """A search-index client storing each bulk request as one file; :func:`stored_documents` reads each id once."""

    def __init__(self, folder: str):
        self.folder = folder

    def bulk(self, index: str, ops: list[tuple]) -> None:
        d = os.path.join(self.folder, index)
        os.makedirs(d, exist_ok=True)
        name = f"{uuid.uuid4().hex}.json"
        with open(os.path.join(d, f".{name}"), "w", encoding="utf-8") as f:
            f.writelines(json.dumps({"doc_id": doc_id, "doc": doc}) + "\n" for doc_id, doc in ops)
        os.replace(os.path.join(d, f".{name}"), os.path.join(d, name))


def stored_documents(spark: SparkSession, folder: str, index: str) -> DataFrame:
    """``doc_id, doc`` of an index of :class:`DocumentSegments`; a document that a retry sent again counts once."""
    return spark.read.schema("doc_id long, doc string").json(f"{folder}/{index}").dropDuplicates(["doc_id"])
