"""Escape hatches for a user's own Python, all Arrow-batched.

* ``map_rows``: a one-to-one function over pandas Series (a ``pandas_udf``).
* ``flat_map_rows``: zero or more output rows per input row (``mapInPandas``).
* ``rich_map``: set up once and torn down once per task, knowing the task index.
* ``aggregate_groups``: a user accumulator (create, add, merge, result) run as
  partial accumulators per task, merged per group after the shuffle, so a
  hot group is combined before it moves.
* ``apply_groups`` / ``apply_cogroups``: a function over all rows of a group,
  or over both sides of a co-group (``applyInPandas``).  Groups should be
  bounded, e.g. by a key and a time window.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import ship_package


def map_rows(fn: Callable[..., pd.Series], return_type: str | T.DataType, *cols: str | Column) -> Column:
    """A column computed by ``fn`` over whole pandas batches of the input columns."""
    from pyspark.sql import SparkSession

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    return F.pandas_udf(fn, return_type)(*cols)


def flat_map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str | T.StructType) -> DataFrame:
    """Apply ``fn`` to each Arrow batch; it may return any number of rows per input row."""
    ship_package(df.sparkSession)
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


class TaskFunction:
    """A per-task mapper: ``open`` before the first batch, ``close`` after the last (also on failure)."""

    def open(self, task_index: int) -> None:
        self.task_index = task_index

    def map(self, pdf: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError

    def close(self) -> None:
        pass


def rich_map(df: DataFrame, factory: Callable[[], TaskFunction], schema: str | T.StructType) -> DataFrame:
    ship_package(df.sparkSession)
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        fn = factory()
        fn.open(ctx.partitionId() if ctx is not None else 0)
        try:
            for pdf in batches:
                yield fn.map(pdf)
        finally:
            fn.close()
    return df.mapInPandas(run, schema)


_HELD_GROUPS = 20_000  # accumulators that a task keeps before it passes them on


class Accumulator:
    """A user aggregate: ``create`` an accumulator, ``add`` a batch of rows, ``merge`` two, ``result``."""

    def create(self):
        raise NotImplementedError

    def add(self, acc, rows: pd.DataFrame):
        raise NotImplementedError

    def merge(self, a, b):
        raise NotImplementedError

    def result(self, acc) -> dict:
        raise NotImplementedError


def _parallelism(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _key_of(k) -> tuple:
    k = k if isinstance(k, tuple) else (k,)
    return tuple(None if (isinstance(v, float) and pd.isna(v)) else v for v in k)


def aggregate_groups(df: DataFrame, keys: Sequence[str], agg: Accumulator, schema: str,
                     partitions: int | None = None) -> DataFrame:
    """Run ``agg`` per group in two phases: partial accumulators per task, then a merge per group.

    Phase one runs in every task over its own rows and emits pickled
    accumulators of the groups it saw, so a hot group is combined before it moves.
    Only those accumulators are shuffled and sorted by key; phase two merges
    neighbours.  Neither phase holds more than some thousand groups at once.
    ``schema`` lists the keys then the fields ``result`` returns.
    """
    ship_package(df.sparkSession)
    keys = list(keys)
    key_fields = [f for f in df.schema.fields if f.name in keys]
    partial_schema = T.StructType(key_fields + [T.StructField("_acc", T.BinaryType())])

    def packed(accs: dict) -> pd.DataFrame:
        return pd.DataFrame([(*k, pickle.dumps(a)) for k, a in accs.items()], columns=keys + ["_acc"])

    def partial(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for pdf in batches:
            for k, rows in pdf.groupby(keys, dropna=False, sort=False):
                k = _key_of(k)
                accs[k] = agg.add(accs[k] if k in accs else agg.create(), rows)
            if len(accs) >= _HELD_GROUPS:
                yield packed(accs)
                accs = {}
        if accs:
            yield packed(accs)

    def final(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = acc = None
        for pdf in batches:
            rows = []
            for *k, blob in pdf[keys + ["_acc"]].itertuples(index=False, name=None):
                k, own = _key_of(tuple(k)), pickle.loads(blob)
                if k == key:
                    acc = agg.merge(acc, own)
                    continue
                if key is not None:
                    rows.append({**dict(zip(keys, key)), **agg.result(acc)})
                key, acc = k, own
            if rows:
                yield pd.DataFrame(rows)
        if key is not None:
            yield pd.DataFrame([{**dict(zip(keys, key)), **agg.result(acc)}])

    n = partitions or _parallelism(df)
    return df.mapInPandas(partial, partial_schema).repartition(n, *keys).sortWithinPartitions(*keys).mapInPandas(final, schema)


def _group_starts(pdf: pd.DataFrame, keys: Sequence[str]) -> np.ndarray:
    """Places of the rows of a sorted frame whose keys differ from the row before; null equals null."""
    new = np.zeros(len(pdf), bool)
    for k in keys:
        values, null = pdf[k].to_numpy(), pdf[k].isna().to_numpy()
        new[1:] |= (values[1:] != values[:-1]) & ~(null[1:] & null[:-1])
    new[:1] = True
    return np.flatnonzero(new)


def apply_groups(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame | dict],
                 schema: str, partitions: int | None = None) -> DataFrame:
    """Run ``fn`` once over all rows of each group (like ``applyInPandas``).

    Rows are hash-partitioned by the keys into ``partitions`` tasks and sorted
    by them, then each task walks its Arrow batches once and cuts them where
    the keys change; a group that continues into the next batch is held
    back until it is complete.  This avoids one Arrow round trip per group,
    which dominates when groups are many and small.  ``fn`` returns a frame,
    or a dict for a single row, which saves a frame per group.
    """
    ship_package(df.sparkSession)
    keys = list(keys)
    n = partitions or _parallelism(df)

    def as_frame(results: list) -> pd.DataFrame:
        rows = [r for r in results if isinstance(r, dict)]
        frames = [r for r in results if not isinstance(r, dict)]
        return pd.concat([*frames, pd.DataFrame(rows)] if rows else frames, ignore_index=True)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # the parts so far of the group that the last batch ended in
        for pdf in batches:
            if pdf.empty:
                continue
            results = []
            if held and len(_group_starts(pd.concat([held[-1].iloc[-1:], pdf.iloc[:1]]), keys)) > 1:
                results.append(fn(pd.concat(held, ignore_index=True)))
                held = []
            starts = _group_starts(pdf, keys)
            for start, stop in zip(starts[:-1], starts[1:]):
                group = pdf.iloc[start:stop]
                results.append(fn(pd.concat([*held, group], ignore_index=True) if held else group))
                held = []
            held.append(pdf.iloc[starts[-1]:])
            if results:
                yield as_frame(results)
        if held:
            yield as_frame([fn(pd.concat(held, ignore_index=True))])

    return df.repartition(n, *keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


def apply_cogroups(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run ``fn`` over the two sides of each co-group (either side may be empty)."""
    ship_package(left.sparkSession)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(fn, schema)
