"""Whitening: embeddings projected on their main components, each scaled to variance 1.

The components are found by Chebyshev-filtered subspace iteration.  The covariance matrix is never
formed.  One pass over the data applies it to a block of directions: every task centres its vectors,
multiplies them with the block and back, and only these products, dimension times block size numbers
in all, are added up and sent to the driver.  A Chebyshev polynomial of such passes damps what lies
in the unwanted part of the spectrum; QR and a Rayleigh-Ritz step then turn the block into estimates
of the components.  This goes on until the residuals of all wanted components certify them.

Entries are taken on a fixed grid, as whole numbers, so that counts, sums and centring are exact and
equal vectors are recognised.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import run_over_batches
from tidemark.llm.vectors import is_finite, matrix, of_common_length
from tidemark.session import checkpoint_root

OFFSET = 1_000_000
MAX_DEGREE = 12
MAX_SPREAD = 14.0  # logarithm of how much more a filter may raise one wanted direction than another


class Whitening(NamedTuple):
    """``vectors`` holds the components as columns, in falling order of their variances ``values``."""

    count: int              # distinct vectors it was fitted on
    sums: np.ndarray        # int64, of each dimension
    vectors: np.ndarray
    values: np.ndarray
    trace: float            # the variance in all directions
    residual: float         # largest |V c - e c| of a component c, as a share of the largest variance
    identity_error: float   # largest deviation of the whitened vectors' covariance from the identity


def on_grid(rows: DataFrame, vector: str, steps: int = 64) -> tuple[DataFrame, int]:
    """Add ``x``: each entry as the whole number floor(steps * entry) + 1,000,000; and the vectors' length.

    Rows whose vector is null, empty, holds null or a non-finite entry, or has another length than
    most are left out.
    """
    usable = rows.filter(is_finite(F.col(vector)))
    gridded = usable.withColumn("x", F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + F.lit(OFFSET).cast("long")))
    return of_common_length(gridded, "x")


def _centred(x: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    return (count * x - sums) / count


def _covariance_times(fitted: DataFrame, count: int, sums: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, float]:
    """The covariance matrix times ``block``, and its trace, in one pass over the vectors."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product, squares = np.zeros(block.shape), 0.0
        for batch in batches:
            c = _centred(matrix(batch.column("x"), len(sums)), count, sums)
            product += c.T @ (c @ block)
            squares += float(np.einsum("ij,ij->", c, c))
        yield pa.RecordBatch.from_pydict({"cell": pa.array(range(product.size + 1), pa.int32()), "value": np.append(product.ravel(), squares)})

    parts = run_over_batches(fitted.select("x"), work, "cell int, value double")
    cells = np.array([r.value for r in sorted(parts.groupBy("cell").agg(F.sum("value").alias("value")).collect())]) / count
    return cells[:-1].reshape(block.shape), float(cells[-1])


def _spectrum_floor(apply, length: int, rng: np.random.Generator, steps: int = 10) -> float:
    """A bound below the smallest eigenvalue, from a few Lanczos steps."""
    basis, alphas, betas = [], [], []
    v = rng.normal(size=length)
    for _ in range(min(steps, length)):
        v /= np.linalg.norm(v)
        basis.append(v)
        w = apply(v[:, None])[0][:, 0]
        alphas.append(float(v @ w))
        for _ in range(2):
            w = w - np.array(basis).T @ (np.array(basis) @ w)
        betas.append(float(np.linalg.norm(w)))
        if betas[-1] <= 1e-12 * max(alphas):
            betas[-1] = 0.0
            break
        v = w
    values, vectors = np.linalg.eigh(np.diag(alphas) + np.diag(betas[:-1], 1) + np.diag(betas[:-1], -1))
    return max(0.0, float(values[0] - betas[-1] * abs(vectors[-1, 0])))


def _filtered(apply, block: np.ndarray, low: float, cut: float, top: float, degree: int) -> np.ndarray:
    """A Chebyshev polynomial of the covariance matrix times ``block``: small on [low, cut], growing fast above."""
    half, centre = (cut - low) / 2, (cut + low) / 2
    sigma = first = half / (top - centre)
    before, now = block, (apply(block)[0] - centre * block) * (sigma / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - sigma)
        before, now = now, 2 * following / half * (apply(now)[0] - centre * now) - sigma * following * before
        sigma = following
    return now


def fit(vectors: DataFrame, components: int = 16, tolerance: float = 1e-13, max_rounds: int = 60, seed: int = 7) -> Whitening:
    """Find the main components of the distinct vectors in column ``x`` of :func:`on_grid`'s rows.

    Directions without variance are no components, so fewer than ``components`` may come back; none do
    for an empty table or one distinct vector.  Raises ``RuntimeError`` if ``max_rounds`` are not enough.
    """
    spark = vectors.sparkSession
    place = f"{checkpoint_root(spark)}/whitening-{uuid.uuid4().hex}"
    vectors.select("x").distinct().write.parquet(place)  # every pass reads it again
    fitted = spark.read.schema("x array<bigint>").parquet(place)
    totals = fitted.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count(F.lit(1)).alias("n")).orderBy("pos").collect()
    count, sums = (totals[0].n if totals else 0), np.array([r.sum for r in totals], np.int64)
    length = len(sums)
    apply = lambda block: _covariance_times(fitted, count, sums, block)
    rng = np.random.default_rng(seed)
    block = np.linalg.qr(rng.normal(size=(length, min(length, 2 * components))))[0]
    product, trace = apply(block) if length else (block, 0.0)
    if trace <= 0:
        return Whitening(count, sums, np.zeros((length, 0)), np.zeros(0), 0.0, 0.0, 0.0)
    low, best = None, np.inf
    for _ in range(max_rounds):
        values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        wanted = int((values[:components] > 1e-12 * trace).sum())
        residual = float(np.linalg.norm(product[:, :wanted] - block[:, :wanted] * values[:wanted], axis=0).max() / values[0])
        if residual <= tolerance or block.shape[1] == length or (residual < 1e-11 and residual > best / 2):
            covariance = block[:, :wanted].T @ product[:, :wanted] / np.sqrt(np.outer(values[:wanted], values[:wanted]))
            return Whitening(count, sums, block[:, :wanted], values[:wanted], trace, residual, float(np.abs(covariance - np.eye(wanted)).max()))
        best = min(best, residual)
        low = _spectrum_floor(apply, length, rng) if low is None else low
        cut = max(float(values[-1]), 1e-9 * trace)
        floor = min(low, 0.999 * cut)
        reach = lambda value: float(np.arccosh(max(1.0, (2 * value - cut - floor) / (cut - floor))))
        weakest, strongest = reach(values[wanted - 1]), reach(values[0])
        degree = np.log(10 * residual / tolerance) / max(weakest, 1e-3)
        degree = int(np.clip(min(degree, MAX_SPREAD / max(strongest - weakest, 1e-3)), 2, MAX_DEGREE))
        block = _filtered(apply, block, floor, cut, max(float(values[0]), cut * 1.001), degree)
        block = np.linalg.qr(block / np.linalg.norm(block, axis=0))[0]
        product, _ = apply(block)
    raise RuntimeError(f"the components did not settle in {max_rounds} rounds: residual {best:.1e}")


def whiten(rows: DataFrame, model: Whitening, key: str = "vec_id") -> DataFrame:
    """``key, component, whitened, deviation`` for every row with column ``x`` and every component, from 1.

    ``deviation`` is the exact sum over the dimensions of (n x - S)^2, with n vectors of sums S; it is
    null where that no longer fits a long.
    """
    scale = model.vectors / np.sqrt(model.values)
    components = len(model.values)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and components:
                x = matrix(batch.column("x"), len(model.sums))
                apart = model.count * x - model.sums
                fits = np.einsum("ij,ij->i", apart.astype(float), apart.astype(float)) < 2.0 ** 63 * (1 - 1e-9)
                deviation = pa.array(np.einsum("ij,ij->i", apart, apart), mask=~fits)
                repeat = pa.array(np.repeat(np.arange(batch.num_rows), components))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).take(repeat), pa.array(np.tile(np.arange(1, components + 1, dtype=np.int32), batch.num_rows)),
                     pa.array((apart / model.count @ scale).ravel()), deviation.take(repeat)], names=[key, "component", "whitened", "deviation"])

    return run_over_batches(rows.select(key, "x"), work, f"{key} {rows.schema[key].dataType.simpleString()}, component int, whitened double, deviation bigint")
