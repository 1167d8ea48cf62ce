"""Whitens embeddings with a covariance that is exact before the eigenvectors.

Entries become integers. In each task they are shifted to start at zero, and bit
b of a dimension over all rows is packed into one bit string. The AND of two
such strings has one bit set for each row where both are, so its popcount times
the value of the two bits is their share of the cross-product. The sums of all
tasks are centred as integers; only then does floating point begin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.llm.common import stored

SCALE, OFFSET = 1024, 100_000
#: Rows whose bits are packed together.
BLOCK_ROWS = 16_384
#: Scaled entries beyond this count as this.
LARGEST = float(1 << 40)


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact sums of x_i * x_j over the rows of a matrix of non-negative integers."""
    n, dims = x.shape
    packed, owner, value = [], [], []
    for bit in range(int(x.max(initial=0)).bit_length()):
        ones = (x >> bit & 1).astype(np.uint8)
        used = np.flatnonzero(ones.any(axis=0))
        bits = np.packbits(ones[:, used], axis=0)
        packed.append(np.pad(bits, ((0, -len(bits) % 8), (0, 0))).T)
        owner.append(used)
        value.append(np.full(len(used), bit))
    sums = np.zeros((dims, dims), object)
    if packed:
        planes = np.ascontiguousarray(np.concatenate(packed)).view(np.uint64)
        owner, value = np.concatenate(owner), np.concatenate(value)
        order = np.argsort(owner, kind="stable")
        planes, owner, value = planes[order], owner[order], value[order]
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        small = 2 * int(value.max()) + 2 + n.bit_length() < 62  # else Python's integers take the sums
        for p in range(len(planes)):
            both = np.bitwise_count(planes[p] & planes[p:]).sum(axis=1, dtype=np.int64)
            shares = (both if small else both.astype(object)) << (value[p:] + value[p])
            first = np.searchsorted(starts, p, side="right") - 1
            own = np.add.reduceat(shares, np.maximum(starts[first:] - p, 0))
            i, j = owner[p], owner[starts[first:]]
            # Within a dimension, a pair of different bits stands for both of its orders.
            own[0] = 2 * own[0] - shares[0]
            sums[i, j] += own
            sums[j[1:], i] += own[1:]
    return sums


def integer_moments(vectors: DataFrame) -> DataFrame:
    """(dims, n, i, sum, products): exact sums over all vectors with ``dims`` entries.

    ``products`` holds the cross-products of dimension i with all others.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for b in batches:
            for x in matrices(b.column(0)):
                n, dims = x.shape
                low = x.min(axis=0)
                shifted = x - low
                s, low = shifted.sum(axis=0).astype(object), low.astype(object)
                across = cross_products(shifted) + np.outer(s, low) + np.outer(low, s) + n * np.outer(low, low)
                before = total.get(dims, (0, 0, 0))
                total[dims] = before[0] + n, before[1] + s + n * low, before[2] + across
        for dims, (n, s, across) in total.items():
            exact = pa.decimal128(38, 0)
            yield pa.RecordBatch.from_arrays([
                pa.array([dims] * dims, pa.int32()), pa.array([n] * dims, pa.int64()), pa.array(range(dims), pa.int32()),
                pa.array(list(s), exact), pa.array([list(r) for r in across], pa.list_(exact))],
                ["dims", "n", "i", "sum", "products"])

    parts = vectors.select("vector").mapInArrow(
        summed, "dims int, n long, i int, sum decimal(38,0), products array<decimal(38,0)>")
    cells = parts.select("dims", "n", "i", "sum", F.posexplode("products").alias("j", "product"))
    return cells.groupBy("dims", "i", "j").agg(*(F.sum(c).cast("decimal(38,0)").alias(c) for c in ("n", "sum", "product")))


def matrices(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Integer matrices of the vectors, those of equal length together."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for dims in np.unique(sizes):
        same = vectors.filter(pa.array(sizes == dims))
        for at in range(0, len(same), BLOCK_ROWS):
            yield scaled(same.slice(at, BLOCK_ROWS), dims)


def scaled(vectors: pa.Array, dims: int) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(SCALE * flat), -LARGEST, LARGEST).astype(np.int64).reshape(-1, dims) + OFFSET


def _usable(vector: Column) -> Column:
    """Not null, not empty, and without null, NaN or infinite entries."""
    good = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))))
    return vector.isNotNull() & (F.size(vector) > 0) & good


def whiten_embeddings(vectors: DataFrame, components: int = 8, id_col: str = "vec_id",
                      vector_col: str = "embedding") -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error).

    One row per vector and component, by falling variance. ``deviation`` is the
    exact squared distance from the mean, times n squared. ``explained`` is the
    component's share of the variance, and ``identity_error`` how far the
    covariance of the whitened values is from the identity at most.

    Vectors that are null or empty, or have null or non-finite entries, are left
    out; so are those whose length is not the most frequent one (of equally
    frequent lengths, the greater stays). Repeated rows each count. A component
    without variance is whitened to 0 and is no part of ``identity_error``.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        _usable(F.col("vector")))
    moments = stored(integer_moments(rows), "whitening-moments")
    largest = moments.where("i = 0 AND j = 0").orderBy(F.desc("n"), F.desc("dims")).first()
    spark, id_type = vectors.sparkSession, rows.schema["vec_id"].dataType.simpleString()
    shape = f"vec_id {id_type}, deviation decimal(38,0), whitened array<double>"
    if largest is None:
        return spark.createDataFrame([], f"vec_id {id_type}, component int, n long, deviation decimal(38,0), "
                                         "whitened double, explained double, identity_error double")
    n, dims = int(largest.n), largest.dims
    total, across = np.zeros(dims, object), np.zeros((dims, dims), object)
    for r in moments.where(F.col("dims") == dims).collect():  # dims x dims numbers
        total[r.i], across[r.i, r.j] = int(r["sum"]), int(r["product"])
    covariance = ((n * across - np.outer(total, total)) / (n * n)).astype(np.float64)
    variance, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variance, kind="stable")[:components]
    variance, axes = variance[order], axes[:, order]
    real = variance > max(variance[0], 0) * 1e-13
    project = np.where(real, axes / np.sqrt(np.where(real, variance, 1)), 0)
    whole, rest = np.array([divmod(int(s), n) for s in total], object).T
    mean_rest = (rest / n).astype(np.float64)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, len(b), 1024):
                part = b.slice(at, 1024)
                near = scaled(part.column(1), dims) - whole.astype(np.int64)
                safe = (np.abs(near).max() + 1.0) ** 2 * float(n) ** 2 * dims < 2.0 ** 62
                off = near * n - rest.astype(np.int64) if safe else near.astype(object) * n - rest
                values = (near - mean_rest) @ project
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * len(real)), pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([int(d) for d in (off * off).sum(axis=1)], pa.decimal128(38, 0)), lists],
                    ["vec_id", "deviation", "whitened"])

    done = stored(rows.where(F.size("vector") == dims).mapInArrow(whitened, shape), "whitened")
    used = [int(k) for k in np.flatnonzero(real)]
    value = [F.col("whitened")[k] for k in range(len(real))]
    gaps = [F.abs(F.avg(value[i] * value[j]) - F.avg(value[i]) * F.avg(value[j]) - float(i == j))
            for i in used for j in used if i <= j]
    error = float(done.agg(F.greatest(F.lit(0.0), F.lit(0.0), *gaps)).first()[0])
    share = F.array(*(F.lit(float(v)) for v in np.where(real, variance, 0) / max(np.trace(covariance), 1e-300)))
    return done.select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        share[F.col("k")].alias("explained"), F.lit(error).alias("identity_error"))
