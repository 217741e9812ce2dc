"""Whiten embeddings: project them on their leading components, each scaled to variance 1.

The components come from subspace iteration.  A Chebyshev polynomial of the
covariance, applied to a block of vectors, keeps what lies in the unwanted part
of the spectrum small while everything above grows fast.  Each step of the
recurrence is one distributed pass that multiplies the centred vectors with the
block and sums the products, so the covariance itself is never built.  After
every polynomial the block is made orthogonal, the best components within it are
found (Rayleigh-Ritz), and their residuals tell whether they are exact enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mention_analytics.llm.shipping import ship_package
from mention_analytics.llm.vectors import whole_vectors
from mention_analytics.settings import materialize

# Vectors iterated for each component asked for: the more, the faster each pass brings them nearer.
BLOCK_PER_COMPONENT = 8
DEGREE = 12
# Largest residual of a component, relative to the greatest eigenvalue.
EXACT = 1e-13
CYCLES = 60
# A component with less than this share of the greatest eigenvalue is rounding error.
NOTHING = 1e-12
# Partial sums that may go to the driver at once.
PARTS = 256


def pack(vector: np.ndarray) -> bytes:
    """The bytes of a vector of whole numbers: equal for equal vectors, whatever zeros follow them."""
    vector = np.trim_zeros(vector, "b")
    kind = np.min_scalar_type(-int(np.abs(vector).max(initial=0)) - 1)
    return bytes([kind.itemsize]) + vector.astype(kind).tobytes()


def unpack(packed: list[bytes], size: int) -> np.ndarray:
    out = np.zeros((len(packed), size), np.int64)
    for i, data in enumerate(packed):
        vector = np.frombuffer(data, f"i{data[0]}", offset=1)
        out[i, : len(vector)] = vector
    return out


def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"packed": pa.array(list(set(map(pack, whole_vectors(batch.column(0))[1]))), pa.binary())})


def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per batch of packed vectors: their number, their sums and all of them as one matrix."""
    for batch in batches:
        packed = batch.column(0).to_pylist()
        block = unpack(packed, max((len(data) - 1) // data[0] for data in packed) if packed else 0)
        kind = np.min_scalar_type(-int(np.abs(block).max(initial=0)) - 1)
        row = {"n": len(block), "sums": block.sum(0).tolist(), "bytes": kind.itemsize, "block": block.astype(kind).tobytes()}
        yield pa.RecordBatch.from_pylist([row], schema=pa.schema([("n", pa.int64()), ("sums", pa.list_(pa.int64())), ("bytes", pa.int32()), ("block", pa.binary())]))


def add_up(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in parts:
        for data in batch.column(0).to_pylist():
            part = np.frombuffer(data)
            total = part if total is None else total + part
    if total is not None:
        yield pa.record_batch({"part": pa.array([total.tobytes()], pa.binary())})


class FitList:
    """The distinct vectors that components are fitted to, stored in blocks."""

    def __init__(self, vectors: DataFrame) -> None:
        distinct = vectors.mapInArrow(pack_rows, "packed binary").distinct()
        self.blocks = materialize(distinct.mapInArrow(join_blocks, "n long, sums array<long>, bytes int, block binary"), "fit-list")
        self.n = self.blocks.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        sums = self.blocks.select(F.posexplode("sums").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("value"))
        found = dict(sums.toArrow().to_pandas().itertuples(index=False))
        self.sums = np.array([found[i] for i in range(len(found))], np.int64)
        self.parts = self.blocks.rdd.getNumPartitions()

    def total(self, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of ``work(block)`` over all blocks of vectors less their mean."""
        mean, size = self.sums / max(1, self.n), len(self.sums)

        def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    block = np.frombuffer(row["block"], f"i{row['bytes']}").reshape(row["n"], -1)
                    centred = np.tile(-mean, (len(block), 1))
                    centred[:, : block.shape[1]] += block
                    yield pa.record_batch({"part": pa.array([np.ascontiguousarray(work(centred), np.float64).tobytes()], pa.binary())})

        found = self.blocks.select("n", "bytes", "block").mapInArrow(lambda batches: add_up(parts(batches)), "part binary")
        left = self.parts
        while left > PARTS:
            left = -(-left // PARTS)
            found = found.repartition(left).mapInArrow(add_up, "part binary")
        return sum(np.frombuffer(data) for data in found.toArrow()["part"].to_pylist())


def leading_components(multiply: Callable[[np.ndarray], np.ndarray], size: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` greatest eigenvalues, and their unit eigenvectors as columns, of the matrix that ``multiply`` applies."""
    width = min(size, BLOCK_PER_COMPONENT * most)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, width)))[0]
    for _ in range(CYCLES):
        image = multiply(basis)
        inside = basis.T @ image
        values, turn = np.linalg.eigh((inside + inside.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residuals = np.linalg.norm(image - basis * values, axis=0)[:most]
        if residuals.max(initial=0) <= EXACT * max(values[0], 0):
            break
        # The block's smallest value is at most the true one, so all that the block can't hold lies below about there.
        half = values[-1] / 2
        if half <= NOTHING * values[0]:
            basis = np.linalg.qr(image)[0]
            continue
        before, now = basis, image / half - basis
        for _ in range(DEGREE - 1):
            before, now = now, 2 * (multiply(now) / half - now) - before
        basis = np.linalg.qr(now)[0]
    else:
        raise RuntimeError(f"components still change by {residuals.max():.1e} after {CYCLES} cycles")
    signs = np.where(basis[np.abs(basis).argmax(0), np.arange(width)] < 0, -1, 1)
    return values[:most], (basis * signs)[:, :most]


def deviations(vectors: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """The exact squared length of n * x - sums for every x; none where it is beyond 64 bits."""
    longest = float(np.abs(vectors).max(initial=0)) * n + float(np.abs(sums).max(initial=0))
    kind = np.int64 if longest**2 * max(1, len(sums)) < 2**62 else object
    apart = vectors.astype(kind) * n - sums.astype(kind)
    return [int(x) if x < 2**63 else None for x in (apart * apart).sum(1)]


def whiten(rows: DataFrame, components: int = 4) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained and identity_error.

    ``rows`` has vec_id and embedding; other columns are ignored.  Components of
    a vector are taken as floor(256 x).  The covariance is that of the distinct
    vectors, of which there are ``n``, with divisor n.  ``whitened`` is the
    vector less their mean, projected on the component and divided by its
    standard deviation; ``explained`` is the component's share of all variance.
    ``deviation`` is the squared distance from the mean times n squared, null
    beyond 64 bits.  ``identity_error`` tells how far the covariance of the
    whitened distinct vectors is from the identity, at most.

    Components are numbered from 1 by falling variance; directions without any
    variance have no rows, so a table with fewer than two distinct vectors gives
    none.  Vectors that are null or hold null or non-finite values are dropped,
    shorter ones are filled up with 0, and repeated rows all stay.
    """
    spark = rows.sparkSession
    ship_package(spark)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    fit = FitList(rows.select("embedding"))
    n, sums, size = fit.n, fit.sums, len(fit.sums)
    if n < 2 or not size:
        return spark.createDataFrame([], schema)
    multiply = lambda basis: fit.total(lambda x: x.T @ (x @ basis)).reshape(size, -1) / n
    values, vectors = leading_components(multiply, size, min(components, size))
    real = values > NOTHING * values[0]
    values, vectors = values[real], vectors[:, real]
    scaled = vectors / np.sqrt(values)
    most, mean = len(values), sums / n
    square = lambda x: x.T @ x
    checks = fit.total(lambda x: np.append(square(x @ scaled), (x * x).sum())) / n
    explained = values / checks[-1]
    error = float(np.abs(checks[:-1].reshape(most, most) - np.eye(most)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, found = whole_vectors(batch.column("embedding"))
            x = np.zeros((len(found), size), np.int64)
            x[:, : found.shape[1]] = found
            yield pa.record_batch({
                "vec_id": np.repeat(batch.column("vec_id").to_numpy()[good], most),
                "component": np.tile(np.arange(1, most + 1, dtype=np.int32), len(x)),
                "n": np.full(len(x) * most, n, np.int64),
                "deviation": pa.array(np.repeat(np.array(deviations(x, n, sums), object), most), pa.int64()),
                "whitened": ((x - mean) @ scaled).ravel(),
                "explained": np.tile(explained, len(x)),
                "identity_error": np.full(len(x) * most, error),
            })

    return rows.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(project, schema)
