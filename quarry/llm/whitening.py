"""Whitening of embeddings: uncorrelated components of equal variance.

The covariance is summed over the cluster and only that matrix comes to the driver. Its
eigenvectors are found in single precision first and then corrected by matrix
multiplications in double precision, each of which about squares the error. Eigenvalues too
close to be told apart in this way form clusters, which get a small solve of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import stored

#: Corrections of the eigenvectors at most; three or four are usual.
MOST_CORRECTIONS = 20
#: Eigenvalues nearer to each other than this share of the largest are solved together.
CLOSE = 1e-6
_EXACT = 2 ** 62


@dataclass
class Whitening:
    """A fit over ``n`` distinct vectors of whole numbers.

    ``sums`` has their exact sum in each dimension. Column k of ``components`` is the unit
    eigenvector of the k-th largest eigenvalue of the covariance, ``variances[k]``.
    """

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The share of each component in the whole variance."""
        return self.variances / (self.variances.sum() or 1.0)

    def weights(self, most: int) -> np.ndarray:
        """Vectors that map a centred row to its first whitened components.

        Components without variance are not a number.
        """
        least = len(self.variances) * np.finfo(float).eps * self.variances[0]
        scale = np.array([v ** -0.5 if v > least else np.nan for v in self.variances[:most]])
        return self.components[:, :most] * scale


def _corrected(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One correction of approximate eigenvectors ``x``: they, their eigenvalues and the largest change."""
    r = np.eye(len(a)) - x.T @ x
    s = x.T @ a @ x
    values = np.diag(s) / (1 - np.diag(r))
    norm = np.linalg.norm(a, 2)
    close = max(2 * (np.linalg.norm(s - np.diag(values), 2) + norm * np.linalg.norm(r, 2)), CLOSE * norm)
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > close
    change = np.where(apart, (s + values * r) / np.where(apart, gaps, 1), r / 2)
    x = x + x @ change
    order = np.argsort(-values)
    x, values = x[:, order], values[order]
    ends = [*np.flatnonzero(-np.diff(values) > close) + 1, len(values)]
    for start, end in zip([0, *ends], ends):
        if end - start > 1:
            basis = np.linalg.qr(x[:, start:end])[0]
            middle = values[start:end].mean()
            found, turn = np.linalg.eigh(basis.T @ (a @ basis - middle * basis))
            x[:, start:end] = basis @ turn[:, ::-1]
            values[start:end] = found[::-1] + middle
    return x, values, float(np.abs(change).max())


def eigen(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and unit eigenvectors as columns.

    The largest entry of each eigenvector is positive.
    """
    size = np.abs(a).max() or 1.0
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    last = np.inf
    for _ in range(MOST_CORRECTIONS):
        x, values, change = _corrected(a, x)
        if change < 1e-15 * len(a) or (change < 1e-9 and change >= last):
            break
        last = change
    x = x / np.linalg.norm(x, axis=0)
    x = x * np.where(x[np.abs(x).argmax(0), np.arange(len(x))] < 0, -1.0, 1.0)
    return np.maximum(values, 0) * size, x


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each entry times ``scale``, rounded down to a long."""
    return F.transform(vector.cast("array<double>"), lambda c: F.floor(c * scale).cast("long"))


def usable(vector: Column) -> Column:
    """True for a vector without null, infinite or undefined entries."""
    finite = F.forall(vector.cast("array<double>"),
                      lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(finite, F.lit(False)) & (F.size(vector) > 0)


def _matrices(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length that occurs, the places of the vectors of this length and their rows."""
    lengths = np.diff(vectors.offsets.to_numpy())
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield at, vectors.take(pa.array(at)).flatten().to_numpy().reshape(-1, length)


def _total(rows: np.ndarray) -> np.ndarray:
    """Exact sums of the columns of a matrix of longs, as integers of any size."""
    most = float(np.abs(rows.astype(float)).max(initial=0))
    return (rows if most * len(rows) < _EXACT else rows.astype(object)).sum(0).astype(object)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, rows in _matrices(batch.column(0)):
            total = np.append(_total(rows), len(rows))
            found[rows.shape[1]] = found.get(rows.shape[1], 0) + total
    for length, totals in found.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([length] * len(totals), pa.int32()), pa.array(range(len(totals)), pa.int32()),
             pa.array([Decimal(int(t)) for t in totals], pa.decimal128(38, 0))], ["length", "place", "total"])


def _products(length: int, middle: np.ndarray,
              weights: np.ndarray | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums of products of the columns, less ``middle`` and mapped by ``weights``, over each task's rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for _, rows in _matrices(batch.column(0)):
                if rows.shape[1] == length:
                    centred = rows - middle
                    centred = centred if weights is None else centred @ weights
                    total = total + centred.T @ centred
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size), pa.int64()), pa.array(total.ravel(), pa.float64())], ["place", "total"])

    return add


def _summed(vectors: DataFrame, length: int, middle: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    found = vectors.mapInArrow(_products(length, middle, weights), "place long, total double") \
        .groupBy("place").agg(F.sum("total").alias("total")).collect()
    side = length if weights is None else weights.shape[1]
    matrix = np.zeros(side * side)
    for place, total in found:
        matrix[place] = total
    return matrix.reshape(side, side)


def fit(vectors: DataFrame, column: str = "vector") -> Whitening | None:
    """Fit the whitening of ``vectors``, an array of longs in each row; None without rows.

    Every row counts, so pass distinct rows to count each vector once. Vectors of another
    length than most of them are left out. The driver receives the covariance, whose size is
    the square of the vectors' length however many rows there are.
    """
    vectors = vectors.select(column)
    totals: dict[int, dict[int, int]] = {}
    for length, place, total in vectors.mapInArrow(_sums, "length int, place int, total decimal(38,0)") \
            .groupBy("length", "place").agg(F.sum("total")).collect():
        totals.setdefault(length, {})[place] = int(total)
    if not totals:
        return None
    length = max(totals, key=lambda k: (totals[k][k], k))
    n, sums = totals[length][length], [totals[length][k] for k in range(length)]
    # Differences from the nearest whole number to the mean are exact, and so are the sums
    # of their products below 2**53.
    middle = [(2 * s + n) // (2 * n) for s in sums]
    products = _summed(vectors, length, np.array(middle, float))
    rest = np.array([s - n * m for s, m in zip(sums, middle)], object)
    exact = np.array([[int(p) for p in row] for row in products], object) * n - np.outer(rest, rest)
    variances, components = eigen((exact / n ** 2).astype(float))
    return Whitening(n, sums, components, variances)


def identity_error(vectors: DataFrame, model: Whitening, most: int, column: str = "vector") -> float | None:
    """How far the covariance of the first whitened components of ``vectors`` is from the identity.

    Components without variance are left out; None if there are no others.
    """
    weights = model.weights(most)
    weights = weights[:, ~np.isnan(weights).any(0)]
    if not weights.size:
        return None
    centre = np.array([s / model.n for s in model.sums])
    found = _summed(vectors.select(column), len(model.sums), centre, weights) / model.n
    return float(np.abs(found - np.eye(len(found))).max())


def whiten(rows: DataFrame, model: Whitening, most: int, id_col: str, column: str = "vector") -> DataFrame:
    """``id_col``, deviation and whitened (an array of ``most`` components at most) of each row.

    The deviation is the exact sum over all dimensions of (n * x - sum)**2, null beyond the
    range of a long. Components without variance are null. Rows of another length than the model's are left out.
    """
    length, n, sums = len(model.sums), model.n, model.sums
    centre, weights = np.array([s / n for s in sums]), model.weights(most)
    largest = max(map(abs, sums))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in _matrices(batch.column(1)):
                if x.shape[1] != length:
                    continue
                span = float(np.abs(x.astype(float)).max(initial=0)) * n + largest
                small = span * span * length < _EXACT
                away = (x if small else x.astype(object)) * n - np.array(sums, np.int64 if small else object)
                whitened = ((x - centre) @ weights).ravel()
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(x) + 1) * weights.shape[1], pa.int32()),
                    pa.array(whitened, pa.float64(), mask=np.isnan(whitened)))
                deviations = pa.array([int(d) if d < 2 ** 63 else None for d in (away * away).sum(1)], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), deviations, lists],
                                                 [id_col, "deviation", "whitened"])

    kind = rows.schema[id_col].dataType.simpleString()
    return rows.select(id_col, column).mapInArrow(
        compute, f"`{id_col}` {kind}, deviation long, whitened array<double>")


def whitened_components(rows: DataFrame, most: int = 4, scale: int = 256, id_col: str = "vec_id",
                        vector_col: str = "embedding") -> DataFrame:
    """One row for each usable vector and component, up to ``most``.

    Entries are multiplied by ``scale`` and rounded down first, and the fit takes each
    distinct result once, so that copies of a vector do not pull the components towards
    them. Returns ``id_col``, component (from 1, by falling variance), n (vectors in the fit),
    deviation (null beyond the range of a long), whitened, explained (the component's share
    of all variance) and identity_error. Rows with a null vector or a null, infinite or
    undefined entry, empty vectors, and those of another length than most have no result.
    Repeated rows give repeated results; null ids are kept. An empty table gives no rows.
    """
    vectors = rows.filter(usable(F.col(vector_col))).select(
        F.col(id_col), whole_numbers(F.col(vector_col), scale).alias("vector"))
    distinct = stored(vectors.select("vector").distinct(), "whitening")
    model = fit(distinct)
    if model is None:
        return vectors.select(id_col, F.lit(0).alias("component"), *[F.lit(0).cast(kind).alias(name) for name, kind in (
            ("n", "long"), ("deviation", "long"), ("whitened", "double"), ("explained", "double"),
            ("identity_error", "double"))]).limit(0)
    shares = F.array(*[F.lit(float(e)) for e in model.explained[:most]])
    return (whiten(vectors, model, most, id_col)
            .select(id_col, "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select(id_col, (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    "deviation", "whitened",
                    shares[F.col("place")].alias("explained"),
                    F.lit(identity_error(distinct, model, most)).cast("double").alias("identity_error")))


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first four whitened components of all embeddings."""
    return whitened_components(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
