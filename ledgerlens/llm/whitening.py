"""Whitening of embeddings from their exact covariance.

Vectors are put on a grid of whole numbers, so their scatter matrix is exact.
Its characteristic polynomial is found modulo many primes, one Spark row each,
and put together by Chinese remaindering.  The variances are the polynomial's
roots: they are all real, so Descartes' rule of signs counts those above any
value without error, and halving isolates each as finely as needed.  The
components are the null spaces that inverse iteration finds at the roots.

Only sums over the vectors and matrices of their dimension leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, stored, summed_arrays

GRID, ORIGIN = 64, 1_000_000
COMPONENTS = 16
ROOT_BITS = 64
LIMB = 1 << 16
LARGEST = 2.0 ** 56


def grid_points(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the whole-number vector ``x`` of each usable row of ``vectors``.

    Left out are vectors that are null or empty, or that hold a null or
    non-finite entry or one whose magnitude is over 2^56, which no grid number
    can hold.  If vectors differ in length, only the commonest length is used,
    the longer one in a tie.
    """
    entries = F.transform("embedding", lambda c: c.cast("double"))
    usable = vectors.select("vec_id", entries.alias("v")).where(
        F.col("v").isNotNull() & ~F.exists("v", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) > LARGEST)))
    common = usable.where("size(v) > 0").groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return usable.where(F.size("v") == (common.d if common else 0)).select(
        "vec_id", F.transform("v", lambda c: F.floor(c * GRID) + ORIGIN).alias("x"))


def _offsets(batch: pa.RecordBatch) -> np.ndarray:
    """The grid vectors of ``batch`` as rows, less the origin."""
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1) - ORIGIN


def scatter(points: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and n times the scatter matrix of the distinct ``points``, exactly, as Python integers.

    The scatter matrix is n times the covariance, so the result is its n^2-fold.
    Products are added up by limbs of 16 bits, so that no sum overflows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            left, limbs = _offsets(batch), []
            while not limbs or left.any():
                limbs.append((left + LIMB // 2) % LIMB - LIMB // 2)
                left = (left - limbs[-1]) // LIMB
            new = {"n": np.array([batch.num_rows])}
            for i, a in enumerate(limbs):
                new[f"{i}"] = a.sum(axis=0)
                new |= {f"{i},{j}": (a.T @ b).ravel() for j, b in enumerate(limbs)}
            total |= {k: total.get(k, 0) + v for k, v in new.items()}
        return total

    found = summed_arrays(points.select("x"), count, np.int64)
    n = int(found.pop("n", [0])[0])
    sums, products = 0, 0
    for key, value in found.items():
        part = value.astype(object) * LIMB ** sum(map(int, key.split(",")))
        sums, products = (sums, products + part) if "," in key else (sums + part, products)
    if not n:
        return 0, np.zeros(0, object), np.zeros((0, 0), object)
    return n, sums, products.reshape(len(sums), -1) * n - np.outer(sums, sums)


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients, lowest first, of the characteristic polynomial of ``matrix`` modulo the prime ``p`` < 2^31.

    The matrix is first reduced to Hessenberg form by similar row and column steps.
    """
    h, d = (matrix % p).astype(np.int64), len(matrix)
    for m in range(1, d - 1):
        pivot = m + int(np.argmax(h[m:, m - 1] != 0))
        if not h[pivot, m - 1]:
            continue
        h[[m, pivot]] = h[[pivot, m]]
        h[:, [m, pivot]] = h[:, [pivot, m]]
        factor = h[m + 1:, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1:] = (h[m + 1:] - factor[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1:] * factor % p).sum(axis=1)) % p
    leading, chain = np.zeros((d + 1, d + 1), np.int64), np.zeros(0, np.int64)
    leading[0, 0] = 1
    for k in range(d):
        if k:
            chain = np.append(chain, 1) * h[k, k - 1] % p
        weights = np.append(chain * h[:k, k] % p, h[k, k])
        leading[k + 1] = (np.roll(leading[k], 1) - (weights[:, None] * leading[:k + 1] % p).sum(axis=0)) % p
    return leading[d]


def primes_below(top: int, product: int) -> list[int]:
    """The largest primes below ``top``, as many as it takes for their product to exceed ``product``."""
    small = np.array([q for q in range(3, int(top ** 0.5) + 1, 2) if all(q % r for r in range(3, int(q ** 0.5) + 1, 2))])
    out, total, p = [], 1, top - 1 - top % 2
    while total <= product:
        if (p % small).all():
            out.append(p)
            total *= p
        p -= 2
    return out


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact coefficients, lowest first, for a symmetric integer ``matrix`` without negative roots."""
    d = len(matrix)
    # No coefficient exceeds that of d equal roots with the same sum.
    primes = primes_below(1 << 31, 4 * (int(matrix.trace()) // d + 2) ** d)
    shared = spark.sparkContext.broadcast(matrix)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(shared.value, p) for p in batch.column("p").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("p"), pa.array(found, pa.list_(pa.int64()))], ["p", "c"])

    rows = spark.createDataFrame([(p,) for p in primes], "p long").repartition(spark.sparkContext.defaultParallelism)
    found = rows.mapInArrow(residues, "p long, c array<long>").collect()
    whole = 1
    for p in primes:
        whole *= p
    units = [whole // r.p * pow(whole // r.p, -1, r.p) for r in found]
    values = [sum(u * r.c[k] for u, r in zip(units, found, strict=True)) % whole for k in range(d + 1)]
    return [v - whole if v > whole // 2 else v for v in values]


def roots_above(coefficients: list[int], value: int, scale: int = 0) -> int:
    """How many roots of a polynomial with real roots only exceed ``value`` / 2^``scale`` (>= 0), repeated ones counted each time.

    The polynomial is moved to ``value``; by Descartes' rule it then has as
    many positive roots as its coefficients have changes of sign.
    """
    d = len(coefficients) - 1
    moved = [c << scale * (d - k) for k, c in enumerate(coefficients)][::-1]
    for end in range(d, 0, -1):
        for k in range(1, end + 1):
            moved[k] += value * moved[k - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(coefficients: list[int], most: int) -> list[Fraction]:
    """The ``most`` largest positive roots in falling order, each to ``ROOT_BITS`` bits."""
    out, power = [], (-coefficients[-2] if len(coefficients) > 1 else 0).bit_length()
    for k in range(1, min(most, roots_above(coefficients, 0)) + 1):
        # The root lies in (2^(power - 1), 2^power].
        while roots_above(coefficients, 1 << max(power - 1, 0), max(1 - power, 0)) < k:
            power -= 1
        scale = max(ROOT_BITS - power, 0)
        low, high = 1 << (power - 1 + scale), 1 << (power + scale)
        while high - low > max(1, high >> ROOT_BITS):
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(coefficients, middle, scale) >= k else (low, middle)
        out.append(Fraction(low + high, 2 << scale))
    return out


def null_vectors(matrix: np.ndarray, roots: list[Fraction]) -> np.ndarray:
    """Unit eigenvectors of the symmetric integer ``matrix`` at its largest ``roots``, one per column.

    Each is found by inverse iteration next to its root and kept at right
    angles to those before it, which also separates equal roots.
    """
    unit = max(int(matrix.trace()), 1)
    a, found = (matrix / unit).astype(float), np.zeros((len(matrix), 0))
    for k, root in enumerate(roots):
        # A shift by some last digits keeps the system solvable without moving its nearest root.
        system = a - np.eye(len(a)) * float(root / unit) * (1 + 2.0 ** -48)
        v = np.cos(np.arange(len(a)) * (k + 1.0)) + 2
        for _ in range(6):
            v = np.linalg.solve(system, v)
            for _ in range(2):
                v = v - found @ (found.T @ v)
                v = v / np.linalg.norm(v)
        found = np.column_stack([found, v * np.sign(v[np.argmax(np.abs(v))])])
    return found


@dataclass
class Whitening:
    """What whitening needs: the fitted points' number and sums, and the components with their variances."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, offsets: np.ndarray) -> np.ndarray:
        """The whitened coordinates of grid vectors less the origin."""
        return (offsets - (self.sums / self.n).astype(float)) @ (self.vectors / np.sqrt(self.variances))

    def deviations(self, offsets: np.ndarray) -> pa.Array:
        """Sums of squares of n x - S, exactly; null beyond 64 bits."""
        rough = ((offsets * float(self.n) - self.sums.astype(float)) ** 2).sum(axis=1)
        # Overflowing sums are exact again once the total fits.
        sums = np.array([(int(s) + 2 ** 63) % 2 ** 64 - 2 ** 63 for s in self.sums], np.int64)
        apart = offsets * np.int64(self.n) - sums
        return pa.array((apart * apart).sum(axis=1), mask=rough > 2.0 ** 63 * (1 - 1e-12))


def fit_whitening(points: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on each distinct point once.

    There are at most as many components as directions in which the points
    vary; none if all are equal or there are none.
    """
    fit = stored(points.select("x").distinct(), "distinct-points")
    n, sums, matrix = scatter(fit)
    roots = largest_roots(characteristic_polynomial(fit.sparkSession, matrix), components) if n else []
    model = Whitening(n, sums, null_vectors(matrix, roots), np.array([float(r / n ** 2) for r in roots]),
                      np.array([float(r / int(matrix.trace())) for r in roots]))
    if not roots:
        return model

    def products(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        total = np.zeros((len(roots) + 1, len(roots)))
        for batch in batches:
            if batch.num_rows:
                white = model.apply(_offsets(batch))
                total += np.vstack([white.T @ white, white.sum(axis=0)])
        return {"products": total.ravel()}

    total = summed_arrays(fit, products, np.float64)["products"].reshape(len(roots) + 1, -1) / n
    model.identity_error = float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(len(roots))).max())
    return model


def whiten(points: DataFrame, model: Whitening) -> DataFrame:
    """One row per point and component; ``points`` has ``vec_id`` and ``x``."""
    shared, k = points.sparkSession.sparkContext.broadcast(model), len(model.variances)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            if batch.num_rows and k:
                offsets, rows = _offsets(batch), np.repeat(np.arange(batch.num_rows), k)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").cast(pa.int64()).take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows)),
                     pa.array(np.full(len(rows), model.n)), model.deviations(offsets).take(pa.array(rows)), pa.array(model.apply(offsets).ravel()),
                     pa.array(np.tile(model.explained, batch.num_rows)), pa.array(np.full(len(rows), model.identity_error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return points.mapInArrow(apply, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def embedding_whitening(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``embeddings`` table in its 16 main directions, each with unit variance."""
    points = grid_points(read_table(spark, base_dir, "embeddings"))
    return whiten(points, fit_whitening(points))
