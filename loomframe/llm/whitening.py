"""Whitening of embeddings along exact principal components.

Entries become whole numbers, so Spark adds up their scatter matrix without rounding. Its characteristic
polynomial is computed modulo many primes and put together by the Chinese remainder theorem; the
eigenvalues are that polynomial's roots, isolated by counting sign changes, and inverse iteration in long
integers gives the components. Near-equal eigenvalues and huge offsets therefore cost no precision.

Only the scatter matrix reaches Spark's driver. The work there grows with the fourth power of the number
of dimensions, which suits some hundreds of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomframe.llm.storage import python_ready, stored
from loomframe.sources.tables import read_table

STEPS = 64  # whole numbers for each unit of an entry
LARGEST = float(1 << 40)  # entries from here on count as not finite
ROOT_BITS = 128  # leading bits computed of each eigenvalue
GUARD_BITS = 192  # fraction bits of inverse iteration


def _primes() -> Iterator[int]:
    """Primes below 2**31, largest first: products of two remainders fit in 64 bits."""
    for n in range((1 << 31) - 1, 2, -2):
        odd = (n - 1) >> ((n - 1) & (1 - n)).bit_length() - 1
        if all(any(pow(base, odd << i, n) == n - 1 for i in range(((n - 1) // odd).bit_length() - 1)) or pow(base, odd, n) == 1 for base in (2, 3, 5, 7)):
            yield n


def hessenberg(matrix: np.ndarray, p: int) -> np.ndarray:
    """A similar matrix modulo ``p`` with zeros below the first subdiagonal."""
    a = (matrix % p).astype(np.int64)
    for k in range(len(a) - 2):
        below = np.flatnonzero(a[k + 1:, k])
        if not len(below):
            continue
        i, pivot = k + 1, k + 1 + below[0]
        a[[i, pivot]] = a[[pivot, i]]
        a[:, [i, pivot]] = a[:, [pivot, i]]
        factors = a[i + 1:, k] * pow(int(a[i, k]), -1, p) % p
        a[i + 1:] = (a[i + 1:] - factors[:, None] * a[i] % p) % p
        a[:, i] = (a[:, i] + (a[:, i + 1:] * factors % p).sum(1)) % p
    return a


def _polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo ``p``, constant term first, by the leading minors of the reduced matrix."""
    h, d = hessenberg(matrix, p), len(matrix)
    minors = np.zeros((d + 1, d + 1), np.int64)
    minors[0, 0] = 1
    for k in range(d):
        weights, chain = np.zeros(k + 1, np.int64), 1
        for j in range(k, -1, -1):
            weights[j] = int(h[j, k]) * chain % p
            chain = chain * int(h[j, j - 1]) % p if j else 0
        minors[k + 1, 1:] = minors[k, :-1]
        minors[k + 1] = (minors[k + 1] - (weights[:, None] * minors[:k + 1] % p).sum(0)) % p
    return minors[d]


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix), constant term first, of a positive semidefinite integer matrix.

    The mean eigenvalue bounds every coefficient, which tells how many primes are needed.
    """
    bound = 2 * (2 + int(matrix.trace()) // len(matrix)) ** len(matrix)
    found, modulus = np.zeros(len(matrix) + 1, object), 1
    for p in _primes():
        if modulus > bound:
            break
        rest = (_polynomial_modulo(matrix, p).astype(object) - found) % p
        found = found + modulus * (rest * pow(modulus, -1, p) % p)
        modulus *= p
    return [int(c) - modulus if 2 * c > modulus else int(c) for c in found]


def _roots_above(polynomial: list[int], x: int) -> int:
    """How many roots of a polynomial with only real ones exceed ``x``: the sign changes once x is moved to 0."""
    moved = list(polynomial)
    for i in range(len(moved) - 1):
        for j in range(len(moved) - 2, i - 1, -1):
            moved[j] += x * moved[j + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs[:-1], signs[1:], strict=True))


def largest_roots(polynomial: list[int], number: int) -> list[tuple[int, int]]:
    """The largest positive roots of a polynomial without complex or negative ones, each as often as it occurs.

    A root lies within one of ``low`` in units of 2**-shift: (low, shift).
    """
    while len(polynomial) > 1 and not polynomial[0]:
        polynomial = polynomial[1:]
    degree, out = len(polynomial) - 1, []
    for k in range(1, min(number, degree) + 1):
        low, high, shift = 0, 1 - polynomial[-2], 0
        above = {low: degree, high: 0}
        scaled = polynomial
        while high - low > 1 or low.bit_length() < ROOT_BITS:
            if high - low == 1:
                shift += 1
                above = {2 * low: above[low], 2 * high: above[high]}
                low, high = 2 * low, 2 * high
                scaled = [c << i for c, i in zip(scaled, range(degree, -1, -1), strict=True)]
            middle = (low + high) // 2
            if above[low] == k and above[high] == k - 1:  # alone in the interval: the sign tells the side
                value = 0
                for c in reversed(scaled):
                    value = value * middle + c
                above[middle] = k - 1 if (value if k % 2 else -value) >= 0 else k
            else:
                above[middle] = _roots_above(scaled, middle)
            low, high = (middle, high) if above[middle] >= k else (low, middle)
        out.append((low, shift))
    return out


def _component(matrix: np.ndarray, root: tuple[int, int], number: int, same: list[np.ndarray]) -> np.ndarray:
    """A unit eigenvector by inverse iteration in long integers, at right angles to those in ``same``."""
    d, (low, shift) = len(matrix), root
    a = matrix * (1 << shift) - low * np.eye(d, dtype=int).astype(object)
    order, factors = np.arange(d), []
    for k in range(d):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        order[[k, pivot]] = order[[pivot, k]]
        for f in factors:
            f[[k, pivot]] = f[[pivot, k]]
        a[k, k] = a[k, k] or 1
        factor = np.zeros(d, object)
        factor[k + 1:] = (a[k + 1:, k] << GUARD_BITS) // a[k, k]
        a[k + 1:, k:] -= factor[k + 1:, None] * a[k, k:] >> GUARD_BITS
        factors.append(factor)
    vector = np.random.default_rng(number).normal(size=d)
    for _ in range(3):
        for other in same:
            vector -= other @ vector * other
        solved = np.array([int(v) << GUARD_BITS + shift for v in vector / np.abs(vector).max() * 2.0 ** 60], object)[order]
        for k, factor in enumerate(factors):
            solved = solved - (factor * solved[k] >> GUARD_BITS)
        for k in range(d - 1, -1, -1):
            solved[k] = ((solved[k] - int((a[k, k + 1:] * solved[k + 1:]).sum() >> GUARD_BITS if k + 1 < d else 0)) << GUARD_BITS) // a[k, k]
        spare = max(0, max(abs(int(v)) for v in solved).bit_length() - 900)
        vector = np.array([float(int(v) >> spare) for v in solved])
        vector /= np.linalg.norm(vector / np.abs(vector).max()) * np.abs(vector).max()
    for other in same:
        vector -= other @ vector * other
    return vector / np.linalg.norm(vector)


def principal_components(matrix: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a positive semidefinite integer matrix, falling, and their unit vectors as
    columns. Eigenvalues of 0 are left out."""
    roots = largest_roots(characteristic_polynomial(matrix), number)
    vectors: list[np.ndarray] = []
    for i, root in enumerate(roots):
        vectors.append(_component(matrix, root, i, [v for v, other in zip(vectors, roots, strict=False) if other == root]))
    return np.array([low / (1 << shift) for low, shift in roots]), np.array(vectors).reshape(len(roots), len(matrix)).T


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dimensions)


def _products(rows: np.ndarray) -> np.ndarray:
    """rows.T @ rows, exact for integers."""
    if rows.dtype != np.int64:
        return rows.T @ rows
    if float(np.abs(rows).max(initial=0)) ** 2 * max(len(rows), 1) < 2.0 ** 53:
        return (rows.astype(float).T @ rows.astype(float)).astype(np.int64).astype(object)
    return rows.astype(object).T @ rows.astype(object)


def _moments(vectors: DataFrame, dimensions: int, values: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> np.ndarray:
    """Number, sums and sums of products of ``values`` (``width`` for each row) over all rows, as the products of
    rows with a leading 1. Each task sends one such matrix, and Spark adds them up as numbers of type ``kind``."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = values(_matrix(batch.column(0), dimensions))
                found = _products(np.hstack([np.ones((len(rows), 1), rows.dtype), rows]))
                total = found if total is None else total + found
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array([str(v) for v in total[i, j].tolist()])], names=["i", "j", "value"])

    found = vectors.mapInArrow(sums, "i long, j long, value string").groupBy("i", "j").agg(F.sum(F.col("value").cast(kind)).alias("value")).collect()
    out = np.zeros((width + 1, width + 1), object)
    for r in found:
        out[r.i, r.j] = out[r.j, r.i] = int(r.value) if kind.startswith("decimal") else r.value
    return out


def whiten(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """Whitened coordinates of every row of ``embeddings`` (vec_id, embedding) along the first principal components.

    Entries count in steps of 1/64, rounded down. Components, means and variances come from the distinct
    vectors, so copies weigh nothing. One row per vector and component, with ``component`` from 1 by falling
    variance:

    - ``n``: number of distinct vectors;
    - ``deviation``: squared distance from the mean, times n squared, in steps: exact (null beyond 64 bits);
    - ``whitened``: the coordinate, of variance 1 over the distinct vectors;
    - ``explained``: the component's share of the whole variance;
    - ``identity_error``: how far the covariance of the whitened distinct vectors is from the identity at most.

    Vectors that are null or empty, or that hold a null, a non-finite entry or one of 2**40 or more, are left
    out, and so are those that don't have the most frequent length (of several, the largest). Repeated rows
    stay. Directions without any variance have no component: equal vectors give no rows, like an empty table.
    """
    python_ready(embeddings)
    numbers = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.when(F.abs(c) < LARGEST, c))
    sound = embeddings.select("vec_id", numbers.alias("c")).where("size(c) > 0 and forall(c, x -> x is not null)")
    lengths = sound.groupBy(F.size("c").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(1).collect()
    dimensions = lengths[0]["length"] if lengths else 1
    whole = sound.where(F.size("c") == dimensions).select("vec_id", F.transform("c", lambda c: F.floor(c * STEPS)).alias("whole"))
    distinct = stored(whole.select("whole").distinct())
    moments = _moments(distinct, dimensions, lambda rows: rows, dimensions, "decimal(38,0)")
    n, sums = int(moments[0, 0]), moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)
    variances, vectors = principal_components(scatter, components)  # in steps, times n
    scaled = vectors / np.sqrt(variances)
    explained = variances / max(float(scatter.trace()), 1.0)

    def centred(rows: np.ndarray) -> np.ndarray:
        """n times the difference from the mean."""
        fits = (float(np.abs(rows).max(initial=0)) * n + float(np.abs(sums).max())) ** 2 * dimensions < 2.0 ** 62
        return rows * n - sums.astype(np.int64) if fits else rows.astype(object) * n - sums

    covariance = _moments(distinct, dimensions, lambda rows: centred(rows).astype(float) @ scaled, len(variances), "double").astype(float) / max(n, 1)
    off = covariance[1:, 1:] - np.outer(covariance[0, 1:], covariance[0, 1:]) - np.eye(len(variances))
    error = float(np.abs(off).max(initial=0))

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(variances)
        for batch in batches:
            rows = centred(_matrix(batch.column(1), dimensions))
            far = [v if v < 1 << 63 else None for v in (rows * rows).sum(1).tolist()]
            each = pa.array(np.repeat(np.arange(len(rows)), width))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(each), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(rows))), pa.array(np.full(len(each), n)),
                pa.array(far, pa.int64()).take(each), pa.array((rows.astype(float) @ scaled).ravel()),
                pa.array(np.tile(explained, len(rows))), pa.array(np.full(len(each), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    return whole.mapInArrow(coordinates, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their first sixteen components."""
    return whiten(read_table(spark, data_dir, "embeddings"))
