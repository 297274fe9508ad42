"""Whiten embeddings on components found from an exact characteristic polynomial.

Embeddings become integers, so their scatter matrix is exact.  Its characteristic polynomial is computed modulo
many primes, by reduction to Hessenberg form, and put together by the Chinese remainder theorem.  A polynomial
whose roots are all real has as many roots above a point as the polynomial shifted there has changes of sign.
This separates the largest roots and their multiplicities for certain, and each is then narrowed to 64 bits after
the point.  Inverse iteration in the null space of matrix minus root gives the components; its residuals are
computed exactly, so neither close roots nor a large mean cost digits.

Only the scatter matrix and the polynomial pass through the driver.  Their size depends on the number of
dimensions, meant to be a few hundred at most, and not on that of the rows.
"""

from collections.abc import Iterator
from math import prod

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.steps import written
from tripline.session import run_dir
from tripline.sources.tables import read_table

SCALE = 64
COMPONENTS = 16
# Entries must be below this, so that every integer made of them fits a long.
LARGEST_ENTRY = 2.0 ** 50
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"

# Digits of this size have products that floats add up exactly over this many rows.
DIGIT_BITS = 20
BLOCK_ROWS = 1 << 12
ROOT_BITS = 64


def integer_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and floor(scale * entry) for the rows without null, non-finite or oversized entries."""
    sound = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST_ENTRY / scale))
    entries = F.transform("embedding", lambda c: F.floor(scale * c.cast("double")).cast("long"))
    return vectors.where("embedding is not null and size(embedding) > 0").where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), entries.alias("x"))


def product_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums over the rows of a task of x_i * x_j, with x_0 = 1, as numbers (i, j, digit, part) in base 2^20."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            x = np.array(batch.x.iloc[at:at + BLOCK_ROWS].tolist(), np.int64)
            digits, rest = [], np.column_stack((np.ones(len(x), np.int64), x))
            while rest.any():
                low = (rest + (1 << DIGIT_BITS - 1)) % (1 << DIGIT_BITS) - (1 << DIGIT_BITS - 1)
                digits.append(low.astype(float))
                rest = (rest - low) >> DIGIT_BITS
            for i, a in enumerate(digits):
                for j, b in enumerate(digits):
                    totals[i + j] = totals.get(i + j, 0) + (a.T @ b).astype(np.int64).astype(object)
    for digit, total in totals.items():
        i, j = np.nonzero(np.triu(total))
        yield pd.DataFrame({"i": i, "j": j, "digit": digit, "part": [str(t) for t in total[i, j]]})


def exact_moments(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows n, their sum S, and the scatter n * sum(x x') - S S', in integers of any size."""
    parts = vectors.select("x").mapInPandas(product_sums, "i int, j int, digit int, part string")
    rows = parts.groupBy("i", "j", "digit").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("part")).collect()
    size = max((r.j for r in rows), default=0) + 1
    sums = np.zeros((size, size), object)
    for r in rows:
        sums[r.i, r.j] += int(r.part) << (DIGIT_BITS * r.digit)
    sums += np.triu(sums, 1).T
    n, total = int(sums[0, 0]), sums[0, 1:]
    return n, total, n * sums[1:, 1:] - np.outer(total, total)


def is_prime(n: int) -> bool:
    """Miller's test, which these bases make certain below 3 * 10^9."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(pow(b, odd, n) in (1, n - 1) or any(pow(b, odd << i, n) == n - 1 for i in range(1, twos)) for b in (2, 3, 5, 7))


def primes_beyond(bound: int) -> list[int]:
    """Primes below 2^31, largest first, with a product above `bound`."""
    primes, product, candidate = [], 1, (1 << 31) - 1
    while product <= bound:
        if is_prime(candidate):
            primes.append(candidate)
            product *= candidate
        candidate -= 2
    return primes


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients, constant first, of the characteristic polynomial of an integer matrix modulo the prime p."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for k in range(1, size - 1):
        pivots = np.flatnonzero(h[k:, k - 1])
        if not len(pivots):
            continue
        pivot = k + pivots[0]
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % p).sum(1)) % p
    found = np.zeros((size + 1, size + 1), np.int64)
    found[0, 0] = 1
    for k in range(size):
        found[k + 1, 1:] = found[k, :-1]
        # Entries above the diagonal count with the product of the subdiagonal between.
        weights, product = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * product % p
            product = product * int(h[i, i - 1]) % p if i else 0
        found[k + 1] = (found[k + 1] - (weights[:, None] * found[:k + 1] % p).sum(0)) % p
    return found[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Integer coefficients, constant first, of a matrix without negative eigenvalues; the primes are spread over the tasks."""
    size = len(matrix)
    # No coefficient exceeds the product of (1 + eigenvalue), nor that the power of its mean factor.
    primes = primes_beyond(2 * (int(np.trace(matrix)) // size + 2) ** size)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch.id, "found": [polynomial_modulo(matrix, primes[i]) for i in batch.id]})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.range(0, len(primes), 1, tasks).mapInPandas(reduce, "id long, found array<long>").collect()
    product, total = prod(primes), np.zeros(size + 1, object)
    for row in rows:
        others = product // primes[row.id]
        total += np.array(row.found, object) * (others * pow(others, -1, primes[row.id]))
    return [int(c) - product if c > product // 2 else int(c) for c in total % product]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots of a polynomial with real roots only are above a point, each as often as it counts."""
    shifted = list(polynomial)
    for first in range(len(shifted) - 1):
        for i in range(len(shifted) - 2, first - 1, -1):
            shifted[i] += point * shifted[i + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def value_at(polynomial: list[int], point: int) -> int:
    value = 0
    for coefficient in reversed(polynomial):
        value = value * point + coefficient
    return value


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int]]:
    """The largest positive roots and how often each counts, up to `count` in all, times 2^64 and rounded up.

    Roots that agree in all these bits are taken for one.
    """
    degree = len(polynomial) - 1
    scaled = [c << (ROOT_BITS * (degree - i)) for i, c in enumerate(polynomial)]
    # The roots add up to the second coefficient.
    roots, waiting = [], [(0, -scaled[-2], roots_above(scaled, 0), 0)]
    while waiting and sum(m for _, m in roots) < count:
        # Roots lie in (low, high], of which `most` are above low and `least` above high.
        low, high, most, least = waiting.pop()
        if most - least == 1:
            while high - low > 1:
                middle = (low + high) // 2
                value = value_at(scaled, middle)
                # The polynomial is negative where an odd number of roots is above.
                if value and (value < 0) != (least % 2 == 1):
                    low = middle
                else:
                    high = middle
            roots.append((high, 1))
        elif high - low == 1:
            roots.append((high, most - least))
        elif most > least:
            middle = (low + high) // 2
            above = roots_above(scaled, middle)
            waiting += [(low, middle, most, above), (middle, high, above, least)]
    return roots


def components_of(matrix: np.ndarray, root: int, times: int) -> np.ndarray:
    """Unit eigenvectors, as columns, for a root (times 2^64) that counts `times`."""
    size, unit = len(matrix), 1 << ROOT_BITS
    shifted = matrix * unit - np.diag([root] * size)
    scale = int(np.trace(matrix)) * unit
    near = (shifted / scale).astype(float)
    vectors = np.linalg.qr(np.random.default_rng(1).normal(size=(size, times)))[0]
    for _ in range(3):
        # A tiny shift keeps the matrix invertible if the root is exact.
        vectors = np.linalg.qr(np.linalg.solve(near + np.eye(size) * 1e-16, vectors))[0]
    for _ in range(3):
        whole = np.rint(vectors * 2.0 ** 60).astype(np.int64).astype(object)
        residual = (shifted.dot(whole) / (scale << 60)).astype(float)
        bordered = np.block([[near, vectors], [vectors.T, np.zeros((times, times))]])
        step = np.linalg.solve(bordered, np.vstack((-residual, np.zeros((times, times)))))[:size]
        vectors = np.linalg.qr(vectors + step)[0]
    return vectors


def principal_components(spark: SparkSession, scatter: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of an integer scatter matrix that are not nought, and their unit eigenvectors as columns."""
    if not len(scatter) or not np.trace(scatter):
        return np.zeros(0), np.zeros((len(scatter), 0))
    roots = largest_roots(characteristic_polynomial(spark, scatter), min(count, len(scatter)))
    values = np.concatenate([[root / (1 << ROOT_BITS)] * times for root, times in roots])
    vectors = np.hstack([components_of(scatter, root, times) for root, times in roots])
    return values[:count], vectors[:, :count]


def deviations(x: np.ndarray, n: int, total: np.ndarray) -> np.ndarray:
    """n * x - total, exact."""
    fits = n * (int(np.abs(x).max(initial=0)) + 1) < 1 << 61
    return n * x - total.astype(np.int64) if fits else n * x.astype(object) - total


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Each row of `vectors` (vec_id, embedding) on each of the largest components, with variance 1 on each.

    The fit counts each different integer vector once: n vectors with the sums S.  `deviation` is the sum of
    (n * x - S)^2 over the dimensions, null if it exceeds a long; `explained` is the component's share of all
    variance, and `identity_error` how far the covariance of the whitened fit is from the identity at most.
    Equal eigenvalues have any orthogonal components.  Components without variance can't be whitened and give no rows.

    Rows whose embedding is null, empty, or holds a null, non-finite or huge entry (2^50 / scale or more) are left out.
    So are those with another number of entries than most, or than the longer if equally many have it.
    """
    spark = vectors.sparkSession
    out = run_dir(spark, "whitening")
    rows = integer_vectors(vectors, scale)
    fit = written(rows.select("x").distinct(), f"{out}/fit")
    length = fit.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return spark.createDataFrame([], WHITENED)
    usual = F.size("x") == length.length
    rows, fit = rows.where(usual), fit.where(usual)
    n, total, scatter = exact_moments(fit)
    values, axes = principal_components(spark, scatter, components)
    count, share = len(values), values / float(np.trace(scatter) or 1)
    axes = axes / np.sqrt(values)

    def whitened_squares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        squares = np.zeros((count, count))
        for batch in batches:
            w = deviations(np.array(batch.x.tolist(), np.int64), n, total).astype(float) @ axes
            squares += w.T @ w
        i, j = np.indices(squares.shape).reshape(2, -1)
        yield pd.DataFrame({"i": i, "j": j, "part": squares.ravel()})

    covariance = fit.mapInPandas(whitened_squares, "i int, j int, part double").groupBy("i", "j").agg((F.sum("part") / n).alias("c"))
    error = covariance.agg(F.max(F.expr("abs(c - if(i = j, 1, 0))"))).first()[0]

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            apart = deviations(np.array(batch.x.tolist(), np.int64).reshape(len(batch), -1), n, total) if len(batch) else np.zeros((0, len(total)))
            squares = (apart.astype(object) ** 2).sum(1)
            yield pd.DataFrame({
                "vec_id": batch.vec_id.repeat(count), "component": np.tile(np.arange(1, count + 1), len(batch)), "n": n,
                "deviation": pd.array([int(s) if s < 1 << 63 else None for s in squares], "Int64").repeat(count),
                "whitened": (apart.astype(float) @ axes).ravel(), "explained": np.tile(share, len(batch)), "identity_error": error})

    return rows.mapInPandas(project, WHITENED)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their sixteen largest components."""
    return whiten(read_table(spark, data_dir, "embeddings"))
