"""Whitening of embeddings through the singular values of the centred rows.

Tasks reduce their centred rows to triangles by QR, block by block, and the triangles to one. That triangle is
made bidiagonal by reflections. Its squared singular values come from differential quotient-difference steps
with shifts (dqds), which keep small ones accurate, and its directions from twisted factorisations. No
covariance matrix is formed for the fit, so small variances don't drown in the rounding of large ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

_EPS = np.finfo(float).eps
#: Larger entries times 64 aren't exact whole numbers any more.
_LARGEST = 2.0**46
_ROWS_AT_ONCE = 4096
#: Eigenvalues with a smaller relative gap share one search for their directions.
_GAP = 1e-4


# -- one triangle -----------------------------------------------------------------------


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Reflect a square matrix to an upper bidiagonal one: its diagonal, its upper diagonal, and the right-hand reflections as a matrix."""
    r, right = r.copy(), np.eye(len(r))

    def reflection(x: np.ndarray) -> np.ndarray:
        """The unit vector whose reflection leaves only the first entry of ``x``; zeros if nothing is to be done."""
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size and x[1:].any() else np.zeros_like(x)

    for k in range(len(r)):
        v = reflection(r[k:, k])
        r[k:, k:] -= 2 * np.outer(v, v @ r[k:, k:])
        if k + 2 < len(r):
            v = reflection(r[k, k + 1 :])
            r[k:, k + 1 :] -= 2 * np.outer(r[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(r).copy(), np.diag(r, 1).copy(), right


def squared_singular_values(q: list[float], e: list[float]) -> list[float]:
    """Squared singular values, by dqds, of a bidiagonal matrix given by its squared entries (``q`` on the diagonal, none of them 0)."""
    tolerance, found, shifted = (100 * _EPS) ** 2, [], 0.0
    q, e = list(q), list(e)
    while len(q) > 1:
        if e[-1] <= tolerance * (shifted + q[-1]):
            found.append(shifted + q.pop())
            e.pop()
            continue
        split = next((k for k, x in enumerate(e) if x <= tolerance * shifted), None)
        if split is not None:
            parts = squared_singular_values(q[: split + 1], e[:split]) + squared_singular_values(q[split + 1 :], e[split + 1 :])
            return found + [shifted + x for x in parts]
        # The smaller eigenvalue of the last two rows is near the least one of all, but not below it.
        upper = q[-2] + e[-1]
        shift = q[-1] * q[-2] / ((upper + q[-1]) / 2 + np.sqrt(((upper - q[-1]) / 2) ** 2 + q[-1] * e[-1]))
        for attempt in range(5):
            new_q, new_e, d = [], [], q[0] - shift
            for k in range(len(e)):
                if d < 0:
                    break
                new_q.append(d + e[k])
                ratio = q[k + 1] / new_q[-1]
                new_e.append(e[k] * ratio)
                d = d * ratio - shift
            if d >= 0:
                break
            # Too large a shift: correct it by what was missing in the last row, else take less, at last none.
            late = attempt == 0 and len(new_q) == len(e)
            shift = max(shift + d, 0.0) if late else shift / 4 if attempt < 3 else 0.0
        q, e, shifted = new_q + [d], new_e, shifted + shift
    return found + [shifted + x for x in q]


def twisted_direction(d: np.ndarray, l: np.ndarray, value: float) -> np.ndarray:
    """Unit eigenvector of L D L' (``l`` below the unit diagonal of L) for an accurate eigenvalue.

    L D L' - value is factorised from the top and from the bottom; the halves are joined at the row where the
    remainder is smallest.
    """
    n, tiny = len(d), np.finfo(float).tiny
    down, up, top, bottom = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
    top[0] = -value
    for k in range(n - 1):
        down[k] = d[k] * l[k] / ((top[k] + d[k]) or tiny)
        top[k + 1] = down[k] * l[k] * top[k] - value
    bottom[-1] = d[-1] - value
    for k in range(n - 2, -1, -1):
        ratio = d[k] / ((d[k] * l[k] ** 2 + bottom[k + 1]) or tiny)
        up[k] = l[k] * ratio
        bottom[k] = bottom[k + 1] * ratio - value
    twist = int(np.argmin(np.abs(top + bottom + value)))
    z = np.zeros(n)
    z[twist] = 1
    for k in range(twist - 1, -1, -1):
        z[k] = -down[k] * z[k + 1]
    for k in range(twist, n - 1):
        z[k + 1] = -up[k] * z[k]
    return z / np.linalg.norm(z)


def principal_directions(r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of R'R, falling, and its unit eigenvectors as columns. Values that rounding can't tell from 0 are 0."""
    diagonal, upper, right = bidiagonal(r)
    largest = max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0))
    if not largest:
        return np.zeros(len(r)), np.eye(len(r))
    least = _EPS * largest
    diagonal = np.where(np.abs(diagonal) < least, np.copysign(least, diagonal), diagonal) / largest
    upper = upper / largest
    values = np.sort(squared_singular_values((diagonal**2).tolist(), (upper**2).tolist()))[::-1]
    vectors = np.stack([twisted_direction(diagonal**2, upper / diagonal[:-1], value) for value in values], axis=1)
    # Directions of values that are close are found together: as the space that the others leave.
    close = np.flatnonzero(np.append(True, values[:-1] - values[1:] > _GAP * values[:-1]))
    for first, end in zip(close, [*close[1:], len(values)]):
        if end - first > 1:
            others = np.delete(vectors, np.s_[first:end], axis=1)
            space = np.linalg.qr(others, mode="complete")[0][:, others.shape[1] :] if others.size else np.eye(len(values))
            image = diagonal[:, None] * space
            image[:-1] += upper[:, None] * space[1:]
            turned = np.linalg.svd(image, full_matrices=False)[2].T
            vectors[:, first:end] = space @ turned
    values[values < (len(r) * 4 * _EPS) ** 2] = 0
    return values * largest**2, right @ vectors


# -- all rows ----------------------------------------------------------------------------


def whole_numbers(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Usable vectors as whole numbers, floor(64 c) + 1000000 for each entry, and their places in the batch."""
    sizes = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    places = np.flatnonzero(sizes == size)
    # A null entry becomes NaN.
    entries = vectors.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(places), size)
    usable = (np.abs(entries) < _LARGEST).all(axis=1)
    return np.floor(64 * entries[usable]).astype(np.int64) + 1_000_000, places[usable]


def _summed(vectors: DataFrame, size: int, sums: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Add up what ``sums`` makes of the whole numbers of every batch: an array of one length for all."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for part in parts:
            added = sums(whole_numbers(part.column("vector"), size)[0])
            total = added if total is None else total + added
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "total"])

    rows = vectors.select("vector").mapInArrow(run, f"place long, total {kind}").groupBy("place").agg(F.sum("total")).orderBy("place").collect()
    return np.array([row[1] for row in rows])


def _triangle(vectors: DataFrame, size: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The triangle that QR makes of all centred rows."""

    def reduced(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, size))
        for block in blocks:
            for start in range(0, len(block), _ROWS_AT_ONCE):
                r = np.linalg.qr(np.vstack([r, block[start : start + _ROWS_AT_ONCE]]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_arrays([pa.array(list(r))], names=["row"])

    def of_vectors(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(centred(whole_numbers(part.column("vector"), size)[0]) for part in parts)

    def of_rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(part.column("row").flatten().to_numpy().reshape(-1, size) for part in parts if len(part))

    rows = vectors.select("vector").mapInArrow(of_vectors, "row array<double>")
    # Triangles of all tasks meet in 32 tasks, and those in one: the last step reads 32 triangles at most.
    for tasks in (32, 1):
        rows = rows.repartition(tasks).mapInArrow(of_rows, "row array<double>")
    r = np.array([row[0] for row in rows.collect()]).reshape(-1, size)
    return np.vstack([r, np.zeros((size - len(r), size))])


def whitened(table: DataFrame, key: str, vector: str, components: int = 32) -> DataFrame:
    """Project every embedding on the directions of greatest variance, each scaled to variance 1.

    Rows are left out if their vector is NULL, holds NULL, NaN or an infinite or huge entry (2**46 or more), or hasn't
    the most frequent length (the longest of several such). Entries are rounded down to 1/64. Returns, for every
    other row and component, ``key``, ``component`` (from 1), ``n`` (rows of the fit), ``deviation`` (n squared times the squared
    distance from the mean; NULL beyond 64 bits), ``whitened``, ``explained`` (share of the variance) and
    ``identity_error`` (how far the covariance of ``whitened`` is from the identity, at most). Directions without variance
    are left out, so a table of equal rows gives no rows. Other columns aren't returned.
    """
    vectors = table.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    sizes = vectors.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = sizes["size"] if sizes else 1
    sums = _summed(vectors, size, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    n = int(sums[-1]) if len(sums) else 0
    sums = sums[:-1] if n else np.zeros(size, np.int64)
    mean, rest = np.divmod(sums, max(n, 1))
    centred = lambda x: (x - mean) - rest / max(n, 1)

    values, directions = principal_directions(_triangle(vectors, size, centred) / np.sqrt(max(n, 1)))
    used = int((values[:components] > 0).sum())
    scaled = directions[:, :used] / np.sqrt(values[:used])
    explained = values[:used] / values.sum() if used else values[:0]
    products = lambda x: (lambda w: w.T @ w)(centred(x) @ scaled).ravel()
    covariance = _summed(vectors, size, products, "double").reshape(used, used) / max(n, 1) if used else np.eye(1)
    error = float(np.abs(covariance - np.eye(len(covariance))).max())

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            x, places = whole_numbers(part.column("vector"), size)
            apart = n * x - sums
            if len(x) and float(np.abs(apart).max()) ** 2 * size > 2.0**62:
                exact = (sum(v * v for v in row) for row in apart.tolist())
                deviation = [v if v < 2**63 else None for v in exact]
            else:
                deviation = (apart**2).sum(axis=1)
            rows = pa.array(np.repeat(np.arange(len(x)), used))
            spread = lambda values, kind: pa.array(np.tile(values, len(x)), kind)
            yield pa.RecordBatch.from_arrays([
                part.column("key").take(pa.array(places)).take(rows), spread(np.arange(1, used + 1), pa.int32()), pa.array(np.full(len(rows), n)),
                pa.array(deviation, pa.int64()).take(rows), pa.array((centred(x) @ scaled).ravel()), spread(explained, pa.float64()),
                pa.array(np.full(len(rows), error))], names=names)

    names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    kinds = [table.schema[key].dataType.simpleString(), "int", "long", "long", "double", "double", "double"]
    return vectors.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in zip(names, kinds)))
