"""Whitening of embeddings: principal components of a distributed covariance, refined in double precision."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import materialize

#: Steps of a vector component: one is divided into so many.
SCALE = 256
#: Refinement passes at most; each doubles the right digits of single precision.
MAX_PASSES = 20


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and unit eigenvectors (columns) of a symmetric matrix, to double precision.

    Starts from the eigenvectors in single precision.  Every pass corrects them by
    matrix products in double precision (Ogita and Aishima, 2018), which settles
    eigenvalues that are far enough apart.  Vectors whose eigenvalues lie too close
    for that are turned within their common space by a small problem of their own.
    """
    size = np.abs(matrix).max(initial=0) or 1.0
    matrix = matrix / size
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1][:, ::-1].astype(np.float64)
    best = (np.inf, None, None)
    for _ in range(MAX_PASSES):
        off = np.eye(len(matrix)) - vectors.T @ vectors
        inner = vectors.T @ matrix @ vectors
        values = np.diag(inner) / (1 - np.diag(off))
        order = np.argsort(-values, kind="stable")
        vectors, values, off, inner = vectors[:, order], values[order], off[np.ix_(order, order)], inner[np.ix_(order, order)]
        error = np.linalg.norm(inner - np.diag(values)) + np.linalg.norm(off)
        settled = best[0] / 2 <= error < 1e-12 * len(matrix)
        if error < best[0]:
            best = (error, values, vectors)
        if settled:
            break
        limit = 2 * (np.linalg.norm(inner - np.diag(values), 2) + np.linalg.norm(off, 2) * np.abs(values).max())
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > limit
        step = np.where(apart, (inner + off * values[None, :]) / np.where(apart, gap, 1), off / 2)
        vectors = vectors + vectors @ step
        starts = np.flatnonzero(np.r_[True, np.abs(np.diff(values)) > limit, True])
        for low, high in zip(starts[:-1], starts[1:], strict=True):
            if high - low > 1:
                cluster = np.linalg.qr(vectors[:, low:high])[0]
                middle = values[low:high].mean()
                inside = cluster.T @ (matrix @ cluster - middle * cluster)
                vectors[:, low:high] = cluster @ np.linalg.eigh((inside + inside.T) / 2)[1][:, ::-1]
    _, values, vectors = best
    return values * size, vectors / np.linalg.norm(vectors, axis=0)


def _by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of each length as one matrix, with their row numbers."""
    values, starts = vectors.values.to_numpy(), vectors.offsets.to_numpy()
    lengths = np.diff(starts)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        yield rows, values[starts[rows][:, None] + np.arange(length)]


def _deviations(steps: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n * steps - sums`` without rounding, as Python integers where 64 bits may not do."""
    largest = n * float(np.abs(steps.astype(np.float64)).max(initial=0)) + max(map(abs, sums))
    kind = np.int64 if largest < 2 ** 62 else object
    return steps.astype(kind) * n - np.array(sums, dtype=kind)


def _squared_lengths(deviations: np.ndarray) -> list[int | None]:
    """Exact sums of squares; None where one exceeds 64 bits."""
    if float(np.abs(deviations).max(initial=0)) ** 2 * deviations.shape[1] >= 2 ** 62:
        deviations = deviations.astype(object)
    return [int(total) if total < 2 ** 63 else None for total in (deviations * deviations).sum(axis=1).tolist()]


def covariances(fitted: DataFrame, centred: Callable[[np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """Covariance by vector length of what ``centred`` makes of the vectors.

    Every task adds up one matrix per length; only their total, whose size depends
    on the length of the vectors alone, reaches the driver.
    """

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, steps in _by_length(batch["steps"]):
                rows = centred(steps)
                totals[steps.shape[1]] = totals.get(steps.shape[1], 0) + rows.T @ rows
        for length, total in totals.items():
            size = len(total)
            yield pa.RecordBatch.from_pydict({"length": [length] * size, "i": list(range(size)), "products": total.tolist()})

    parts = fitted.mapInArrow(add_up, "length long, i long, products array<double>")
    cells = parts.select("length", "i", F.posexplode("products").alias("j", "product"))
    found: dict[int, np.ndarray] = {}
    sizes = {row["length"]: row["n"] for row in fitted.groupBy(F.size("steps").alias("length")).agg(F.count("*").alias("n")).collect()}
    for length, group in cells.groupBy("length", "i", "j").agg(F.sum("product").alias("product")).toPandas().groupby("length"):
        matrix = np.zeros((group["i"].max() + 1,) * 2)
        matrix[group["i"], group["j"]] = group["product"]
        found[int(length)] = matrix / sizes[length]
    return found


def whiten(vectors: DataFrame, n_components: int = 4) -> DataFrame:
    """Project every vector on the strongest principal components, each with unit variance.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are not read.  Vectors
    that are null or hold null or non-finite entries are left out.  Entries are
    rounded down to steps of 1/256, and each distinct vector counts once in the
    fit, however often it is repeated.  Vectors of different lengths are fitted
    apart.  Returns one row per vector and component: ``vec_id``, ``component``
    (from 1, by falling variance), ``n`` (vectors in the fit), ``deviation`` (exact
    squared distance from the mean, times ``n`` squared; null beyond 64 bits),
    ``whitened``, ``explained`` (share of the variance) and ``identity_error`` (how far
    the covariance of the result is from the identity at most).  Directions without
    variance are no components, so a single distinct vector gives no rows.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    rows = vectors.where(F.coalesce(finite, F.lit(False))).select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE)).alias("steps"))
    fitted = materialize(rows.select("steps").distinct(), spark, "whitening")

    entries = fitted.select(F.size("steps").alias("length"), F.posexplode("steps").alias("i", "step"))
    halves = F.sum(F.shiftright("step", 32)).alias("high"), F.sum(F.col("step").bitwiseAND(2 ** 32 - 1)).alias("low")  # no overflow
    fits: dict[int, dict] = {}
    for row in entries.groupBy("length", "i").agg(F.count("*").alias("n"), *halves).orderBy("length", "i").collect():
        fit = fits.setdefault(row.length, {"n": row.n, "sums": []})
        fit["sums"].append(row.high * 2 ** 32 + row.low)

    def centred(steps: np.ndarray) -> np.ndarray:
        fit = fits[steps.shape[1]]
        return (_deviations(steps, fit["n"], fit["sums"]) / fit["n"]).astype(np.float64)

    for length, matrix in covariances(fitted, centred).items():
        values, directions = refined_eigenvectors(matrix)
        strong = np.flatnonzero(values > length * np.finfo(float).eps * values.max(initial=0))[:n_components]
        fits[length] |= {"explained": values[strong] / np.trace(matrix), "directions": directions[:, strong] / np.sqrt(values[strong])}

    def whitened(steps: np.ndarray) -> np.ndarray:
        return centred(steps) @ fits[steps.shape[1]]["directions"]

    for length, matrix in covariances(fitted, whitened).items():
        fits[length]["identity_error"] = float(np.abs(matrix - np.eye(len(matrix))).max())

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, steps in _by_length(batch["steps"]):
                fit, result = fits[steps.shape[1]], whitened(steps)
                lengths = pa.array(_squared_lengths(_deviations(steps, fit["n"], fit["sums"])), pa.int64())
                for number, share in enumerate(fit["explained"]):
                    yield pa.RecordBatch.from_pydict({
                        "vec_id": batch["vec_id"].take(pa.array(at)), "component": pa.array([number + 1] * len(at), pa.int32()),
                        "n": pa.array([fit["n"]] * len(at), pa.int64()), "deviation": lengths, "whitened": result[:, number],
                        "explained": np.full(len(at), share), "identity_error": np.full(len(at), fit["identity_error"]),
                    })

    columns = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    return rows.mapInArrow(project, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, {columns}")
