"""Whitening of embeddings: principal components of unit variance, from exact integer sums.

Covariances come from squares alone, by polarisation: the variance of a sum of two dimensions
exceeds the sum of their variances by twice their covariance. Vectors are put on an integer
grid and centred before they are squared, so every sum is exact and the order of tasks, or
one that runs again, changes nothing. Only the sums, as many as pairs of dimensions, reach
the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.session import ensure_checkpoint_dir

#: Steps of the grid per unit, and where its zero lies.
STEPS, ZERO = 64, 1_000_000
#: Entries further from zero than so many steps count as that far.
FARTHEST = 1 << 29
#: Components whose variance is a smaller share of the largest one are noise of rounding.
NOISE = 1e-11
#: Rows whose squares are summed at a time.
BLOCK = 2048


def on_grid(rows: DataFrame, vector_column: str = "embedding") -> DataFrame:
    """``rows`` whose vector is complete and finite, with it as whole steps in ``_steps``."""
    vector = F.col(vector_column).cast("array<double>")
    sound = ~F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    step = lambda c: (F.floor(F.greatest(F.least(c * STEPS, F.lit(float(FARTHEST))), F.lit(-float(FARTHEST)))) + ZERO).cast("long")
    return rows.where(vector.isNotNull() & sound).withColumn("_steps", F.transform(vector, step))


def _sums(vectors: DataFrame, entries: Callable[[np.ndarray], np.ndarray], centre: np.ndarray) -> list[int]:
    """Exact sums over all vectors of the entries that are made of some centred ones."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                steps = np.stack(batch["_steps"].to_numpy()) - centre
                # So few at a time that sums of squares of two entries fit into 63 bits.
                size = int(min(BLOCK, max(1, (1 << 62) // (2 * int(np.abs(steps).max()) + 1) ** 2)))
                for at in range(0, len(steps), size):
                    total = total + entries(steps[at : at + size]).astype(object)
        if not isinstance(total, int):
            yield pd.DataFrame({"entry": np.arange(len(total)), "total": [Decimal(int(t)) for t in total]})

    found = vectors.select("_steps").mapInPandas(partial, "entry int, total decimal(38,0)").groupBy("entry").agg(F.sum("total").alias("total"))
    return [int(r["total"]) for r in found.orderBy("entry").collect()]


def _squares(steps: np.ndarray) -> np.ndarray:
    """Sums of each dimension, of its square, and of the square of its sum with each later one."""
    pairs = [np.square(steps[:, i + 1 :] + steps[:, i, None]).sum(0) for i in range(steps.shape[1])]
    return np.concatenate([steps.sum(0), np.square(steps).sum(0), *pairs])


@dataclass(frozen=True)
class Whitening:
    """What whitens a vector: its ``n`` fitted vectors have the mean ``centre + rest / n``."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    #: One column per component, by falling variance.
    components: np.ndarray
    variances: np.ndarray
    #: Each component's share of all variance.
    explained: np.ndarray

    def apply(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.centre - self.rest / self.n) @ (self.components / np.sqrt(self.variances))

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """Squared distance of ``n`` times each vector from the sum of all; None beyond 63 bits."""
        from_mean = self.n * (steps - self.centre) - self.rest
        fits = np.square(from_mean.astype(float)).sum(1) < 2.0**63 * (1 - 1e-9)
        exact = np.square(np.where(fits[:, None], from_mean, 0)).sum(1)
        return [int(e) if f else None for e, f in zip(exact, fits)]


def fit(vectors: DataFrame, most: int = 16) -> Whitening | None:
    """Components of the ``_steps`` of ``vectors``, at most ``most``; None without any vector."""
    first = vectors.select(F.size("_steps").alias("d")).first()
    if not first or not first.d:
        return None
    *sums, n = _sums(vectors, lambda s: np.append(s.sum(0), len(s)), np.full(first.d, ZERO))
    d = len(sums)
    centre = np.array([ZERO + round(s / n) for s in sums])
    found = _sums(vectors, _squares, centre)
    rest, own, both = found[:d], found[d : 2 * d], iter(found[2 * d :])
    # All variances times the square of n, in whole numbers.
    variance = [n * q - s * s for q, s in zip(own, rest)]
    covariance = np.diag([v / n**2 for v in variance])
    for i in range(d):
        for j in range(i + 1, d):
            of_sum = n * next(both) - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (of_sum - variance[i] - variance[j]) // 2 / n**2
    values, columns = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-values, kind="stable")[:most] if values[k] > NOISE * values.max()]
    return Whitening(n, centre, np.array(rest), columns[:, order], values[order], values[order] / covariance.trace())


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity, at most."""
    k = len(model.variances)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            if len(batch):
                white = model.apply(np.stack(batch["_steps"].to_numpy()))
                total += np.vstack([white.T @ white, white.sum(0)])
        yield pd.DataFrame({"entry": np.arange(total.size), "total": total.ravel()})

    found = vectors.select("_steps").mapInPandas(products, "entry int, total double").groupBy("entry").agg(F.sum("total").alias("total"))
    *square, mean = np.array([r["total"] for r in found.orderBy("entry").collect()]).reshape(k + 1, k) / model.n
    return float(np.abs(square - np.outer(mean, mean) - np.eye(k)).max(initial=0.0))


def whiten(rows: DataFrame, vector_column: str = "embedding", most: int = 16) -> DataFrame:
    """``rows`` with ``whitening``: ``values`` of the vector on up to ``most`` components, with
    the share of variance that each one ``explained``; its ``deviation`` from the mean; the
    number ``n`` of vectors fitted on, and the ``identity_error`` of the whole fit.

    Every different vector counts once in the fit, however many rows have it. Rows are dropped
    whose vector is null, holds a null or a value that is not finite, or has another length
    than most different vectors (of equally many, the longest), or is empty. Directions in which the vectors
    don't vary have no component, so equal vectors have no values at all.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    sound = on_grid(rows, vector_column)
    different = sound.select("_steps").distinct().checkpoint()
    lengths = different.groupBy(F.size("_steps").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    usual = (F.size("_steps") == (lengths.d if lengths else 0)) & (F.size("_steps") > 0)
    model = fit(different.where(usual), most)
    error = identity_error(different.where(usual), model) if model else 0.0

    @F.pandas_udf("n long, deviation long, values array<double>, explained array<double>, identity_error double")
    def measure(steps: pd.Series) -> pd.DataFrame:
        if not len(steps):
            return pd.DataFrame(columns=["n", "deviation", "values", "explained", "identity_error"])
        stacked = np.stack(steps.to_numpy())
        return pd.DataFrame({
            "n": model.n, "deviation": pd.Series(model.deviations(stacked), dtype="Int64"), "values": list(model.apply(stacked)),
            "explained": [model.explained] * len(stacked), "identity_error": error,
        })

    return sound.where(usual).withColumn("whitening", measure("_steps")).select(*rows.columns, "whitening")
