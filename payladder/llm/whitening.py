"""Whiten embeddings using an exact covariance matrix that is independent of partitioning and row order.

Vectors are converted to fixed-point integers and centred. Spark then sums the squares of each dimension and of each
pairwise sum of dimensions. By the polarisation identity, cov(a, b) = (var(a + b) - var(a) - var(b)) / 2. All sums are
arbitrary-precision integers, so the subtraction loses no precision, and the matrix is rounded once before ``eigh``.

Vectors are never shuffled or collected. Only the sums are, and their number depends only on the dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payladder.llm import arrays
from payladder.llm.workers import Batches, map_batches

_MAX_ENTRIES_PER_BATCH = 1 << 17
_DIGIT_BITS = 32
_MAX_ENTRY = 2**60
_MAX_LONG = 2**63 - 1


def to_fixed_point(embeddings: DataFrame, scale: float = 2**16) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``: each entry of ``embedding`` times ``scale``, rounded down.

    Drops rows whose embedding is null or has an entry that is null, not finite, or over 60 bits after scaling.
    """
    scaled_entry = f"CAST(entry AS DOUBLE) * {float(scale)!r}D"
    valid_df = embeddings.filter(
        f"forall(embedding, entry -> abs({scaled_entry}) < {_MAX_ENTRY})"
    )
    return valid_df.selectExpr(
        "vec_id", f"transform(embedding, entry -> floor({scaled_entry})) AS vector"
    )


@dataclass(frozen=True)
class ExactMean:
    """The exact mean of ``count`` vectors, represented as ``whole + remainder / count``."""

    count: int
    whole: np.ndarray
    remainder: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.whole) - self.remainder / self.count

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Return each vector's squared distance from the mean times the squared count, or null on int64 overflow."""
        shifted = vectors - self.whole
        scaled = (
            _to_overflow_safe_dtype(
                shifted, (self.count * (_max_abs(shifted) + 1)) ** 2 * shifted.shape[1]
            )
            * self.count
            - self.remainder
        )
        squared_distances = (scaled * scaled).sum(axis=1)
        return pa.array(
            np.minimum(squared_distances, _MAX_LONG).astype(np.int64),
            mask=squared_distances > _MAX_LONG,
        )


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening: the ``mean`` and ``covariance``, and the top ``components`` with their ``variances``.

    Components are stored as columns in descending order of variance. The sign of each is chosen so that its
    largest-magnitude entry is positive.
    """

    mean: ExactMean
    covariance: np.ndarray
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def fit(
        cls, vectors: DataFrame, max_components: int | None = None
    ) -> WhiteningModel:
        """Fit the model to all rows of the integer column ``vector``, as produced by ``to_fixed_point``.

        The dimension is the most common vector length, or the larger one on a tie. Vectors that are null, empty, of
        another length or contain a null are excluded. Duplicate rows are counted each time, and other columns are
        ignored. Zero-variance directions cannot be whitened and yield no component, so empty input or a single
        distinct vector yields none at all. Components of equal variance form an arbitrary orthonormal basis of their
        eigenspace.
        """
        length_counts = (
            vectors.selectExpr("array_size(vector) AS length")
            .filter("length > 0")
            .groupBy("length")
            .count()
        )
        dimension, _ = length_counts.orderBy(
            F.desc("count"), F.desc("length")
        ).first() or (1, 0)
        valid_df = _filter_by_dimension(vectors, dimension).select("vector")

        count, *sums = _aggregate_exact_sums(valid_df, _count_and_sums, dimension + 1)
        quotient, remainder = np.array(
            [divmod(total, count or 1) for total in sums], np.int64
        ).T
        mean = ExactMean(count, quotient, remainder)
        sums_of_squares = _aggregate_exact_sums(
            valid_df,
            partial(_sum_squares, centre=quotient),
            dimension * (dimension + 1) // 2,
        )
        covariance = _covariance_from_squares(sums_of_squares, mean)

        variances, components = np.linalg.eigh(covariance)
        top_indices = np.flatnonzero(
            variances > variances[-1] * dimension * np.finfo(float).eps
        )[::-1][:max_components]
        signs = np.sign(
            components[np.abs(components).argmax(axis=0), np.arange(dimension)]
        )
        return cls(
            mean,
            covariance,
            variances[top_indices],
            (components * signs)[:, top_indices],
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.covariance)

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``whitened`` and ``deviation`` for each row ``fit`` would accept, including unseen rows.

        ``deviation`` is the exact sum of ``(count * entry - total) ** 2``, or null on int64 overflow. Ids are only
        passed through, so they may be null or duplicated.
        """
        valid_df = _filter_by_dimension(vectors, len(self.covariance)).selectExpr(
            "CAST(vec_id AS BIGINT) AS vec_id", "vector"
        )
        whiten_batches = partial(_whiten, mean=self.mean, projection=self._projection)
        return map_batches(
            valid_df,
            whiten_batches,
            "vec_id bigint, whitened array<double>, deviation bigint",
        )

    def identity_error(self, vectors: DataFrame) -> float:
        """Return the maximum absolute difference between the covariance of the whitened ``vectors`` and the identity.

        It is near zero for the training data, and measures drift for new data.
        """
        size = len(self.variances) + 1
        valid_df = _filter_by_dimension(vectors, len(self.covariance)).select("vector")
        compute_partial_moments = partial(
            _compute_moments, mean=self.mean, projection=self._projection
        )
        cells, sums = (
            map_batches(valid_df, compute_partial_moments, "cell bigint, part double")
            .groupBy("cell")
            .sum("part")
            .toArrow()
        )
        moments = np.bincount(cells.to_numpy(), sums.to_numpy(), size * size).reshape(
            size, size
        )
        moments = moments / max(moments[0, 0], 1)
        covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
        return float(np.abs(covariance - np.eye(size - 1)).max(initial=0))

    @property
    def _projection(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)


def _filter_by_dimension(vectors: DataFrame, dimension: int) -> DataFrame:
    return vectors.filter(f"array_size(vector) = {dimension:d}")


def _iter_matrices(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield small batches, each with its vectors as a matrix, skipping vectors that contain a null."""
    for batch in filter(len, batches):
        entries = batch["vector"].flatten()
        dimension = len(entries) // len(batch)
        if entries.null_count:
            batch = batch.filter(
                np.asarray(entries.is_valid()).reshape(-1, dimension).all(axis=1)
            )
        chunk_size = max(_MAX_ENTRIES_PER_BATCH // dimension, 256)
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            yield chunk, np.asarray(chunk["vector"].flatten(), np.int64).reshape(
                -1, dimension
            )


def _aggregate_exact_sums(
    df: DataFrame, compute_terms: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum the ``size`` integers that ``compute_terms`` returns per matrix. Tasks emit their sums as 32-bit digits."""

    def sum_partition(batches: Batches) -> Batches:
        totals = sum(
            (
                compute_terms(matrix).astype(object)
                for _, matrix in _iter_matrices(batches)
            ),
            np.zeros(size, object),
        )
        signs = np.where(totals < 0, -1, 1)
        remaining = abs(totals)
        position = 0
        while remaining.any():
            digits = signs * (remaining % (1 << _DIGIT_BITS)).astype(np.int64)
            yield pa.record_batch(
                {"cell": position * size + np.arange(size), "digit": digits}
            )
            remaining = remaining >> _DIGIT_BITS
            position = position + 1

    cells, sums = (
        map_batches(df, sum_partition, "cell bigint, digit bigint")
        .groupBy("cell")
        .sum("digit")
        .toArrow()
    )
    positions, cells = np.divmod(cells.to_numpy(), size)
    totals = np.zeros(size, object)
    np.add.at(
        totals,
        cells,
        sums.to_numpy().astype(object) << (_DIGIT_BITS * positions).astype(object),
    )
    return totals


def _count_and_sums(vectors: np.ndarray) -> np.ndarray:
    return np.insert(
        _to_overflow_safe_dtype(vectors, _max_abs(vectors) * len(vectors)).sum(axis=0),
        0,
        len(vectors),
    )


def _sum_squares(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Return the sums of squares of each dimension and of its sum with each later one, as a row-major upper triangle."""
    shifted = vectors - centre
    dimensions = np.ascontiguousarray(
        _to_overflow_safe_dtype(shifted, 4 * _max_abs(shifted) ** 2 * len(shifted)).T
    )
    triangle_rows = []
    for index, values in enumerate(dimensions):
        pair_sums = dimensions[index:] + values
        pair_sums[0] = values
        triangle_rows.append(np.einsum("ij,ij->i", pair_sums, pair_sums))
    return np.concatenate(triangle_rows)


def _covariance_from_squares(
    sums_of_squares: np.ndarray, mean: ExactMean
) -> np.ndarray:
    """Compute the covariance matrix from the ``_sum_squares`` of all vectors around the integer part of ``mean``."""
    row, col = np.triu_indices(len(mean.whole))
    is_diagonal = row == col
    remainder = mean.remainder.astype(object)
    # Variances around the true mean, multiplied by the squared count.
    scaled_variances = (
        mean.count * sums_of_squares
        - (remainder[row] + np.where(is_diagonal, 0, remainder[col])) ** 2
    )
    numerators = np.where(
        is_diagonal,
        2 * scaled_variances,
        scaled_variances
        - scaled_variances[is_diagonal][row]
        - scaled_variances[is_diagonal][col],
    )
    covariance = np.zeros((len(mean.whole),) * 2)
    covariance[row, col] = covariance[col, row] = numerators / (
        2 * max(mean.count, 1) ** 2
    )
    return covariance


def _whiten(batches: Batches, mean: ExactMean, projection: np.ndarray) -> Batches:
    for batch, vectors in _iter_matrices(batches):
        offsets = np.arange(len(batch) + 1) * projection.shape[1]
        whitened = arrays.list_array(
            (mean.centred(vectors) @ projection).ravel(), offsets
        )
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "whitened": whitened,
                "deviation": mean.deviations(vectors),
            }
        )


def _compute_moments(
    batches: Batches, mean: ExactMean, projection: np.ndarray
) -> Batches:
    """Yield the count, sums and cross-products of the whitened values: their Gram matrix with a leading ones column."""
    moments = np.zeros((projection.shape[1] + 1,) * 2)
    for _, vectors in _iter_matrices(batches):
        values = np.insert(mean.centred(vectors) @ projection, 0, 1, axis=1)
        moments += values.T @ values
    yield pa.record_batch({"cell": np.arange(moments.size), "part": moments.ravel()})


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))


def _to_overflow_safe_dtype(values: np.ndarray, bound: int) -> np.ndarray:
    """Return ``values`` unchanged if results up to ``bound`` fit in int64, and as Python integers otherwise."""
    return values if bound <= _MAX_LONG else values.astype(object)
