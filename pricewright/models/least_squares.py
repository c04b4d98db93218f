"""Ordinary least squares for one asset's examples, run inside a task."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Tasks get this module's code along with their closure, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class LeastSquares:
    """A linear fit with an intercept, to which examples can be added without revisiting old ones.

    The features are nearly collinear, and normal equations would square their condition number.
    The state is instead the triangular factor of a QR decomposition of [1, features, label], taken
    relative to the first example so that a constant column is exactly zero.
    """

    def __init__(self, first: np.ndarray):
        self.origin = first
        self.factor = np.zeros((len(first) + 1, len(first) + 1))
        self.count = 0

    def add(self, rows: np.ndarray) -> "LeastSquares":
        """Take in rows of features followed by their label."""
        design = np.column_stack([np.ones(len(rows)), rows - self.origin])
        self.factor = np.linalg.qr(np.vstack([self.factor, design]), mode="r")
        self.count += len(rows)
        return self

    def solve(self) -> tuple[float, np.ndarray]:
        """The intercept and slopes; the slopes of least norm where several fit equally well."""
        means = self.origin + self.factor[0, 1:] / self.factor[0, 0]
        left, spread, right = np.linalg.svd(self.factor[1:-1, 1:-1])
        magnitude = max(spread[0], np.sqrt(self.count) * np.linalg.norm(means[:-1]))
        real = spread > magnitude * len(spread) * np.finfo(float).eps
        slopes = right[real].T @ (
            left[:, real].T @ self.factor[1:-1, -1] / spread[real]
        )
        return float(means[-1] - means[:-1] @ slopes), slopes


def to_example_matrix(examples: pa.Table) -> np.ndarray:
    """One row per example: its features, then its label."""
    features = examples["features"].combine_chunks().flatten().to_numpy()
    return np.column_stack(
        [features.reshape(len(examples), -1), examples["label"].to_numpy()]
    )


def rmse(rows: np.ndarray, intercept: float, slopes: np.ndarray) -> float:
    return float(
        np.sqrt(np.mean((intercept + rows[:, :-1] @ slopes - rows[:, -1]) ** 2))
    )
