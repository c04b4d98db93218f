"""Loop-based reference implementations of the per-asset time series calculations."""

from collections import defaultdict

import numpy as np

from tests.support.tables import read_rows


def read_rows_by_asset(data_dir, table, *order_by):
    """Return the table's rows grouped by asset and sorted by the given columns."""
    groups = defaultdict(list)
    for row in sorted(
        read_rows(data_dir, table), key=lambda row: [row[name] for name in order_by]
    ):
        groups[row["asset"]].append(row)
    return groups


def read_coin_series(data_dir):
    """Return each coin's dates and floating-point open prices."""
    return {
        asset: (
            [r["price_date"] for r in rows],
            np.array([float(r["open_price"]) for r in rows]),
        )
        for asset, rows in read_rows_by_asset(
            data_dir, "crypto_daily", "price_date"
        ).items()
    }


def changes(prices):
    """Return percentage changes, with NaN for the first row and after a zero price."""
    previous = np.concatenate(
        [[np.nan], np.where(prices[:-1] == 0, np.nan, prices[:-1])]
    )
    return (prices - previous) / previous * 100


def features(window):
    """Compute the ten features for a window of 14 or 20 prices; undefined features are NaN."""
    scales = np.arange(1, 11)
    early = np.array([sum(window[:k]) for k in scales]) / scales
    late = np.array([sum(window[10 : 10 + k]) for k in scales]) / scales
    ratio = (
        13 * (abs(late - early) + abs(late)) / (80 * (np.mean(np.square(window)) + 0.1))
    )
    return np.log(np.where(ratio > 0, ratio, np.nan)) / np.log(scales + 1)


class Examples:
    """Row indices, features and labels for the examples in a series whose features are all finite."""

    def __init__(self, prices, size=14):
        features_by_row = {
            row: features(prices[row - size : row]) for row in range(size, len(prices))
        }
        self.rows = np.array(
            [row for row in features_by_row if np.isfinite(features_by_row[row]).all()],
            int,
        )
        self.features = np.array([features_by_row[row] for row in self.rows]).reshape(
            -1, 10
        )
        self.labels = prices[self.rows]
        self.naive_errors = prices[self.rows - 1] - self.labels
        self.is_test = self.rows >= len(prices) - 40

    def fit(self, train_rows):
        """Fit a least-squares model on the selected examples and return its prediction function."""
        x = self.features[train_rows]
        y = self.labels[train_rows]
        shifted = x - x[0]
        coefficients = np.linalg.lstsq(shifted - shifted.mean(axis=0), y - y.mean())[0]
        return (
            lambda x_new: y.mean()
            + (x_new - x[0] - shifted.mean(axis=0)) @ coefficients
        )

    def errors(self, train_rows, test_rows):
        return self.fit(train_rows)(self.features[test_rows]) - self.labels[test_rows]


def root_mean_square(errors):
    return float(np.sqrt(np.mean(np.square(errors))))
