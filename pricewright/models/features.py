"""Build price model training examples from fractal features of each price's lookback window."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import as_double, evaluate_once
from pricewright.operators.series import date_window
from pricewright.operators.skew import repartition_by_key

HOLDOUT_ROWS = 40


@dataclass(frozen=True)
class FractalFeatures:
    """Fractal-style roughness features of a price window, measured at multiple scales.

    The window is split into blocks of `scales` prices. At scale k, each block is reduced to the sum
    of its first k prices divided by k. The length of the path through these values and back to zero
    is normalised by the window's mean square. Feature k is the base k + 1 logarithm of that ratio.
    """

    window_size: int = 14
    scales: int = 10
    epsilon: float = 0.1

    def __post_init__(self):
        if self.window_size <= self.scales:
            raise ValueError("The window must hold more prices than there are scales")

    def mean_square_sql(self, price_exprs: Sequence[str]) -> str:
        return f"({' + '.join(f'{price} * {price}' for price in price_exprs)}) / {len(price_exprs)}"

    def features_sql(self, price_exprs: Sequence[str], mean_square: str) -> str:
        """Build the SQL for the feature array from one expression per price, oldest first.

        A feature is null if its logarithm is undefined. The terms are unrolled because higher-order
        array functions would fall back from Spark codegen to interpreted evaluation.
        """
        size = self.window_size
        blocks = [
            price_exprs[start : start + self.scales]
            for start in range(0, size, self.scales)
        ]
        weight = (size - 1) / (
            (size - self.scales) * self.scales * 2 * (size // self.scales)
        )
        features = []
        for k in range(1, self.scales + 1):
            sums = [f"({' + '.join(block[:k])})" for block in blocks]
            path_length = " + ".join(
                f"abs({curr} - {prev})" for prev, curr in pairwise([*sums, "0D"])
            )
            ratio = f"({path_length}) * {weight / k!r}D / ({mean_square} + {self.epsilon!r}D)"
            features.append(f"ln({ratio}) * {1 / math.log(k + 1)!r}D")
        return f"array({', '.join(features)})"


DEFAULT_FRACTAL = FractalFeatures()


def examples(
    prices: DataFrame,
    fractal: FractalFeatures = DEFAULT_FRACTAL,
    holdout_rows: int = HOLDOUT_ROWS,
) -> DataFrame:
    """Return `label`, `last_price` and `features` for each price with a full lookback window.

    `is_test` flags each asset's last `holdout_rows` prices.
    """
    open_prices = repartition_by_key(
        prices.select("asset", "price_date", as_double("open_price")), "asset"
    )
    is_test = F.isnull(F.lead("price_date", holdout_rows).over(date_window()))
    features_df = with_features(open_prices, fractal, is_test=is_test).filter(
        "has_window"
    )
    return features_df.select(
        "asset", "price_date", "label", "is_test", "last_price", "features"
    )


def with_features(
    open_prices: DataFrame, fractal: FractalFeatures, **window_columns: Column
) -> DataFrame:
    """Add `label`, `last_price` and `features`, which are only usable where `has_window` is true.

    Additional `window_columns` over the same series are computed in the same pass.
    """
    window_spec = date_window()
    lag_offsets = range(fractal.window_size, 0, -1)
    lags = {f"lag_{n}": F.lag("label", n, 0.0).over(window_spec) for n in lag_offsets}
    has_window = F.row_number().over(window_spec) > fractal.window_size
    return (
        # Make the price non-nullable to avoid null checks in the long expressions below.
        open_prices.withColumn("label", F.zeroifnull("open_price"))
        .withColumns({"has_window": has_window, **window_columns, **lags})
        .withColumn("mean_square", F.expr(fractal.mean_square_sql(list(lags))))
        .withColumn(
            "features",
            evaluate_once(F.expr(fractal.features_sql(list(lags), "mean_square"))),
        )
        .withColumn("last_price", F.col("lag_1"))
        .drop("mean_square", *lags)
    )


def has_features() -> Column:
    """Check that all features are non-null, relying on `sort_array` placing nulls first."""
    return F.isnotnull(F.get(F.sort_array("features"), 0))
