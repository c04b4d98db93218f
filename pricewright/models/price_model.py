"""Training, evaluation and forecasting for per-asset linear price models.

Features and predictions are column expressions. Only fitting runs outside the JVM, one asset at a
time; an asset has at most one example per day, so the date range bounds a task's memory use.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricewright.functions.columns import as_double
from pricewright.models.features import (
    DEFAULT_FRACTAL,
    HOLDOUT_ROWS,
    FractalFeatures,
    has_features,
    with_features,
)
from pricewright.models.least_squares import LeastSquares, to_example_matrix, rmse
from pricewright.operators.series import date_window

MIN_TRAINING_ROWS = 30

_MODEL_SCHEMA = "asset string, n_train bigint, intercept double, slopes array<double>, train_rmse double"
_HOLDOUT_SCORE_SCHEMA = pa.schema(
    {"asset": "string", "n_train": "int64", "n_test": "int64"}
    | dict.fromkeys(("rmse", "mae", "naive_rmse"), "double")
)
_MONTHLY_SCORE_SCHEMA = "asset string, month date, n_train bigint, n_test bigint, rmse double, naive_rmse double"


def fit_models(train_df: DataFrame, min_rows: int = MIN_TRAINING_ROWS) -> DataFrame:
    """Fit a least-squares model for each asset with at least `min_rows` valid examples."""

    def fit(group: pa.Table) -> pa.Table:
        matrix = to_example_matrix(group.sort_by("price_date"))
        intercept, slopes = LeastSquares(matrix[0]).add(matrix).solve()
        model = {
            "asset": group["asset"][0].as_py(),
            "n_train": len(matrix),
            "intercept": intercept,
            "slopes": slopes,
            "train_rmse": rmse(matrix, intercept, slopes),
        }
        return pa.Table.from_pylist([model])

    valid_df = train_df.where(has_features()).select(
        "asset", "price_date", "features", "label"
    )
    return (
        valid_df.groupBy("asset")
        .applyInArrow(fit, _MODEL_SCHEMA)
        .where(F.col("n_train") >= min_rows)
    )


def predict(df: DataFrame, models: DataFrame) -> DataFrame:
    """Add a `prediction` column using each asset's model; null where a feature is undefined."""
    return df.join(models, "asset").withColumn(
        "prediction", F.expr(_prediction_sql("features"))
    )


def evaluate_holdout(df: DataFrame, models: DataFrame) -> DataFrame:
    """Compute each model's holdout RMSE and MAE, plus the RMSE of a previous-price baseline."""
    error = F.col("prediction") - F.col("label")
    return (
        predict(df.where(F.col("is_test") & has_features()), models)
        .groupBy("asset", "n_train")
        .agg(
            F.count("*").alias("n_test"),
            _root_mean_square(error).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
            _root_mean_square(F.col("last_price") - F.col("label")).alias("naive_rmse"),
        )
    )


def fit_and_evaluate_holdout(
    df: DataFrame, min_rows: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Fit on the training split and compute `evaluate_holdout` metrics in one pass per asset."""

    def fit_and_score(group: pa.Table) -> pa.Table:
        group = group.sort_by("price_date")
        matrix = to_example_matrix(group)
        is_test = group["is_test"].to_numpy()
        train, test = matrix[~is_test], matrix[is_test]
        if len(train) < min_rows or not len(test):
            return _HOLDOUT_SCORE_SCHEMA.empty_table()
        intercept, slopes = LeastSquares(train[0]).add(train).solve()
        errors = intercept + test[:, :-1] @ slopes - test[:, -1]
        naive_errors = group["last_price"].to_numpy()[is_test] - test[:, -1]
        metrics = {
            "asset": group["asset"][0].as_py(),
            "n_train": len(train),
            "n_test": len(test),
            "rmse": np.sqrt(np.mean(errors**2)),
            "mae": np.mean(np.abs(errors)),
            "naive_rmse": np.sqrt(np.mean(naive_errors**2)),
        }
        return pa.Table.from_pylist([metrics], _HOLDOUT_SCORE_SCHEMA)

    per_asset = df.where(has_features()).groupBy("asset")
    return per_asset.applyInArrow(
        fit_and_score, from_arrow_schema(_HOLDOUT_SCORE_SCHEMA)
    )


def run_monthly_backtest(df: DataFrame, min_rows: int = MIN_TRAINING_ROWS) -> DataFrame:
    """Run a walk-forward backtest, scoring each month with a model fitted to all earlier examples.

    Each month is scored and then added to the fit incrementally, so one pass is enough.
    """

    def walk_forward(group: pa.Table) -> pa.Table:
        group = group.sort_by("price_date")
        matrix = to_example_matrix(group)
        naive_errors = group["last_price"].to_numpy() - matrix[:, -1]
        months = group["month"].to_numpy()
        _, offsets, counts = np.unique(months, return_index=True, return_counts=True)
        solver, errors = LeastSquares(matrix[0]), []
        for batch in np.split(matrix, offsets[1:]):
            errors.append(
                rmse(batch, *solver.solve()) if solver.count >= min_rows else None
            )
            solver.add(batch)
        metrics = {
            "asset": group["asset"].take(offsets),
            "month": group["month"].take(offsets),
            "n_train": offsets,
            "n_test": counts,
            "rmse": pa.array(errors, pa.float64()),
            "naive_rmse": np.sqrt(np.add.reduceat(naive_errors**2, offsets) / counts),
        }
        return pa.table(metrics).filter(offsets >= min_rows)

    valid_df = df.where(has_features()).withColumn(
        "month", F.trunc("price_date", "month")
    )
    return (
        valid_df.drop("is_test")
        .groupBy("asset")
        .applyInArrow(walk_forward, _MONTHLY_SCORE_SCHEMA)
    )


def anchored_forecast(
    prices: DataFrame,
    models: DataFrame,
    fractal: FractalFeatures = DEFAULT_FRACTAL,
    holdout_rows: int = HOLDOUT_ROWS,
) -> DataFrame:
    """Return actuals and forecasts for the holdout period plus one day, using only holdout prices.

    Predictions are lagged by two rows and rescaled so that the first equals the preceding
    actual price. This makes the curves easy to compare visually but leaks a test price,
    so use `evaluate_holdout` to measure accuracy.
    """
    window = date_window()
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    anchor_row = fractal.window_size + 1
    first_prediction = F.nth_value("prediction", anchor_row).over(full_window)
    anchor_price = F.nth_value("actual", anchor_row + 1).over(full_window)
    forecast = (
        F.try_divide(F.lag("prediction", 2).over(window), first_prediction)
        * anchor_price
    )

    day_offsets = F.sequence(F.lit(0), (F.col("age") == 1).cast("int"))
    holdout_df = _get_latest_rows(prices, holdout_rows).withColumn(
        "extra", F.explode(day_offsets)
    )
    open_prices = holdout_df.select(
        "asset",
        F.date_add("price_date", "extra").alias("price_date"),
        F.when(F.col("extra") == 0, F.col("open_price")).alias("open_price"),
    )
    features_df = with_features(open_prices, fractal).selectExpr(
        "asset",
        "price_date",
        "open_price AS actual",
        "IF(has_window, features, NULL) AS features",
    )
    return predict(features_df, models).select(
        "asset", "price_date", "actual", forecast.alias("forecast")
    )


def recursive_forecast(
    prices: DataFrame,
    models: DataFrame,
    steps: int,
    fractal: FractalFeatures = DEFAULT_FRACTAL,
) -> DataFrame:
    """Forecast `steps` days past each series' end, feeding each prediction into the next window."""
    window_size = fractal.window_size
    sorted_prices = F.sort_array(F.collect_list(F.struct("price_date", "open_price")))
    latest_windows = (
        _get_latest_rows(prices, window_size)
        .groupBy("asset")
        .agg(
            F.max("price_date").alias("last_date"),
            sorted_prices["open_price"].alias("known"),
        )
    )
    window_exprs = [f"path[done + {offset}]" for offset in range(window_size)]
    next_price_sql = _prediction_sql(
        fractal.features_sql(window_exprs, fractal.mean_square_sql(window_exprs))
    )
    append_sql = f"(path, done) -> array_append(path, {next_price_sql})"
    price_path = F.expr(f"aggregate(sequence(0, {steps - 1}), known, {append_sql})")
    return (
        latest_windows.join(models, "asset")
        .select(
            "*",
            F.posexplode(F.slice(price_path, window_size + 1, steps)).alias(
                "pos", "forecast"
            ),
        )
        .withColumn("step", F.col("pos") + 1)
        .select(
            "asset",
            "step",
            F.date_add("last_date", "step").alias("target_date"),
            "forecast",
        )
    )


def _get_latest_rows(prices: DataFrame, num_rows: int) -> DataFrame:
    """Return the latest `num_rows` rows per asset, ranked by `age` (1 is the most recent)."""
    recency_rank = F.row_number().over(
        Window.partitionBy("asset").orderBy(F.desc("price_date"))
    )
    open_prices = prices.select("asset", "price_date", as_double("open_price"))
    return open_prices.withColumn("age", recency_rank).where(F.col("age") <= num_rows)


def _prediction_sql(features_sql: str) -> str:
    terms_sql = f"zip_with({features_sql}, slopes, (feature, slope) -> feature * slope)"
    return f"aggregate({terms_sql}, intercept, (total, term) -> total + term)"


def _root_mean_square(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))
