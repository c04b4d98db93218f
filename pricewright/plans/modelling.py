"""Crypto price modelling jobs: training tables, model fitting, forecasting and evaluation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.models import behaviour, move_risk, price_model
from pricewright.models.features import DEFAULT_FRACTAL, FractalFeatures, examples
from pricewright.operators.changes import compute_price_changes
from pricewright.operators.increments import union_batches
from pricewright.schemas import CRYPTO_DAILY
from pricewright.sources.inputs import read_assets
from pricewright.sources.tables import read_stored_table, replace_table
from pricewright.workspace import Scratch, cached, resolve_output_folder, stored


def fractal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price model's training table: price label, window features and test set flag."""
    features = (
        F.col("features")[i].alias(f"f{i + 1}") for i in range(DEFAULT_FRACTAL.scales)
    )
    dataset = examples(_read_prices(spark, data_dir))
    return dataset.select("asset", "price_date", "label", "is_test", *features)


def fractal_model_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and store one linear price model per coin, holding out its test set."""
    models = _get_holdout_models(examples(_read_prices(spark, data_dir)))
    return replace_table(
        models, f"{resolve_output_folder(spark, output_dir)}/price_models"
    )


def fractal_price_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    models_path: str | None = None,
    assets: Sequence[str] | None = None,
) -> DataFrame:
    """Return each coin's rescaled test set forecast alongside the actual prices.

    Models are loaded from the table at `models_path` if given, and refitted otherwise.
    """
    prices = _read_prices(spark, data_dir, assets)
    return price_model.anchored_forecast(
        prices, _get_holdout_models(examples(prices), models_path)
    )


def fractal_holdout_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    models_path: str | None = None,
    assets: Sequence[str] | None = None,
) -> DataFrame:
    """Compare each coin's out-of-sample model error with a naive previous-price baseline.

    Models are loaded from the table at `models_path` if given, and refitted otherwise.
    """
    dataset = examples(_read_prices(spark, data_dir, assets))
    if models_path:
        return price_model.evaluate_holdout(
            dataset, read_stored_table(spark, models_path)
        ).drop("n_train")
    return price_model.fit_and_evaluate_holdout(dataset).drop("n_train")


def fractal_window_comparison(
    spark: SparkSession, data_dir: str, *, window_sizes: Sequence[int] = (14, 20)
) -> DataFrame:
    """Compare each coin's out-of-sample error across feature window sizes."""

    def evaluate_window(window_size: int) -> DataFrame:
        dataset = examples(_read_prices(spark, data_dir), FractalFeatures(window_size))
        return price_model.fit_and_evaluate_holdout(dataset).select(
            "asset",
            F.lit(window_size).alias("window_size"),
            "n_train",
            "n_test",
            "rmse",
        )

    return union_batches(*map(evaluate_window, window_sizes))


def fractal_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward price model backtest per coin, refitting monthly on prior data only."""
    return price_model.run_monthly_backtest(examples(_read_prices(spark, data_dir)))


def recursive_price_forecast(
    spark: SparkSession, data_dir: str, *, steps: int = 40
) -> DataFrame:
    """Forecast each coin's future prices, feeding every prediction back into the model."""
    prices = _read_prices(spark, data_dir)
    return price_model.recursive_forecast(
        prices, price_model.fit_models(examples(prices)), steps
    )


def large_move_model(
    spark: SparkSession, data_dir: str, *, score_from: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict the probability of a large daily move from `score_from`, training on prior days."""
    dataset = move_risk.build_move_examples(
        compute_price_changes(_read_prices(spark, data_dir))
    )
    is_scored = F.col("price_date") >= score_from
    with cached(dataset.filter(~is_scored).drop("asset", "price_date")) as training:
        weights = move_risk.fit_logistic(training)
    probability = move_risk.move_probability(weights).alias("probability")
    return dataset.filter(is_scored).select("asset", "price_date", "label", probability)


def coin_change_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 4
) -> DataFrame:
    """Cluster coins by their daily price changes; cluster 0 is the least volatile."""
    with Scratch(spark) as scratch:
        profiles = scratch.store(
            behaviour.build_change_profiles(
                compute_price_changes(_read_prices(spark, data_dir))
            )
        )
        return stored(behaviour.cluster_profiles(profiles, clusters).drop("profile"))


def _read_prices(
    spark: SparkSession, data_dir: str, assets: Sequence[str] | None = None
) -> DataFrame:
    return read_assets(spark, data_dir, CRYPTO_DAILY, assets)


def _get_holdout_models(
    dataset: DataFrame, models_path: str | None = None
) -> DataFrame:
    if models_path:
        return read_stored_table(dataset.sparkSession, models_path)
    return price_model.fit_models(dataset.filter(~F.col("is_test")))
