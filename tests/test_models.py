"""Tests for the models against NumPy references that fit and predict one example at a time."""

from datetime import date, timedelta

import numpy as np
import pytest

from pricewright.models import move_risk
from pricewright.models.features import FractalFeatures
from pricewright.models.least_squares import LeastSquares
from pricewright.plans import modelling
from pricewright.sources.tables import read_stored_table
from tests.support import brute_series
from tests.support.brute_series import Examples, read_coin_series, root_mean_square
from tests.support.compare import assert_same_rows, records, collect_sorted_tuples
from tests.support.tables import series, write_tables

# The features are nearly collinear, so two exact solvers do not agree to full double precision.
FIT_TOLERANCE = {"rel": 1e-6, "absolute": 1e-12}


def iter_trainable_series(data_dir, window_size=14):
    for asset, (dates, prices) in read_coin_series(data_dir).items():
        examples = Examples(prices, window_size)
        if (~examples.is_test).sum() >= 30:
            yield asset, dates, prices, examples


def finite_or_none(value):
    return float(value) if np.isfinite(value) else None


def test_features_of_known_windows(spark, tmp_path):
    prices = (
        series("FLAT", [100] * 15)
        + series("RISING", range(1, 16))
        + series("ZERO", [0] * 15)
    )
    features = modelling.fractal_features(
        spark, write_tables(tmp_path, crypto_daily=prices)
    )
    assert collect_sorted_tuples(features, "asset", "f1", "f10") == [
        ("FLAT", pytest.approx(-9.265359), pytest.approx(-2.678289)),
        ("RISING", pytest.approx(-4.411069), pytest.approx(-1.833814)),
        ("ZERO", None, None),
    ]


def test_window_size_must_exceed_largest_scale():
    with pytest.raises(ValueError):
        FractalFeatures(window_size=10)


def test_identical_features_get_equal_coefficients():
    x = np.linspace(5, 6, 40)
    rows = np.column_stack([x, x, np.full(40, 0.1), 4 * x + 1])
    intercept, slopes = LeastSquares(rows[0]).add(rows[:7]).add(rows[7:]).solve()
    assert [intercept, *slopes] == pytest.approx([1, 2, 2, 0])


def test_stored_models_minimise_training_rmse(spark, data_dir, tmp_path):
    modelling.fractal_model_fit(spark, data_dir, str(tmp_path))
    models = {
        row["asset"]: row
        for row in records(read_stored_table(spark, f"{tmp_path}/price_models"))
    }
    for asset, _, _, examples in iter_trainable_series(data_dir):
        model = models.pop(asset)
        train_mask = ~examples.is_test
        min_rmse = pytest.approx(
            root_mean_square(examples.errors(train_mask, train_mask)), rel=1e-7
        )
        predictions = (
            model["intercept"] + examples.features[train_mask] @ model["slopes"]
        )
        assert model["n_train"] == train_mask.sum()
        assert model["train_rmse"] == min_rmse
        assert root_mean_square(predictions - examples.labels[train_mask]) == min_rmse
    assert not models


@pytest.mark.parametrize(
    "job", [modelling.fractal_price_forecast, modelling.fractal_holdout_errors]
)
def test_stored_and_refitted_models_give_same_predictions(
    spark, tiny_dir, tmp_path, job
):
    modelling.fractal_model_fit(spark, tiny_dir, str(tmp_path))
    result_df = job(spark, tiny_dir, models_path=f"{tmp_path}/price_models")
    assert any("price_models" in path for path in result_df.inputFiles())
    assert_same_rows(result_df, records(job(spark, tiny_dir)))


def test_holdout_errors(spark, data_dir):
    expected = []
    for asset, _, _, examples in iter_trainable_series(data_dir):
        errors = examples.errors(~examples.is_test, examples.is_test)
        expected.append(
            {
                "asset": asset,
                "n_test": len(errors),
                "rmse": root_mean_square(errors),
                "mae": float(np.abs(errors).mean()),
                "naive_rmse": root_mean_square(examples.naive_errors[examples.is_test]),
            }
        )
    assert_same_rows(
        modelling.fractal_holdout_errors(spark, data_dir), expected, **FIT_TOLERANCE
    )


def test_window_comparison(spark, data_dir):
    expected = [
        {
            "asset": asset,
            "window_size": window_size,
            "n_train": (~examples.is_test).sum(),
            "n_test": examples.is_test.sum(),
            "rmse": root_mean_square(
                examples.errors(~examples.is_test, examples.is_test)
            ),
        }
        for window_size in (14, 20)
        for asset, _, _, examples in iter_trainable_series(data_dir, window_size)
    ]
    comparison_df = modelling.fractal_window_comparison(spark, data_dir)
    assert_same_rows(comparison_df, expected, **FIT_TOLERANCE)


def test_backtest_refits_on_past_data_only(spark, data_dir):
    expected = []
    for asset, (dates, prices) in read_coin_series(data_dir).items():
        examples = Examples(prices)
        months = np.array([dates[row].replace(day=1) for row in examples.rows])
        for month in set(months):
            train_mask = months < month
            test_mask = months == month
            if train_mask.sum() >= 30:
                expected.append(
                    {
                        "asset": asset,
                        "month": month,
                        "n_train": train_mask.sum(),
                        "n_test": test_mask.sum(),
                        "rmse": root_mean_square(
                            examples.errors(train_mask, test_mask)
                        ),
                        "naive_rmse": root_mean_square(
                            examples.naive_errors[test_mask]
                        ),
                    }
                )
    assert_same_rows(
        modelling.fractal_rolling_backtest(spark, data_dir), expected, **FIT_TOLERANCE
    )


def test_anchored_forecast(spark, data_dir):
    expected = []
    for asset, dates, prices, examples in iter_trainable_series(data_dir):
        model, actual = examples.fit(~examples.is_test), prices[-40:]
        predicted = [
            model(brute_series.features(actual[i - 15 : i - 1])) for i in range(15, 40)
        ]
        forecast = [None] * 16 + [
            finite_or_none(p * actual[15] / predicted[0]) for p in predicted
        ]
        columns = (
            [*dates[-40:], dates[-1] + timedelta(days=1)],
            [*actual, None],
            forecast,
        )
        expected += [
            {"asset": asset, **dict(zip(("price_date", "actual", "forecast"), row))}
            for row in zip(*columns)
        ]
    assert_same_rows(
        modelling.fractal_price_forecast(spark, data_dir), expected, **FIT_TOLERANCE
    )


def test_recursive_forecast_predicts_each_step_from_preceding_values(spark, data_dir):
    rows = collect_sorted_tuples(modelling.recursive_price_forecast(spark, data_dir))
    for asset, (dates, prices) in read_coin_series(data_dir).items():
        examples, history = Examples(prices), list(prices)
        asset_rows = [row[1:] for row in rows if row[0] == asset]
        assert len(asset_rows) == (40 if len(examples.rows) >= 30 else 0)
        model = asset_rows and examples.fit(examples.rows >= 0)
        for step, row in enumerate(asset_rows, 1):
            forecast = finite_or_none(model(brute_series.features(history[-14:])))
            approx_forecast = forecast and pytest.approx(
                forecast, rel=1e-6, abs=1e-7 * prices.max()
            )
            assert row == (step, dates[-1] + timedelta(days=step), approx_forecast)
            history.append(np.nan if row[2] is None else row[2])


def test_recursive_forecast_is_null_once_a_feature_is_undefined(spark, tmp_path):
    prices = [100 + n * n % 17 for n in range(60)] + [0] * 14
    data_dir = write_tables(tmp_path, crypto_daily=series("A", prices))
    assert (
        collect_sorted_tuples(
            modelling.recursive_price_forecast(spark, data_dir), "forecast"
        )
        == [(None,)] * 40
    )


def test_move_probabilities_maximise_the_likelihood(spark, data_dir):
    rows = []
    for asset, (dates, prices) in read_coin_series(data_dir).items():
        changes = brute_series.changes(prices)
        for row in range(14, len(prices)):
            if np.isfinite(changes[row - 14 : row + 1]).all():
                abs_changes = np.abs(changes[row - 14 : row])
                label = int(not -4 < round(changes[row], 6) <= 4)
                rows.append(
                    (
                        asset,
                        dates[row],
                        label,
                        [1, *np.log1p([abs_changes[-1], abs_changes.mean()])],
                    )
                )
    train_rows = [row for row in rows if row[1] < date(2024, 10, 1)]
    x = np.array([row[3] for row in train_rows])
    y = np.array([row[2] for row in train_rows])
    weights = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve((x.T * p * (1 - p)) @ x, x.T @ (y - p))

    expected = [
        {
            "asset": a,
            "price_date": d,
            "label": label,
            "probability": 1 / (1 + np.exp(-weights @ f)),
        }
        for a, d, label, f in rows
        if d >= date(2024, 10, 1)
    ]
    assert_same_rows(modelling.large_move_model(spark, data_dir), expected)


@pytest.mark.parametrize(
    "examples",
    [
        [],
        [(0, 1.0, 2.0), (0, 2.0, 1.0), (0, 3.0, 3.0), (0, 0.5, 0.1)],
        [(0, 1.0, 2.0), (1, 2.0, 4.0), (0, 3.0, 6.0), (1, 4.0, 8.0)],
        [(0, 1.0, 2.0), (0, 1.5, 1.0), (1, 3.0, 3.0), (1, 4.0, 0.1)],
        [
            (0, 1.0, 2.0),
            (1, 3.0, 1.0),
            (0, 2.0, 1.0),
            (1, 2.0, 1.0),
            (0, 2.0, 3.0),
            (1, 2.0, 3.0),
        ],
    ],
    ids=["empty", "one_label", "collinear", "separable", "separable_but_for_ties"],
)
def test_logistic_fit_returns_none_without_unique_likelihood_maximum(spark, examples):
    train_df = spark.createDataFrame(
        examples, "label int, last_size double, mean_size double"
    )
    assert move_risk.fit_logistic(train_df.coalesce(1).checkpoint()) is None


def test_logistic_fit_raises_when_it_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(move_risk, "_MAX_NEWTON_STEPS", 2)
    train_df = spark.range(90).selectExpr(
        "int(id % 4 = 0) label", "id % 5 last_size", "id % 7 mean_size"
    )
    with pytest.raises(ArithmeticError):
        move_risk.fit_logistic(train_df)


def test_assets_are_assigned_to_nearest_cluster_centroid(spark, data_dir):
    profiles, counts = {}, {}
    for asset, (_, prices) in read_coin_series(data_dir).items():
        changes = brute_series.changes(prices)
        abs_changes = np.abs(changes[np.isfinite(changes)]).round(6)
        if len(abs_changes) >= 30:
            buckets = np.searchsorted([1, 2, 4, 10], abs_changes)
            profiles[asset] = np.bincount(buckets, minlength=5) / len(abs_changes)
            counts[asset] = len(abs_changes)

    rows = collect_sorted_tuples(modelling.coin_change_clusters(spark, data_dir))
    assert {asset: n_changes for asset, n_changes, _, _ in rows} == counts
    assert {row[2] for row in rows} == {0, 1, 2, 3}
    members = (
        [profiles[row[0]] for row in rows if row[2] == cluster] for cluster in range(4)
    )
    centroids = np.array([np.mean(group, axis=0) for group in members])
    assert (np.diff(centroids @ np.arange(5)) >= 0).all()
    for asset, _, cluster, distance in rows:
        distances = np.linalg.norm(centroids - profiles[asset], axis=1)
        assert distance == pytest.approx(distances[cluster])
        assert distance <= distances.min() + 0.001


def test_cluster_count_does_not_exceed_distinct_profiles(spark, tmp_path):
    prices = series("A", [1, 2] * 20) + series("B", [5] * 40) + series("C", [7] * 50)
    data_dir = write_tables(tmp_path, crypto_daily=prices + series("SHORT", [1] * 30))
    clusters = modelling.coin_change_clusters(spark, data_dir)
    assert collect_sorted_tuples(clusters) == [
        ("A", 39, 1, 0),
        ("B", 39, 0, 0),
        ("C", 49, 0, 0),
    ]
