"""Tests for the query plan properties jobs need in order to scale, and for empty input tables."""

import re

import pytest

from pricewright.catalog import discover_jobs
from pricewright.plans import ledger, loads, prices
from tests.support.tables import write_tables

# Jobs that fit a model, compute a recurrence or inspect files. All others run entirely in the JVM.
JOBS_USING_PYTHON = {
    "coin_report_run",
    "fractal_holdout_errors",
    "fractal_model_fit",
    "fractal_price_forecast",
    "fractal_rolling_backtest",
    "fractal_window_comparison",
    "lake_table_backfill",
    "lake_year_read",
    "landing_folder_intake",
    "ledger_average_cost",
    "recursive_price_forecast",
    "saved_files_load",
    "snapshot_rsi_audit",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    (folder / "files").mkdir()
    (folder / "lake").mkdir()
    return write_tables(folder)


@pytest.mark.parametrize(
    "name",
    [
        "anchored_box_periods",
        "box_breakouts",
        "daily_change_stats",
        "daily_changes",
        "fractal_features",
        "fractal_rolling_backtest",
        "index_sensitivity",
        "month_positions",
        "price_regimes",
        "stock_monthly_candles",
    ],
)
def test_series_reports_shuffle_once(spark, tiny_dir, plan_of, name):
    assert plan_of(discover_jobs()[name](spark, tiny_dir)).count(" Exchange ") == 1


def test_sale_lots_sort_all_trades_by_time_once(spark, tiny_dir, written_plans):
    assert not ledger.ledger_sale_lots(spark, tiny_dir).isEmpty()
    (plan,) = written_plans
    assert sum("unit_value" in columns for columns in get_shuffled_columns(plan)) == 1


def test_predicate_pushdown_and_column_pruning(spark, tiny_dir, plan_of):
    plan = plan_of(ledger.ledger_monthly_summary(spark, tiny_dir), "formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts.*LessThanOrEqual\(ts", plan
    )
    assert (
        "ReadSchema: struct<ts:timestamp,txn_type:string,amount:double,price:double>"
        in plan
    )

    plan = plan_of(prices.price_sheet_extract(spark, tiny_dir), "formatted")
    assert "GreaterThanOrEqual(price_date,2024-11-10)" in plan

    plan = plan_of(prices.box_periods(spark, tiny_dir, assets=["A", "B"]), "formatted")
    assert "In(asset, [A,B])" in plan


def get_shuffled_columns(plan):
    return [
        set(re.findall(r"(\w+)#", line))
        for line in re.findall(r"\) Exchange\nInput(.*)", plan)
    ]


@pytest.mark.parametrize("load", [loads.crypto_daily_load, loads.stock_daily_load])
def test_price_load_filters_stale_days_before_shuffle(
    spark, tiny_dir, written_plans, load
):
    assert not load(spark, tiny_dir).isEmpty()
    plan = written_plans[-1]
    assert re.search(r"filter\(.*first_wanted", plan) and "SortMergeJoin" not in plan
    assert not any(
        {"body", "points", "bars"} & columns for columns in get_shuffled_columns(plan)
    )


def test_page_load_shuffles_and_parses_only_selected_pages(
    spark, tiny_dir, written_plans
):
    assert not loads.forecast_page_load(spark, tiny_dir).isEmpty()
    (parse_plan,) = (
        plan
        for plan in written_plans
        if any({"body", "markup"} & c for c in get_shuffled_columns(plan))
    )
    assert re.search(
        r"Exchange \(\d+\)\n.*Project.*\n[ +:-]*BroadcastHashJoin Inner", parse_plan
    )
    table_extractions = re.findall(
        r"regexp_extract_all\(markup#\d+, <\(\?i:table\)", "".join(written_plans)
    )
    assert len(table_extractions) == 1
