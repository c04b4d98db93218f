"""Reports on the trade ledger."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import normalize_label
from pricewright.operators import cost_basis, ledger, ledger_files
from pricewright.operators.money_weighted import compute_money_weighted_returns
from pricewright.operators.quantiles import estimate_quantiles
from pricewright.operators.sale_lots import match_sale_lots
from pricewright.schemas import (
    CRYPTO_DAILY,
    LEDGER_FILES,
    LEDGER_TRADES,
    MARKET_SNAPSHOT,
)
from pricewright.sources.inputs import read_table
from pricewright.workspace import Scratch, stored


def ledger_monthly_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = datetime(2023, 12, 1, tzinfo=timezone.utc),
    end: datetime = datetime(2024, 4, 30, tzinfo=timezone.utc),
    by_asset: bool = False,
) -> DataFrame:
    """Aggregate trades from `start` to `end`, both inclusive, by month and transaction type."""
    trades = _read_trades(spark, data_dir).filter(F.col("ts").between(start, end))
    return ledger.compute_monthly_totals(trades, by_asset=by_asset).orderBy(
        "month", "txn_type"
    )


def ledger_running_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units held and the net cash paid after every buy and sell."""
    return ledger.compute_running_positions(_read_trades(spark, data_dir))


def ledger_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly holdings, cost basis and realised gains using the average cost method."""
    return cost_basis.compute_monthly_average_cost(_read_trades(spark, data_dir))


def ledger_sale_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match sales to purchase lots in FIFO order for tax reporting.

    Each lot has its proceeds and cost, including fees, and its holding period in days. Any quantity
    not matched to an earlier purchase becomes a lot with a null `buy_id`.
    """
    return match_sale_lots(_read_trades(spark, data_dir))


def ledger_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect worksheet versions in which historical trades were updated, deleted or inserted.

    Position-based incremental loads miss these changes. `first_changed_pos` is null for
    append-only changes.
    """
    file_versions = read_table(spark, data_dir, LEDGER_FILES)
    with Scratch(spark) as scratch:
        return stored(
            ledger_files.diff_file_versions(
                file_versions, scratch.store(ledger_files.validate_files(file_versions))
            )
        )


def ledger_daily_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value the holdings at each day's open price and report the cumulative profit."""
    prices = read_table(spark, data_dir, CRYPTO_DAILY)
    return ledger.compute_daily_valuations(_read_trades(spark, data_dir), prices)


def ledger_money_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's annualized money-weighted return (XIRR) from its cash flows.

    A rate of 0.1 is 10% a year. It is null if no root is guaranteed between -0.99 and 100.
    """
    prices = read_table(spark, data_dir, CRYPTO_DAILY)
    return compute_money_weighted_returns(_read_trades(spark, data_dir), prices)


def ledger_trade_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade price with the market price to reveal data entry errors."""
    prices = read_table(spark, data_dir, CRYPTO_DAILY)
    return ledger.compute_market_premiums(_read_trades(spark, data_dir), prices)


def ledger_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades by the latest published market sentiment as of each trade."""
    snapshots = read_table(spark, data_dir, MARKET_SNAPSHOT)
    return ledger.compute_totals_by_sentiment(_read_trades(spark, data_dir), snapshots)


def ledger_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 trade values per asset and transaction type."""
    return estimate_quantiles(
        _read_trades(spark, data_dir),
        ["asset", normalize_label("txn_type").alias("txn_type")],
        F.abs(F.col("price") * F.col("amount")),
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    )


def _read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LEDGER_TRADES)
