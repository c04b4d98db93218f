"""Incremental loaders, one per kind of raw input.

Each loader appends new records to the warehouse, quarantines invalid ones, and returns the appended
rows. Loads are idempotent: rerunning an interrupted or successful load adds no duplicates.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright import settings
from pricewright.operators import (
    ledger,
    page_forecasts,
    pages,
    responses,
    symbols,
    vintages,
)
from pricewright.operators.constraints import ValidationResult, validate_rows
from pricewright.operators.dedupe import keep_first
from pricewright.operators.forecast_files import parse_forecast_lines
from pricewright.operators.increments import (
    flag_new_publications,
    filter_new_rows,
    union_batches,
    with_incremental_start,
)
from pricewright.schemas import (
    ARRIVAL_COLUMNS,
    COIN_SYMBOLS,
    CRYPTO_DAILY,
    FORECAST_BANDS,
    FORECAST_DAILY,
    FORECAST_HOURLY,
    LEDGER_TRADES,
    MARKET_SNAPSHOT,
    RATING_SNAPSHOT,
    STOCK,
    STOCK_DAILY,
    WATCHED_STOCKS,
    TableSpec,
)
from pricewright.session import map_concurrently, run_concurrently
from pricewright.sources.inputs import read_table_or_empty
from pricewright.sources.symbol_files import SymbolFiles
from pricewright.sources.warehouse import Warehouse
from pricewright.workspace import Scratch, cached, stored

BLOG_TABLES = (FORECAST_DAILY, FORECAST_BANDS, MARKET_SNAPSHOT)


def load_charts(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Append daily open prices newer than each coin's watermark."""
    watermarks = warehouse.marks(CRYPTO_DAILY, "price_date")
    tickers = read_table_or_empty(warehouse.spark, warehouse.data_dir, COIN_SYMBOLS)
    coins = symbols.with_ticker(payloads.filter(F.col("source") == "chart"), tickers)
    with cached(
        responses.parse_incremental_charts(with_incremental_start(coins, watermarks))
    ) as charts:
        points = charts.select(*ARRIVAL_COLUMNS, "asset", F.inline("points"))
        valid, rejected = validate_rows(points, CRYPTO_DAILY)
        warehouse.reject(
            "crypto_responses", rejected, inputs=responses.get_failed_responses(charts)
        )
        return warehouse.load(
            CRYPTO_DAILY, keep_first(valid, CRYPTO_DAILY.key, [*ARRIVAL_COLUMNS, "pos"])
        )


def load_bars(
    warehouse: Warehouse,
    payloads: DataFrame,
    history_start: date = settings.STOCK_HISTORY_START,
    export_csv: bool = False,
) -> DataFrame:
    """Append bars newer than each stock's watermark, and optionally refresh its CSV export."""
    watermarks = warehouse.marks(STOCK_DAILY, "price_date")
    stocks = payloads.filter(F.col("source") == "bars").withColumn(
        "asset", F.col("asset_id")
    )
    stocks_with_start = with_incremental_start(stocks, watermarks, history_start)
    with cached(responses.parse_incremental_bars(stocks_with_start)) as parsed:
        valid, rejected = validate_rows(
            responses.extract_daily_bars(parsed).drop("pos"), STOCK_DAILY
        )
        warehouse.reject(
            "stock_responses", rejected, inputs=responses.get_failed_responses(parsed)
        )
        new_bars = keep_first(valid, STOCK_DAILY.key, ARRIVAL_COLUMNS)
        if export_csv:
            # Export first: a load restarted after the append would find nothing left to refresh.
            history = union_batches(warehouse.read(STOCK_DAILY), new_bars)
            SymbolFiles(warehouse.spark, f"{warehouse.folder}/stock_csv").refresh(
                history, new_bars
            )
        return warehouse.load(STOCK_DAILY, new_bars)


def load_blog_pages(
    warehouse: Warehouse, payloads: DataFrame, skip_unchanged_years: bool = False
) -> list[DataFrame]:
    """Append rows from newly published pages to each of `BLOG_TABLES`.

    Pages are selected by post date alone, and only selected pages are parsed. Snapshots provide
    each coin's watermark, so they are written last.
    """
    spark = warehouse.spark
    watermarks = warehouse.marks(MARKET_SNAPSHOT, "issued_at")
    _, existing_bands = map(warehouse.read, (FORECAST_DAILY, FORECAST_BANDS))
    with Scratch(spark) as scratch:
        store_post_dates = partial(
            scratch.store, pages.extract_post_dates(payloads, "blog")
        )
        post_dates, _ = run_concurrently(spark, store_post_dates, watermarks.count)
        flagged = flag_new_publications(
            pages.filter_valid_pages(post_dates), watermarks
        )
        selected = pages.get_selected_pages(
            payloads, pages.keep_first_fetches(flagged.filter("is_new")), "blog"
        )
        parsed = pages.with_metrics(page_forecasts.with_blog_cells(selected))
        cells = scratch.store(pages.deduplicate_parsed_pages(parsed))

        validation_results = map_concurrently(
            spark, partial(_build_blog_rows, cells, scratch), BLOG_TABLES
        )
        (daily, bands, snapshots), rejected = zip(*validation_results)
        if skip_unchanged_years:
            bands = vintages.drop_unchanged_yearly_vintages(bands, existing_bands)
        daily, bands, _ = run_concurrently(
            spark,
            partial(warehouse.load_missing, FORECAST_DAILY, daily),
            partial(warehouse.load_missing, FORECAST_BANDS, bands),
            partial(
                warehouse.reject,
                "blog_pages",
                *rejected,
                inputs=pages.get_failed_pages(post_dates),
            ),
        )
        return [daily, bands, warehouse.load(MARKET_SNAPSHOT, snapshots)]


def load_rating_pages(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Append metrics and hourly forecasts from new pages, and return the appended forecasts."""
    with Scratch(warehouse.spark) as scratch:
        post_dates = scratch.store(pages.extract_post_dates(payloads, "rating"))
        first_fetches = pages.keep_first_fetches(pages.filter_valid_pages(post_dates))
        new_fetches = filter_new_rows(
            first_fetches, warehouse.read(RATING_SNAPSHOT), pages.PUBLICATION_KEY
        )
        selected = pages.get_selected_pages(payloads, new_fetches, "rating")
        parsed = page_forecasts.with_chart(pages.with_metrics(selected))
        new_pages = scratch.store(pages.deduplicate_parsed_pages(parsed))

        flagged = new_pages.withColumn(
            "error", F.when(F.isnull("chart"), "unreadable_chart")
        )
        warehouse.reject(
            "rating_pages",
            pages.get_failed_pages(flagged),
            inputs=pages.get_failed_pages(post_dates),
        )
        renamed = new_pages.withColumnRenamed("price", "page_price")
        hourly_forecasts = page_forecasts.extract_hourly_forecasts(
            renamed, "page_price"
        )
        appended = warehouse.load_missing(FORECAST_HOURLY, hourly_forecasts)
        warehouse.load(RATING_SNAPSHOT, new_pages)
    return appended


def load_forecast_files(warehouse: Warehouse, payloads: DataFrame) -> DataFrame:
    """Append forecast CSV rows whose vintage and target date are not stored yet."""
    existing = warehouse.read(FORECAST_DAILY)
    with cached(parse_forecast_lines(payloads)) as lines:
        valid, rejected = validate_rows(lines, FORECAST_DAILY)
        warehouse.reject("forecast_files", rejected)
        deduplicated = keep_first(
            valid.drop("line"), FORECAST_DAILY.key, [*ARRIVAL_COLUMNS, "line_no"]
        )
        return warehouse.load(
            FORECAST_DAILY, filter_new_rows(deduplicated, existing, FORECAST_DAILY.key)
        )


def load_sheets(
    warehouse: Warehouse, sheets: DataFrame, source: str = "row_no"
) -> DataFrame:
    """Append each sheet's trades past the ledger watermark, and return them with their `pos`."""
    watermarks = warehouse.marks(LEDGER_TRADES, "id")
    with cached(ledger.parse_sheet_entries(sheets)) as entries:
        valid, rejected = validate_rows(entries, LEDGER_TRADES)
        # Only this job populates the cache: concurrent jobs would parse sheets on two executors.
        quarantine = partial(warehouse.reject, "ledger_sheets", rejected, source=source)
        run_concurrently(warehouse.spark, quarantine, watermarks.count)
        new_trades = ledger.unrecorded_trades(valid, watermarks).orderBy("asset", "pos")
        trades = stored(warehouse.stamped(LEDGER_TRADES, new_trades))
    warehouse.append(LEDGER_TRADES, trades, source)
    return trades


def load_watchlists(warehouse: Warehouse, watchlists: DataFrame) -> DataFrame:
    """Append stock watchlist symbols that are not already in `WATCHED_STOCKS`."""
    stock_lists = watchlists.filter(F.col("market") == STOCK.name)
    warehouse.reject(
        "watchlists",
        inputs=symbols.find_invalid_watchlists(stock_lists),
        source="list_id",
    )
    entries = symbols.parse_watchlist_entries(stock_lists).withColumnRenamed(
        "symbol", "asset"
    )
    deduplicated = keep_first(entries, WATCHED_STOCKS.key, ["list_id"])
    return warehouse.load_missing(WATCHED_STOCKS, deduplicated, "list_id")


def _build_blog_rows(
    cells: DataFrame, scratch: Scratch, spec: TableSpec
) -> ValidationResult:
    """Extract and validate one table's rows from parsed pages, keeping the first valid per key."""
    if spec == MARKET_SNAPSHOT:
        return validate_rows(cells.select("payload_id", *spec.business_columns), spec)
    is_daily = spec == FORECAST_DAILY
    extract = page_forecasts.daily_forecasts if is_daily else page_forecasts.blog_bands
    valid, rejected = validate_rows(scratch.store(extract(cells)), spec)
    return ValidationResult(keep_first(valid, spec.key, ["pos"]), rejected)
