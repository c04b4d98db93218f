"""Explicit schemas and keys for all input and stored tables. No job uses schema inference."""

from collections.abc import Mapping
from dataclasses import dataclass

MAX_TEXT_LENGTH = 50
LOAD_COLUMNS = ("id", "modified_at")

# Sort key that defines the arrival order of fetched responses and pages.
ARRIVAL_COLUMNS = ("fetched_at", "payload_id")


@dataclass(frozen=True)
class TableSpec:
    """A table's name, column types, unique key and nullable columns."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return to_ddl(self.columns)

    @property
    def business_columns(self) -> dict[str, str]:
        """The source columns, excluding the metadata columns added at load time."""
        return {
            name: dtype
            for name, dtype in self.columns.items()
            if name not in LOAD_COLUMNS
        }


@dataclass(frozen=True)
class Market:
    """An asset class and its stored price table."""

    name: str
    table: TableSpec

    @property
    def measures(self) -> list[str]:
        return [
            name for name in self.table.business_columns if name not in self.table.key
        ]


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def _with_standard_columns(**columns: str) -> dict[str, str]:
    return {"id": "bigint", "asset": "string", **columns, "modified_at": "timestamp"}


CRYPTO_DAILY = TableSpec(
    "crypto_daily",
    _with_standard_columns(
        price_date="date",
        open_price="decimal(28,18)",
        volume="decimal(38,18)",
        market_cap="decimal(38,18)",
    ),
    key=("asset", "price_date"),
)

STOCK_DAILY = TableSpec(
    "stock_daily",
    _with_standard_columns(
        price_date="date",
        open_price="decimal(20,2)",
        high_price="decimal(20,2)",
        low_price="decimal(20,2)",
        close_price="decimal(20,2)",
        adj_close_price="decimal(20,2)",
        volume="decimal(30,2)",
    ),
    key=("asset", "price_date"),
)

LEDGER_TRADES = TableSpec(
    "ledger_trades",
    _with_standard_columns(
        ts="timestamp", txn_type="string", amount="double", price="double", fee="double"
    ),
    key=("id",),
)

MARKET_SNAPSHOT = TableSpec(
    "market_snapshot",
    _with_standard_columns(
        issued_at="timestamp",
        price="decimal(20,2)",
        change_24h_pct="decimal(5,2)",
        change_7d_pct="decimal(5,2)",
        market_cap="decimal(38,2)",
        circulating_supply="bigint",
        volume="decimal(30,2)",
        all_time_high="decimal(30,2)",
        all_time_low="decimal(5,2)",
        price_pred_7d="decimal(20,2)",
        fear_greed="bigint",
        sentiment="string",
        volatility_pct="decimal(5,2)",
        green_days_pct="decimal(5,2)",
        sma_50d="decimal(20,2)",
        sma_200d="decimal(20,2)",
        rsi_14d="decimal(20,2)",
    ),
    key=("asset", "issued_at"),
)

FORECAST_DAILY = TableSpec(
    "forecast_daily",
    _with_standard_columns(
        issued_at="timestamp",
        target_date="date",
        close_price="decimal(20,2)",
        change_pct="decimal(5,2)",
    ),
    key=("asset", "issued_at", "target_date"),
    optional=("change_pct",),
)

FORECAST_BANDS = TableSpec(
    "forecast_bands",
    _with_standard_columns(
        issued_at="timestamp",
        horizon="string",
        target_date="date",
        min_price="decimal(20,2)",
        avg_price="decimal(20,2)",
        max_price="decimal(20,2)",
    ),
    key=("asset", "issued_at", "horizon", "target_date"),
)

# The rating site quotes low-priced coins at full precision, so its values are stored unrounded.
RATING_SNAPSHOT = TableSpec(
    "rating_snapshot",
    {
        name: "double" if dtype.startswith("decimal") else dtype
        for name, dtype in MARKET_SNAPSHOT.columns.items()
    },
    key=MARKET_SNAPSHOT.key,
    optional=tuple(MARKET_SNAPSHOT.business_columns.keys() - MARKET_SNAPSHOT.key),
)

FORECAST_HOURLY = TableSpec(
    "forecast_hourly",
    _with_standard_columns(
        issued_at="timestamp",
        pos="int",
        target_time="timestamp",
        price="double",
        page_price="double",
    ),
    key=("asset", "issued_at", "pos"),
    optional=("price", "page_price"),
)

PRICE_PAYLOADS = TableSpec(
    "price_payloads",
    {
        "payload_id": "bigint",
        "source": "string",
        "asset_id": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    key=("payload_id",),
    optional=("http_status", "body"),
)

FORECAST_PAYLOADS = TableSpec(
    "forecast_payloads",
    {
        "payload_id": "bigint",
        "source": "string",
        "asset": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    key=("payload_id",),
    optional=("http_status", "body"),
)

LEDGER_SHEETS = TableSpec(
    "ledger_sheets",
    {
        "asset": "string",
        "row_no": "bigint",
        "date_text": "string",
        "txn_type": "string",
        "amount": "double",
        "price": "double",
        "fee": "double",
        "note": "string",
    },
    key=("asset", "row_no"),
    optional=("date_text", "txn_type", "amount", "price", "fee", "note"),
)

LEDGER_FILES = TableSpec(
    "ledger_files",
    {
        "file_id": "bigint",
        "asset": "string",
        "fetched_at": "timestamp",
        "body": "string",
    },
    key=("file_id",),
    optional=("body",),
)

LAKE_MEASURES = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adj_close_price",
    "volume",
    "market_cap",
)

LAKE_ROWS = TableSpec(
    "lake_rows",
    {
        "file_id": "bigint",
        "row_no": "bigint",
        "market": "string",
        "folder_year": "int",
        "asset": "string",
        "date_text": "string",
        "legacy_ts": "timestamp",
        **dict.fromkeys(LAKE_MEASURES, "double"),
        "month_text": "string",
    },
    key=("file_id", "row_no"),
    optional=("asset", "date_text", "legacy_ts", *LAKE_MEASURES, "month_text"),
)

WATCHLISTS = TableSpec(
    "watchlists",
    {"list_id": "bigint", "market": "string", "layout": "string", "content": "string"},
    key=("list_id",),
    optional=("content",),
)

WATCHED_STOCKS = TableSpec("watchlist", _with_standard_columns(), key=("asset",))

COIN_SYMBOLS = TableSpec(
    "coin_symbols", {"coin_id": "string", "ticker": "string"}, key=("coin_id",)
)

CRYPTO = Market("crypto", CRYPTO_DAILY)
STOCK = Market("stock", STOCK_DAILY)
MARKETS = (CRYPTO, STOCK)
