"""DuckDB reference queries for the data read back from each export."""

from pricewright.plans.shared_sql import WATCHED_STOCKS

_LAKE_COLUMNS = """
    asset, price_date, COLUMNS('_price$|^volume$|^market_cap$')::DOUBLE,
    year(price_date)::INT AS year, strftime(price_date, '%m') AS month
"""

CRYPTO_LAKE_EXPORT = f"SELECT {_LAKE_COLUMNS} FROM crypto_daily"

STOCK_LAKE_EXPORT = (
    f"SELECT {_LAKE_COLUMNS} FROM stock_daily WHERE asset IN {WATCHED_STOCKS}"
)

STOCK_CSV_EXPORT = f"""
SELECT replace(asset, '^', '') AS file_key, price_date AS date, open_price AS open_price_usd,
    close_price AS close_price_usd, adj_close_price AS adj_close_price_usd,
    volume AS total_volume_usd
FROM stock_daily WHERE asset IN {WATCHED_STOCKS}
QUALIFY asset = max(asset) OVER (PARTITION BY file_key)
"""

DATABASE_ROUND_TRIP = "SELECT * EXCLUDE (id, modified_at) FROM stock_daily"
