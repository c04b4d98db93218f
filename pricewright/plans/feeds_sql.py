"""DuckDB reference queries for the response, watchlist and fetch plan reports."""

from pricewright.plans import shared_sql as shared

CHART_PAYLOAD_CHECKS = f"""
SELECT payload_id, asset_id, status,
    if(status IN ('ok', 'empty'), len(prices)::INT, NULL) AS n_points
FROM {shared.CHART_RESPONSES}
"""

CHART_POINTS = f"""
SELECT payload_id, pos, asset, price_date,
    strftime(point_time, '%Y-%m-%d %H:%M:%S+00:00') AS time_text, {shared.CRYPTO_MEASURES}
FROM {shared.DAILY_POINTS}
"""

BAR_RESPONSE_TRIAGE = f"""
SELECT payload_id, asset_id, status,
    if(status IN ('daily_limit', 'throttled'), message, NULL) AS message
FROM {shared.BAR_RESPONSES}
"""

STOCK_BARS = f"SELECT * EXCLUDE (fetched_at) FROM {shared.BARS}"

PROVIDER_RESTATEMENTS = f"""
SELECT asset, price_date, count(*) AS n_payloads,
    count(DISTINCT ({shared.STOCK_MEASURES})) AS n_versions,
    first(close_price ORDER BY fetched_at, payload_id) AS first_close,
    last(close_price ORDER BY fetched_at, payload_id) AS last_close,
    first(volume ORDER BY fetched_at, payload_id) AS first_volume,
    last(volume ORDER BY fetched_at, payload_id) AS last_volume
FROM {shared.COMPLETE_BARS} GROUP BY asset, price_date HAVING n_versions > 1
"""

EXACT_FEED_OVERLAP = f"""
SELECT source, fetch_date, count(*) AS n_rows, count(DISTINCT (asset_id, price_date)) AS n_keys
FROM (
    SELECT 'chart' AS source, fetched_at::DATE AS fetch_date, asset_id, price_date
    FROM {shared.DAILY_POINTS}
    UNION ALL SELECT 'bars', fetched_at::DATE, asset, price_date FROM {shared.BARS}
)
GROUP BY GROUPING SETS ((source, fetch_date), (source))
"""

WATCHLIST_SYMBOLS = f"""
SELECT market, symbol, count(*) AS n_lists FROM {shared.WATCHLIST_ENTRIES} GROUP BY market, symbol
"""

HIGH_WATER_MARKS = """
SELECT table_name, asset, max(mark) AS mark, max(id) AS max_id, count(*) AS n_rows
FROM (
    SELECT 'crypto_daily' AS table_name, asset, price_date::TIMESTAMPTZ AS mark, id
    FROM crypto_daily
    UNION ALL SELECT 'stock_daily', asset, price_date::TIMESTAMPTZ, id FROM stock_daily
    UNION ALL SELECT 'market_snapshot', asset, issued_at, id FROM market_snapshot
    UNION ALL SELECT 'ledger_trades', asset, ts, id FROM ledger_trades
)
GROUP BY table_name, asset
"""

CRYPTO_FETCH_PLAN = f"""
WITH coins AS (
    SELECT DISTINCT symbol, coalesce(ticker, upper(symbol)) AS asset
    FROM {shared.WATCHLIST_ENTRIES} LEFT JOIN coin_symbols ON coin_id = symbol
    WHERE market = 'crypto'
), in_table AS (
    SELECT asset, DATE '2025-01-10' - max(price_date) AS table_lag FROM crypto_daily GROUP BY asset
), in_lake AS (
    SELECT asset, greatest(DATE '2025-01-10' - max(price_date) + 1, 1) AS lake_lag
    FROM {shared.CURRENT_LAKE_ROWS} WHERE market = 'crypto' GROUP BY asset
)
SELECT symbol AS coin_id, asset,
    if(table_lag <= 0, NULL, coalesce(table_lag, 365))::INT AS table_days,
    coalesce(lake_lag, 5)::INT AS lake_days
FROM coins LEFT JOIN in_table USING (asset) LEFT JOIN in_lake USING (asset)
"""

STOCK_FETCH_PLAN = f"""
SELECT symbol AS asset, coalesce(max(price_date) + 1, DATE '2013-04-27') AS start_date,
    DATE '2025-01-10' AS end_date, (end_date - start_date)::INT AS n_days
FROM (SELECT DISTINCT * FROM {shared.WATCHED_STOCKS}) LEFT JOIN stock_daily ON asset = symbol
GROUP BY symbol HAVING n_days > 0
"""
