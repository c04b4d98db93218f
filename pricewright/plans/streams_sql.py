"""DuckDB SQL equivalents of the streaming jobs' final tables."""

from pricewright.plans import shared_sql as shared

STREAM_LAKE_INGEST = f"""
SELECT market, asset, price_date, {shared.STOCK_MEASURES}, market_cap, payload_id
FROM (
    SELECT 'crypto' AS market, * FROM {shared.COMPLETE_POINTS}
    UNION ALL BY NAME SELECT 'stock' AS market, * FROM {shared.COMPLETE_BARS}
)
QUALIFY row_number() OVER (
    PARTITION BY market, asset, price_date ORDER BY fetched_at, payload_id, pos DESC
) = 1
"""

STREAM_AFTER_MARK = f"""
WITH points AS {shared.COMPLETE_POINTS}, seen AS (
    SELECT payload_id, max(max(price_date)) OVER (
        PARTITION BY asset ORDER BY fetched_at, payload_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS seen_to
    FROM points GROUP BY asset, fetched_at, payload_id
), stored AS (
    SELECT asset, max(price_date) AS stored_to FROM crypto_daily GROUP BY asset
)
SELECT asset, price_date, {shared.CRYPTO_MEASURES}, payload_id
FROM points JOIN seen USING (payload_id) LEFT JOIN stored USING (asset)
WHERE coalesce(price_date > greatest(seen_to, stored_to), true)
QUALIFY row_number() OVER (PARTITION BY payload_id, price_date ORDER BY pos) = 1
"""

STREAM_LARGE_MOVE_ALERTS = f"""
WITH kept AS (
    SELECT asset, point_time::TIMESTAMPTZ AS quote_time, open_price AS price
    FROM {shared.ALL_POINTS} WHERE is_live AND open_price > 0
    QUALIFY coalesce(point_time > max(point_time) OVER (
        PARTITION BY asset ORDER BY fetched_at, payload_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT *, lag(price) OVER (PARTITION BY asset ORDER BY quote_time) AS prev_price,
    {shared.percent_change("prev_price", "price")} AS change_pct
FROM kept QUALIFY round(change_pct, 6) > 4 OR round(change_pct, 6) <= -4
"""

STREAM_PROVIDER_HEALTH = f"""
SELECT source, date_trunc('hour', p.fetched_at) AS hour_start, count(*) AS n_payloads,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS n_http_errors,
    count(*) FILTER (status IN ('throttled', 'daily_limit')) AS n_refused,
    count(*) FILTER (status = 'daily_limit') AS n_daily_limit
FROM (SELECT DISTINCT * FROM price_payloads) p LEFT JOIN {shared.BAR_RESPONSES} USING (payload_id)
GROUP BY 1, 2
"""

STREAM_MONTHLY_CANDLES = """
SELECT asset, date_trunc('month', price_date)::DATE AS month,
    first(c.open_price ORDER BY price_date) AS open_price, max(c.open_price) AS high_price,
    min(c.open_price) AS low_price, last(c.open_price ORDER BY price_date) AS close_price,
    count(*) AS n_days
FROM crypto_daily c GROUP BY 1, 2
"""

STREAM_LEDGER_SUMMARY = f"""
SELECT asset, strftime(ts, '%Y-%m') AS month, lower(trim(txn_type, ' ')) AS txn_type,
    {shared.TRADE_TOTALS}
FROM ledger_trades GROUP BY 1, 2, 3
"""
