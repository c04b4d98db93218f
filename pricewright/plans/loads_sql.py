"""DuckDB SQL reference queries for the rows appended by the loads, excluding generated ids."""

from pricewright.plans import shared_sql as shared

NEW_CRYPTO_PRICES = f"""
SELECT asset, price_date, {shared.CRYPTO_MEASURES}
FROM (
    SELECT * REPLACE (
        try_cast(open_price::VARCHAR AS DECIMAL(28, 18)) AS open_price,
        try_cast(volume::VARCHAR AS DECIMAL(38, 18)) AS volume,
        try_cast(market_cap::VARCHAR AS DECIMAL(38, 18)) AS market_cap
    )
    FROM {shared.DAILY_POINTS}
) p
WHERE COLUMNS(*) IS NOT NULL AND length(asset) <= 50 AND NOT EXISTS (
    SELECT 1 FROM crypto_daily c WHERE c.asset = p.asset AND c.price_date >= p.price_date
)
QUALIFY row_number() OVER (PARTITION BY asset, price_date ORDER BY fetched_at, payload_id, pos) = 1
"""

NEW_STOCK_PRICES = f"""
SELECT asset, price_date, {shared.STOCK_MEASURES}
FROM (
    SELECT payload_id, fetched_at, asset, price_date,
        try_cast(COLUMNS('_price$') AS DECIMAL(20, 2)), try_cast(volume AS DECIMAL(30, 2)) AS volume
    FROM {shared.RAW_BARS}
) b
WHERE COLUMNS(*) IS NOT NULL AND length(asset) <= 50 AND price_date > coalesce(
    (SELECT max(price_date) FROM stock_daily s WHERE s.asset = b.asset), DATE '2013-04-26'
)
QUALIFY row_number() OVER (PARTITION BY asset, price_date ORDER BY fetched_at, payload_id) = 1
"""

NEW_LEDGER_TRADES = """
WITH numbered AS (
    SELECT asset, row_number() OVER (PARTITION BY asset ORDER BY row_no) - 1 AS pos,
        coalesce(
            try_strptime(date_text, '%Y-%m-%dT%H:%M:%S%z'),
            try_strptime(
                date_text, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%m/%d/%Y', '%B %d, %Y', '%b %d, %Y']
            )
        ) AS ts,
        txn_type, amount, price, fee
    FROM ledger_sheets
    WHERE ts IS NOT NULL AND isfinite(amount) AND isfinite(price) AND isfinite(fee)
        AND length(asset) <= 50 AND length(txn_type) <= 50
)
SELECT * FROM numbered n
WHERE pos >= (SELECT count(*) FROM ledger_trades t WHERE t.asset = n.asset)
"""

FORECAST_CSV_BACKFILL = rf"""
WITH lines AS (
    SELECT payload_id, fetched_at, asset, generate_subscripts(texts, 1) AS line_no,
        unnest(texts) AS line
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS texts FROM forecast_payloads)
    WHERE source = 'csv'
), typed AS (
    SELECT payload_id, fetched_at, asset, line_no,
        try_strptime(fields[1], '%m/%d/%Y')::TIMESTAMPTZ AS issued_at,
        try_strptime(fields[2], '%m/%d/%Y')::DATE AS target_date,
        try_cast({shared.numeric_text_or_null("fields[3]")} AS DECIMAL(20, 2)) AS close_price
    FROM (
        SELECT *, list_transform(
            string_split(line, ','), lambda field: regexp_replace(field, '^"(.*)"$', '\1')
        ) AS fields
        FROM lines
    )
    WHERE line_no > 1 AND len(fields) = 3
)
SELECT asset, issued_at, target_date, close_price, NULL::DECIMAL(5, 2) AS change_pct
FROM typed ANTI JOIN forecast_daily USING (asset, issued_at, target_date)
WHERE COLUMNS(*) IS NOT NULL AND length(asset) <= 50
QUALIFY row_number() OVER (
    PARTITION BY asset, issued_at, target_date ORDER BY fetched_at, payload_id, line_no
) = 1
"""
