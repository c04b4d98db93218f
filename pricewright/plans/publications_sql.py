"""DuckDB SQL equivalents of the publication reports."""

from pricewright.plans.shared_sql import percent_change

LATEST_FORECAST_VINTAGE = """
SELECT * FROM (
    SELECT asset, horizon, target_date, issued_at, avg_price AS price, min_price, max_price
    FROM forecast_bands WHERE horizon IN ('month', 'year')
    UNION ALL
    SELECT asset, 'day', target_date, issued_at, close_price, NULL, NULL FROM forecast_daily
)
QUALIFY issued_at = max(issued_at) OVER (PARTITION BY asset, horizon)
"""

CHANGED_YEARLY_FORECASTS = """
WITH years AS (
    SELECT asset, issued_at, target_date, min_price, avg_price, max_price
    FROM forecast_bands WHERE horizon = 'year'
), vintages AS (
    SELECT asset, issued_at,
        list((target_date, min_price, avg_price, max_price) ORDER BY target_date) AS content
    FROM years GROUP BY asset, issued_at
), changed AS (
    SELECT asset, issued_at FROM vintages
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY asset ORDER BY issued_at)
)
SELECT * FROM years JOIN changed USING (asset, issued_at)
"""

FORECAST_REVISIONS = f"""
SELECT asset, target_date, issued_at, close_price, lag(issued_at) OVER issues AS prev_issued_at,
    lag(close_price) OVER issues AS prev_price,
    {percent_change("prev_price", "close_price")} AS revision_pct
FROM forecast_daily WINDOW issues AS (PARTITION BY asset, target_date ORDER BY issued_at)
QUALIFY prev_issued_at IS NOT NULL
"""

INCOMPLETE_PUBLICATIONS = """
SELECT asset, issued_at,
    count(*) FILTER (part = 'snapshot') AS snapshot_rows,
    count(*) FILTER (part = 'daily') AS daily_rows,
    count(*) FILTER (part = 'band month') AS monthly_rows,
    count(*) FILTER (part = 'band year') AS yearly_rows
FROM (
    SELECT asset, issued_at, 'snapshot' AS part FROM market_snapshot
    UNION ALL SELECT asset, issued_at, 'daily' FROM forecast_daily
    UNION ALL SELECT asset, issued_at, 'band ' || horizon FROM forecast_bands
)
GROUP BY asset, issued_at HAVING least(snapshot_rows, daily_rows, monthly_rows, yearly_rows) = 0
"""

DAILY_FORECAST_ACCURACY = f"""
SELECT asset, days_ahead, count(*) AS n_forecasts, avg(miss) AS mean_error_pct,
    avg(abs(miss)) AS mean_abs_error_pct
FROM (
    SELECT f.asset, (target_date - issued_at::DATE)::INT AS days_ahead,
        {percent_change("open_price", "close_price")} AS miss
    FROM forecast_daily f JOIN crypto_daily c ON c.asset = f.asset AND price_date = target_date + 1
    WHERE open_price > 0
)
GROUP BY asset, days_ahead
"""

FORECAST_BAND_COVERAGE = """
SELECT b.asset, issued_at, horizon, target_date,
    count(*) FILTER (open_price < low) AS days_below,
    count(*) FILTER (open_price BETWEEN low AND high) AS days_inside,
    count(*) FILTER (open_price > high) AS days_above,
    avg(open_price::DOUBLE) AS mean_open
FROM (
    SELECT *, least(min_price, avg_price, max_price) AS low,
        greatest(min_price, avg_price, max_price) AS high
    FROM forecast_bands
) b
JOIN crypto_daily c ON c.asset = b.asset AND year(price_date) = year(target_date)
WHERE price_date > issued_at::DATE
    AND (horizon = 'year' OR horizon = 'month' AND month(price_date) = month(target_date))
GROUP BY 1, 2, 3, 4
"""

SENTIMENT_FORWARD_RETURNS = f"""
SELECT m.asset, lower(trim(sentiment, ' ')) AS sentiment, count(*) AS n_snapshots,
    avg({percent_change("s.open_price", "e.open_price")}) AS mean_return_pct,
    count(*) FILTER (sign(price_pred_7d - price) = sign(e.open_price - s.open_price)) AS n_hits
FROM market_snapshot m
JOIN crypto_daily s ON s.asset = m.asset AND s.price_date = issued_at::DATE
JOIN crypto_daily e ON e.asset = m.asset AND e.price_date = issued_at::DATE + 7
WHERE s.open_price > 0 AND e.open_price > 0
GROUP BY 1, 2
"""

SNAPSHOT_AVERAGE_AUDIT = f"""
SELECT m.asset, issued_at,
    count(open_price) FILTER (price_date > issued_at::DATE - 50) AS days_50,
    avg(open_price) FILTER (price_date > issued_at::DATE - 50) AS mean_50,
    {percent_change("mean_50", "sma_50d")} AS gap_50_pct,
    count(open_price) AS days_200, avg(open_price) AS mean_200,
    {percent_change("mean_200", "sma_200d")} AS gap_200_pct
FROM market_snapshot m
LEFT JOIN crypto_daily c
    ON c.asset = m.asset AND price_date BETWEEN issued_at::DATE - 199 AND issued_at::DATE
GROUP BY m.asset, issued_at, sma_50d, sma_200d
"""
