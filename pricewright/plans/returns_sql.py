"""DuckDB SQL equivalents of the return reports."""

from pricewright.plans.shared_sql import WATCHED_STOCKS, percent_change

TRADING_CALENDAR = """
SELECT period, period_start, min(price_date) AS first_day,
    CASE WHEN period_start + ('1 ' || period)::INTERVAL <= DATE '2025-01-10'
        THEN max(price_date) END AS last_day,
    count(*) AS n_days
FROM (
    SELECT *, date_trunc(period, price_date)::DATE AS period_start
    FROM (SELECT *, unnest(['month', 'year']) AS period FROM stock_daily WHERE asset = '^BRDX')
)
GROUP BY period, period_start
"""


def _open_to_open_sql(period: str, period_expr: str) -> str:
    return f"""
    SELECT asset, {period_expr} AS {period}, c.open_price::DOUBLE AS open_price,
        lead(c.open_price::DOUBLE) OVER (PARTITION BY asset ORDER BY price_date) AS end_price,
        {percent_change("c.open_price", "end_price")} AS return_pct
    FROM crypto_daily c WHERE price_date = date_trunc('{period}', price_date)
    """


def _open_to_close_sql(period: str, calendar_filter: str) -> str:
    return f"""(
    WITH calendar AS (
        SELECT * FROM ({TRADING_CALENDAR}) WHERE period = '{period}' AND {calendar_filter}
    ), watched AS (
        SELECT * FROM stock_daily WHERE asset IN {WATCHED_STOCKS}
    ), opens AS (
        SELECT asset, date_trunc('{period}', price_date)::DATE AS period_start,
            first(open_price::DOUBLE ORDER BY priority) AS open_price
        FROM (
            SELECT *, 1 AS priority FROM watched
            WHERE price_date IN (SELECT first_day FROM calendar)
            UNION ALL
            SELECT *, 2 FROM stock_daily WHERE asset = 'NVQZ' AND price_date = DATE '2023-01-04'
        )
        GROUP BY 1, 2
    ), closes AS (
        SELECT asset, period_start, close_price::DOUBLE AS close_price
        FROM watched JOIN calendar ON price_date = last_day
    )
    SELECT *, {percent_change("open_price", "close_price")} AS return_pct
    FROM opens LEFT JOIN closes USING (asset, period_start)
    )"""


CRYPTO_ANNUAL_RETURNS = _open_to_open_sql("year", "year(price_date)::INT")

CRYPTO_MONTHLY_RETURNS = _open_to_open_sql("month", "price_date")

STOCK_ANNUAL_RETURNS = f"""
SELECT asset, year(period_start)::INT AS year, open_price, close_price, return_pct
FROM {_open_to_close_sql("year", "true")}
WHERE year BETWEEN 2020 AND 2026 ORDER BY asset, year
"""

STOCK_MONTHLY_RETURNS = f"""
SELECT asset, period_start AS month, open_price, close_price, return_pct,
    year(period_start) = 2023 AND month(period_start) IN (4, 5, 10, 11) AS in_report
FROM {_open_to_close_sql("month", "period_start BETWEEN DATE '2013-05-01' AND DATE '2023-11-30'")}
ORDER BY asset, month
"""

INDEX_ANNUAL_RETURNS = f"""
SELECT *, {percent_change("open_price", "close_price")} AS return_pct
FROM (
    SELECT asset, year, first(open_price::DOUBLE ORDER BY price_date) AS open_price,
        if(year < 2025, last(close_price::DOUBLE ORDER BY price_date), NULL) AS close_price
    FROM (SELECT *, year(price_date)::INT AS year FROM stock_daily)
    WHERE asset = '^BRDX' AND year >= 2014 GROUP BY asset, year
)
"""

CRYPTO_VS_INDEX_RETURNS = f"""
WITH index_years AS (
    SELECT year, return_pct AS index_pct FROM ({INDEX_ANNUAL_RETURNS})
), coin_years AS (
    SELECT asset, unnest((SELECT list(year) FROM index_years)) AS year
    FROM (SELECT DISTINCT asset FROM crypto_daily)
)
SELECT asset, year, index_pct, return_pct AS asset_pct, return_pct / nullif(index_pct, 0) AS ratio
FROM coin_years JOIN index_years USING (year)
LEFT JOIN ({CRYPTO_ANNUAL_RETURNS}) USING (asset, year)
"""

TOP_MONTHLY_MOVERS = f"""
WITH returns AS (
    SELECT s.price_date AS month, s.asset, unnest(['best', 'worst']) AS side,
        {percent_change("s.open_price", "e.open_price")} AS return_pct
    FROM crypto_daily s
    JOIN crypto_daily e ON e.asset = s.asset AND e.price_date = s.price_date + INTERVAL 1 MONTH
    WHERE day(s.price_date) = 1 AND s.open_price > 0 AND e.open_price > 0
)
SELECT month, side,
    row_number() OVER (
        PARTITION BY month, side ORDER BY round(return_pct, 6) * if(side = 'best', -1, 1), asset
    )::INT AS place,
    asset, return_pct
FROM returns QUALIFY place <= 10
"""

INDEX_SENSITIVITY = """
WITH prices AS (
    SELECT 'crypto' AS market, asset, price_date, open_price::DOUBLE AS price FROM crypto_daily
    UNION ALL SELECT 'stock', asset, price_date, open_price::DOUBLE FROM stock_daily
), pairs AS (
    SELECT p.market, p.asset, year(p.price_date)::INT AS year,
        p.price / lag(p.price) OVER series - 1 AS own,
        b.price / lag(b.price) OVER series - 1 AS benchmark
    FROM prices p JOIN prices b ON b.price_date = p.price_date
    WHERE b.market = 'stock' AND b.asset = '^BRDX' AND p.price > 0 AND b.price > 0
    WINDOW series AS (PARTITION BY p.market, p.asset ORDER BY p.price_date)
)
SELECT market, asset, year, count(*) AS n_pairs,
    CASE WHEN min(own) < max(own) AND min(benchmark) < max(benchmark)
        THEN corr(own, benchmark) END AS correlation,
    CASE WHEN min(benchmark) < max(benchmark) THEN regr_slope(own, benchmark) END AS beta
FROM pairs WHERE own IS NOT NULL GROUP BY market, asset, year HAVING count(*) >= 2
"""
