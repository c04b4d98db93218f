"""DuckDB SQL equivalents of the price reports."""

from pricewright.plans.shared_sql import percent_change

PRICE_SHEET_EXTRACT = """
SELECT asset, strftime(price_date, '%m/%d/%Y') AS date_text, open_price
FROM crypto_daily WHERE price_date >= DATE '2024-11-10'
"""

MONTH_POSITIONS = """
SELECT asset, price_date, month, strftime(month, '%Y-%m') AS year_month,
    row_number() OVER (PARTITION BY asset, month ORDER BY price_date)::INT AS row_num,
    row_number() OVER (PARTITION BY asset, month ORDER BY price_date DESC)::INT AS rev_row_num
FROM (SELECT *, date_trunc('month', price_date)::DATE AS month FROM crypto_daily)
"""

MONTHLY_CANDLES = """
SELECT asset, date_trunc('month', price_date)::DATE AS month,
    first(c.open_price ORDER BY price_date) AS open_price, max(c.open_price) AS high_price,
    min(c.open_price) AS low_price, last(c.open_price ORDER BY price_date) AS close_price
FROM crypto_daily c WHERE price_date >= DATE '2013-05-01' GROUP BY 1, 2
"""

STOCK_MONTHLY_CANDLES = """
SELECT asset, date_trunc('month', price_date)::DATE AS month,
    first(open_price ORDER BY price_date) AS open_price, max(high_price) AS high_price,
    min(low_price) AS low_price, last(close_price ORDER BY price_date) AS close_price,
    sum(volume) AS volume, count(*) AS n_days
FROM stock_daily GROUP BY 1, 2
"""

DAILY_CHANGES = f"""
SELECT *, {percent_change("prev_price", "open_price")} AS change_pct,
    CASE WHEN round(change_pct, 6) > -40 THEN list_min(list_filter(
        [-30, -20, -10, -8, -6, -4, -2, -1, 1, 2, 4, 6, 8, 10, 20, 30, 40],
        lambda edge: edge >= round(change_pct, 6)
    )) END AS bucket
FROM (
    SELECT asset, price_date, c.open_price::DOUBLE AS open_price,
        lag(c.open_price::DOUBLE) OVER (PARTITION BY asset ORDER BY price_date) AS prev_price
    FROM crypto_daily c
)
"""

DAILY_CHANGE_STATS = f"""
SELECT asset, count(change_pct) AS n_changes,
    avg(change_pct) AS avg_change, min(change_pct) AS min_change, max(change_pct) AS max_change,
    avg(abs(change_pct)) AS avg_abs_change, min(abs(change_pct)) AS min_abs_change,
    max(abs(change_pct)) AS max_abs_change
FROM ({DAILY_CHANGES}) GROUP BY asset
"""

DAILY_CHANGE_HISTOGRAM = f"""
SELECT asset, bucket, count(*) AS cnt,
    count(*) / sum(count(*)) OVER (PARTITION BY asset) * 100 AS pct
FROM ({DAILY_CHANGES}) GROUP BY asset, bucket ORDER BY asset, bucket DESC NULLS LAST
"""

LARGE_MOVE_GAPS = f"""
SELECT asset, price_date, if(bucket > 0, 'up', 'down') AS direction, open_price, change_pct, bucket,
    lag(price_date) OVER moves AS prev_date, lag(bucket) OVER moves AS prev_bucket,
    (price_date - prev_date)::INT AS n_days
FROM ({DAILY_CHANGES}) WHERE bucket >= 6 OR bucket <= -4
WINDOW moves AS (PARTITION BY asset, bucket > 0 ORDER BY price_date)
"""

_REGIME_ROWS = """(
    SELECT *, sum(breakout) OVER (PARTITION BY asset ORDER BY price_date)::BIGINT AS regime
    FROM (
        SELECT asset, price_date, open_price, volume,
            lag(open_price, 1, open_price) OVER series AS prev_price,
            lead(open_price, 5) OVER series AS later_price,
            avg(volume::DOUBLE) OVER series AS avg_volume,
            (open_price NOT BETWEEN 0.97 * prev_price AND 1.03 * prev_price)::INT AS breakout
        FROM crypto_daily WINDOW series AS (PARTITION BY asset ORDER BY price_date)
    )
)"""

_BOX_RANGES = f"""(
    SELECT asset, regime, min(price_date) AS box_start, max(price_date) AS box_end,
        count(*) AS n_days
    FROM {_REGIME_ROWS} WHERE breakout = 0 GROUP BY asset, regime HAVING count(*) >= 5
)"""

PRICE_REGIMES = f"""
SELECT asset, price_date, breakout, regime,
    sum(1 - breakout) OVER (PARTITION BY asset, regime)::BIGINT AS regime_size, avg_volume
FROM {_REGIME_ROWS}
"""

BOX_PERIODS = f"SELECT * EXCLUDE (regime) FROM {_BOX_RANGES} ORDER BY asset, box_start"

BOX_BREAKOUTS = f"""
SELECT r.asset, price_date, n_days AS box_days,
    if(open_price > prev_price, 'up', 'down') AS direction,
    volume::DOUBLE / nullif(avg_volume, 0) AS volume_ratio,
    {percent_change("open_price", "later_price")} AS return_5_pct
FROM {_REGIME_ROWS} r JOIN {_BOX_RANGES} b ON b.asset = r.asset AND b.regime = r.regime - 1
WHERE breakout = 1
"""

PRICE_HISTORY_GAPS = """
WITH pairs AS (
    SELECT *, lag(price_date) OVER (PARTITION BY market, asset ORDER BY price_date) AS prev_date
    FROM (
        SELECT 'crypto' AS market, asset, price_date FROM crypto_daily
        UNION ALL SELECT 'stock', asset, price_date FROM stock_daily
    )
), skipped AS (
    SELECT *, prev_date + unnest(range(1, price_date - prev_date))::INT AS day
    FROM pairs
)
SELECT market, asset, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days
FROM skipped
WHERE market = 'crypto' OR day IN (SELECT price_date FROM stock_daily WHERE asset = '^BRDX')
GROUP BY market, asset, prev_date
"""

PRICE_DRAWDOWNS = """
WITH flagged AS (
    SELECT *, price < max(price) OVER so_far AS is_down, lag(price) OVER so_far AS price_before,
        lag(price_date) OVER so_far AS date_before, lead(price_date) OVER so_far AS date_after
    FROM (
        SELECT 'crypto' AS market, asset, price_date, open_price AS price FROM crypto_daily
        UNION ALL SELECT 'stock', asset, price_date, close_price FROM stock_daily
    )
    WHERE price > 0 WINDOW so_far AS (PARTITION BY market, asset ORDER BY price_date)
), runs AS (
    SELECT *, count_if(NOT is_down) OVER (PARTITION BY market, asset ORDER BY price_date) AS run
    FROM flagged
)
SELECT market, asset, min(date_before) AS peak_date,
    first(price_before ORDER BY price_date)::DOUBLE AS peak_price,
    first(price_date ORDER BY price, price_date) AS trough_date, min(price)::DOUBLE AS trough_price,
    (trough_price / peak_price - 1) * 100 AS depth_pct,
    last(date_after ORDER BY price_date) AS recovery_date,
    (coalesce(recovery_date, max(price_date)) - peak_date)::INT AS n_days
FROM runs WHERE is_down GROUP BY market, asset, run
"""

CRYPTO_MARKET_INDEX = """
WITH quoted AS (
    SELECT * FROM crypto_daily WHERE open_price > 0 AND market_cap > 0
), days AS (
    SELECT q.price_date, count(*) AS n_coins, sum(q.market_cap::DOUBLE) AS total_cap,
        first(q.asset ORDER BY q.market_cap DESC, q.asset) AS top_asset,
        max(q.market_cap)::DOUBLE / total_cap * 100 AS top_share_pct, count(p.asset) AS n_members,
        sum(q.open_price::DOUBLE / p.open_price::DOUBLE * p.market_cap::DOUBLE)
            / sum(p.market_cap::DOUBLE) AS growth
    FROM quoted q LEFT JOIN quoted p ON p.asset = q.asset AND p.price_date = q.price_date - 1
    GROUP BY q.price_date
)
SELECT *, 100 * product(coalesce(growth, 1)) OVER (ORDER BY price_date) AS index_level FROM days
"""

SPLIT_ADJUSTED_PRICES = """
WITH nights AS (
    SELECT *, (open_price::DECIMAL(24, 2) * 100)::HUGEINT AS opened,
        (lag(close_price) OVER series::DECIMAL(24, 2) * 100)::HUGEINT AS closed
    FROM stock_daily WINDOW series AS (PARTITION BY asset ORDER BY price_date)
), ratios AS (
    SELECT *, greatest(opened, closed) AS hi, least(opened, closed) AS lo,
        CASE WHEN lo > 0 THEN (2 * hi + lo) // (2 * lo) END AS n,
        CASE WHEN asset NOT LIKE '^%' AND hi >= 100 AND n >= 2
            AND 100 * abs(hi - n * lo) <= 3 * n * lo
            THEN if(opened < closed, n::DOUBLE, 1 / n::DOUBLE) ELSE 1 END AS split_ratio
    FROM nights
), factors AS (
    SELECT *, coalesce(product(split_ratio) OVER (
        PARTITION BY asset ORDER BY price_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ), 1) AS factor
    FROM ratios
)
SELECT asset, price_date, split_ratio, factor,
    COLUMNS('^(open|high|low|close)_price$')::DOUBLE / factor, volume::DOUBLE * factor AS volume
FROM factors
"""
