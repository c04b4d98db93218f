"""DuckDB SQL reference queries for the lake jobs."""

from pricewright.plans import shared_sql as shared


def _merged(market: str, measures: str, incoming: str, order_by: str) -> str:
    return f"""
    WITH stored AS (SELECT * FROM {shared.CURRENT_LAKE_ROWS} WHERE market = '{market}')
    SELECT asset, price_date, year(price_date)::INT AS year, {measures}, false AS added FROM stored
    UNION ALL
    SELECT asset, price_date, year(price_date)::INT, {measures}, true
    FROM {incoming} ANTI JOIN stored USING (asset, price_date)
    QUALIFY row_number() OVER (PARTITION BY asset, price_date ORDER BY {order_by}) = 1
    """


CRYPTO_LAKE_MERGE = _merged(
    "crypto",
    shared.CRYPTO_MEASURES,
    shared.COMPLETE_POINTS,
    "(fetched_at, payload_id, pos) DESC",
)

STOCK_LAKE_MERGE = _merged(
    "stock",
    shared.STOCK_MEASURES,
    shared.COMPLETE_BARS,
    "(fetched_at, payload_id) DESC",
)

LAKE_LOAD_REPORT = f"""
WITH incoming AS (
    SELECT 'crypto' AS market, asset, price_date, 1 AS comes FROM {shared.COMPLETE_POINTS}
    UNION SELECT 'stock', asset, price_date, 1 FROM {shared.COMPLETE_BARS}
)
SELECT market, year(price_date)::INT AS year, count(comes) AS rows_incoming,
    count(*) - count(file_id) AS rows_added, count(*) AS rows_total
FROM incoming FULL JOIN {shared.CURRENT_LAKE_ROWS} USING (market, asset, price_date)
GROUP BY 1, 2 HAVING rows_incoming > 0
"""

LAKE_YEAR_READ = f"""
SELECT market, asset, price_date, open_price,
    if(market = 'stock', high_price, NULL) AS high_price,
    if(market = 'stock', low_price, NULL) AS low_price,
    if(market = 'stock', close_price, NULL) AS close_price,
    if(market = 'stock', adj_close_price, NULL) AS adj_close_price,
    volume, if(market = 'crypto', market_cap, NULL) AS market_cap
FROM {shared.DATED_LAKE_ROWS} WHERE is_complete AND folder_year IN (2024, 2025, 2026)
QUALIFY row_number() OVER (
    PARTITION BY market, asset, price_date ORDER BY file_id DESC, row_no DESC
) = 1
"""

LAKE_COMPACTION = f"""
WITH old_folders AS (
    SELECT market, folder_year AS year, count(DISTINCT file_id) AS n_files, count(*) AS n_before
    FROM {shared.DATED_LAKE_ROWS} GROUP BY 1, 2
), new_folders AS (
    SELECT market, year(price_date)::INT AS year, count(*) AS n_after,
        count(*) FILTER (folder_year <> year(price_date)) AS n_moved
    FROM {shared.CURRENT_LAKE_ROWS} GROUP BY 1, 2
)
SELECT market, year, coalesce(n_files, 0) AS files_before, coalesce(n_before, 0) AS rows_before,
    coalesce(n_after, 0) AS rows_after, coalesce(n_moved, 0) AS rows_moved_in
FROM old_folders FULL JOIN new_folders USING (market, year)
"""

LAKE_ROW_VALIDATION = f"""
SELECT file_id, row_no, NOT is_complete AS missing_value,
    len(list_filter(
        list_zip(
            measures,
            if(market = 'crypto', [1e10, 1e20, 1e20], [1e18, 1e18, 1e18, 1e18, 1e18, 1e28])
        ),
        lambda pair: NOT isnan(pair[1]) AND abs(pair[1]) >= pair[2]
    )) > 0 AS overflow,
    coalesce(length(asset) > 50, false) AS long_asset,
    asset IS NOT NULL AND price_date IS NOT NULL
        AND count(*) OVER (PARTITION BY market, asset, price_date) > 1 AS repeated_key,
    NOT (missing_value OR overflow OR long_asset OR repeated_key) AS valid
FROM {shared.DATED_LAKE_ROWS}
"""

LAKE_TABLE_RECONCILIATION = f"""
WITH sides AS (
    SELECT asset, price_date, file_id, id,
        abs(l.open_price - t.open_price) > 1e-9 * abs(t.open_price)
            OR abs(l.volume - t.volume) > 1e-9 * abs(t.volume)
            OR abs(l.market_cap - t.market_cap) > 1e-9 * abs(t.market_cap) AS differs
    FROM (SELECT * FROM {shared.CURRENT_LAKE_ROWS} WHERE market = 'crypto') l
    FULL JOIN crypto_daily t USING (asset, price_date)
)
SELECT asset, year(price_date)::INT AS year,
    count(*) FILTER (id IS NULL) AS lake_only, count(*) FILTER (file_id IS NULL) AS table_only,
    count(*) FILTER (differs) AS n_different, count(*) FILTER (NOT differs) AS n_same
FROM sides GROUP BY 1, 2
"""
