"""Subqueries shared by the DuckDB queries of several jobs. They assume a UTC session time zone."""


def parse_iso_date(expr: str) -> str:
    matches_format = rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d')"
    return f"CASE WHEN {matches_format} THEN try_cast({expr} AS DATE) END"


def numeric_text_or_null(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)') THEN {expr} END"


def percent_change(start: str, end: str) -> str:
    return f"(({end})::DOUBLE - ({start})::DOUBLE) / nullif(({start})::DOUBLE, 0) * 100"


TRADE_TOTALS = """
    count(*) AS cnt, sum(amount) AS sum_amount,
    sum(price * amount) / nullif(sum(amount), 0) AS avg_price
"""

WATCHLIST_ENTRIES = """(
    SELECT DISTINCT list_id, market, trim(entry, ' ') AS symbol
    FROM (
        SELECT list_id, market, unnest(string_split(content, ',')) AS entry
        FROM watchlists WHERE layout = 'text'
        UNION ALL
        SELECT list_id, market, item ->> '$'
        FROM (
            SELECT list_id, market, unnest(try_cast(content AS JSON) -> '$.stocks[*]') AS item
            FROM watchlists WHERE layout = 'json'
        )
        WHERE json_type(item) = 'VARCHAR'
    )
    WHERE trim(entry, ' ') <> ''
)"""

WATCHED_STOCKS = f"(SELECT symbol FROM {WATCHLIST_ENTRIES} WHERE market = 'stock')"

CHART_RESPONSES = """(
    SELECT payload_id, asset_id, fetched_at, coalesce(ticker, upper(asset_id)) AS asset,
        doc -> '$.prices[*]' AS prices,
        doc -> '$.total_volumes[*]' AS volumes,
        doc -> '$.market_caps[*]' AS caps,
        CASE
            WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN json_type(doc, ['$.prices', '$.total_volumes', '$.market_caps'])
                IS DISTINCT FROM ['ARRAY', 'ARRAY', 'ARRAY'] THEN 'unreadable'
            WHEN len(list_filter(prices || volumes || caps, lambda pair: NOT coalesce(
                json_array_length(pair) = 2
                AND json_type(pair, '$[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                AND json_type(pair, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false
            ))) > 0 THEN 'unreadable'
            WHEN (doc ->> '$.prices[*][0]') <> (doc ->> '$.total_volumes[*][0]')
                OR (doc ->> '$.prices[*][0]') <> (doc ->> '$.market_caps[*][0]') THEN 'misaligned'
            WHEN len(prices) = 0 THEN 'empty'
            ELSE 'ok'
        END AS status
    FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS doc FROM price_payloads)
    LEFT JOIN coin_symbols ON coin_id = asset_id
    WHERE source = 'chart'
)"""

ALL_POINTS = f"""(
    SELECT payload_id, asset_id, fetched_at, asset, (place - 1)::INT AS pos,
        place = n_points AS is_live,
        epoch_ms(try_cast(price ->> 0 AS BIGINT)) AS point_time,
        point_time::DATE AS price_date,
        try_cast(price ->> 1 AS DOUBLE) AS open_price,
        try_cast(traded ->> 1 AS DOUBLE) AS volume,
        try_cast(cap ->> 1 AS DOUBLE) AS market_cap
    FROM (
        SELECT payload_id, asset_id, fetched_at, asset, len(prices) AS n_points,
            generate_subscripts(prices, 1) AS place,
            unnest(prices) AS price, unnest(volumes) AS traded, unnest(caps) AS cap
        FROM {CHART_RESPONSES} WHERE status = 'ok'
    )
)"""

DAILY_POINTS = f"(SELECT * FROM {ALL_POINTS} WHERE NOT is_live)"

COMPLETE_POINTS = f"""(
    SELECT * FROM {DAILY_POINTS} WHERE open_price + volume + market_cap IS NOT NULL
)"""

BAR_RESPONSES = """(
    SELECT payload_id, asset_id, fetched_at,
        doc -> '$."Time Series (Daily)"' AS series,
        list_filter(
            [doc -> 'Information', doc -> 'Note'],
            lambda member: json_type(member) = 'VARCHAR' AND (member ->> '$') <> ''
        )[1] ->> '$' AS message,
        CASE
            WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN len(json_keys(series)) > 0 THEN 'ok'
            WHEN message ILIKE '%standard api rate limit is 25 requests per day%' THEN 'daily_limit'
            WHEN message IS NOT NULL THEN 'throttled'
            ELSE 'missing'
        END AS status
    FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS doc FROM price_payloads)
    WHERE source = 'bars'
)"""

RAW_BARS = f"""(
    SELECT payload_id, fetched_at, asset_id AS asset, {parse_iso_date("day")} AS price_date,
        {numeric_text_or_null("(bar ->> '/1. open')")} AS open_price,
        {numeric_text_or_null("(bar ->> '/2. high')")} AS high_price,
        {numeric_text_or_null("(bar ->> '/3. low')")} AS low_price,
        {numeric_text_or_null("(bar ->> '/4. close')")} AS close_price,
        close_price AS adj_close_price,
        {numeric_text_or_null("(bar ->> '/5. volume')")} AS volume
    FROM (
        SELECT payload_id, fetched_at, asset_id,
            unnest(json_keys(series)) AS day, unnest(series -> '$.*') AS bar
        FROM {BAR_RESPONSES} WHERE status = 'ok'
    )
)"""

BARS = f"""(
    SELECT payload_id, fetched_at, price_date, asset, COLUMNS('_price$|^volume$')::DOUBLE
    FROM {RAW_BARS} WHERE price_date IS NOT NULL
)"""

COMPLETE_BARS = f"""(
    SELECT * FROM {BARS}
    WHERE open_price + high_price + low_price + close_price + volume IS NOT NULL
)"""

DATED_LAKE_ROWS = f"""(
    SELECT *,
        if(date_text IS NULL, legacy_ts::DATE, {parse_iso_date("date_text")}) AS price_date,
        if(
            market = 'crypto',
            [open_price, volume, market_cap],
            [open_price, high_price, low_price, close_price, adj_close_price, volume]
        ) AS measures,
        asset IS NOT NULL AND price_date IS NOT NULL
            AND len(list_filter(measures, lambda m: m IS NULL OR isnan(m))) = 0 AS is_complete
    FROM lake_rows WHERE market IN ('crypto', 'stock')
)"""

CURRENT_LAKE_ROWS = f"""(
    SELECT * FROM {DATED_LAKE_ROWS} WHERE is_complete
    QUALIFY row_number() OVER (
        PARTITION BY market, asset, price_date ORDER BY file_id DESC, row_no DESC
    ) = 1
)"""

CRYPTO_MEASURES = "open_price, volume, market_cap"
STOCK_MEASURES = (
    "open_price, high_price, low_price, close_price, adj_close_price, volume"
)
