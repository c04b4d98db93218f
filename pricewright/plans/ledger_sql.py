"""DuckDB SQL reference queries for the ledger reports."""

from pricewright.plans.shared_sql import TRADE_TOTALS, percent_change

_BUYS_AND_SELLS = """(
    SELECT *, lower(trim(txn_type, ' ')) AS side, if(side = 'buy', amount, -amount) AS signed_amount
    FROM ledger_trades WHERE side IN ('buy', 'sell')
)"""

LEDGER_MONTHLY_SUMMARY = f"""
SELECT strftime(ts, '%Y-%m') AS month, lower(trim(txn_type, ' ')) AS txn_type, {TRADE_TOTALS}
FROM ledger_trades WHERE ts BETWEEN '2023-12-01 00:00:00+00' AND '2024-04-30 00:00:00+00'
GROUP BY 1, 2 ORDER BY 1, 2
"""

LEDGER_RUNNING_POSITION = f"""
SELECT id, asset, row_number() OVER so_far AS seq, sum(signed_amount) OVER so_far AS units,
    sum(signed_amount * price + fee) OVER so_far AS net_paid
FROM {_BUYS_AND_SELLS} WINDOW so_far AS (PARTITION BY asset ORDER BY ts, id)
"""

LEDGER_DAILY_VALUATION = f"""
WITH positions AS (
    SELECT DISTINCT asset, ts, sum(signed_amount) OVER so_far AS units,
        sum(signed_amount * price + fee) OVER so_far AS net_paid
    FROM {_BUYS_AND_SELLS} WINDOW so_far AS (PARTITION BY asset ORDER BY ts)
)
SELECT c.asset, price_date, units, net_paid, units * open_price::DOUBLE AS market_value,
    market_value - net_paid AS profit
FROM crypto_daily c ASOF JOIN positions p ON c.asset = p.asset AND price_date::TIMESTAMPTZ > ts
"""

LEDGER_TRADE_VS_MARKET = f"""
SELECT t.id, t.asset, price_date, c.open_price::DOUBLE AS open_price,
    {percent_change("c.open_price", "price")} AS premium_pct
FROM ledger_trades t ASOF LEFT JOIN crypto_daily c ON t.asset = c.asset AND ts::DATE >= price_date
"""

LEDGER_BY_SENTIMENT = f"""
SELECT asset, sentiment, txn_type, {TRADE_TOTALS}
FROM (
    SELECT t.asset, lower(trim(sentiment, ' ')) AS sentiment,
        lower(trim(txn_type, ' ')) AS txn_type, amount, t.price
    FROM ledger_trades t ASOF LEFT JOIN market_snapshot s ON t.asset = s.asset AND ts >= issued_at
)
GROUP BY asset, sentiment, txn_type
"""
