"""DuckDB SQL reference query for the price model's training table."""


def _feature_sql(k: int) -> str:
    early_mean = f"list_sum(x[1:{k}]) / {k}"
    late_mean = f"list_sum(x[11:{10 + k}]) / {k}"
    ratio = f"13 * (abs({late_mean} - {early_mean}) + abs({late_mean})) / (80 * (mean_square + 0.1))"
    return f"ln(nullif({ratio}, 0)) / ln({k + 1}) AS f{k}"


FRACTAL_FEATURES = f"""
SELECT asset, price_date, label, is_test, {", ".join(map(_feature_sql, range(1, 11)))}
FROM (
    SELECT asset, price_date, open_price::DOUBLE AS label,
        row_number() OVER (PARTITION BY asset ORDER BY price_date DESC) <= 40 AS is_test,
        list(open_price::DOUBLE) OVER earlier AS x,
        avg(open_price::DOUBLE ** 2) OVER earlier AS mean_square
    FROM crypto_daily
    WINDOW earlier AS (
        PARTITION BY asset ORDER BY price_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING
    )
)
WHERE len(x) = 14
"""
