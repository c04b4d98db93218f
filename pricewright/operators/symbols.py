"""Watchlists and the mapping from a provider's coin ids to tickers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.json_text import parse_strict_json, string_value
from pricewright.schemas import CRYPTO, Market


def parse_watchlist_entries(watchlists: DataFrame) -> DataFrame:
    """Return one row per watchlist and distinct trimmed entry, skipping unparseable watchlists."""
    entries = F.when(
        F.col("layout") == "json", F.transform(_parse_stocks(), string_value)
    ).when(F.col("layout") == "text", F.split("content", ","))
    symbols = F.array_distinct(F.transform(entries, lambda entry: F.trim(entry)))
    exploded = watchlists.select(
        "list_id", "market", F.explode(symbols).alias("symbol")
    )
    return exploded.filter(F.col("symbol") != "")


def find_invalid_watchlists(watchlists: DataFrame) -> DataFrame:
    """Return the JSON watchlists without a valid `stocks` array, with rejection `reasons`."""
    invalid = watchlists.filter((F.col("layout") == "json") & F.isnull(_parse_stocks()))
    return invalid.select("list_id", F.lit(["no_stock_list"]).alias("reasons"))


def create_watchlist(spark: SparkSession, assets: Sequence[str]) -> DataFrame:
    """Create a deduplicated watchlist from the given asset names."""
    names = F.lit(sorted(set(assets))).cast("array<string>")
    return spark.range(1).select(F.explode(names).alias("asset"))


def get_watched_symbols(watchlists: DataFrame, market: Market) -> DataFrame:
    """Return the distinct symbols in a market's watchlists."""
    entries = parse_watchlist_entries(watchlists.filter(F.col("market") == market.name))
    return entries.select(F.col("symbol").alias("asset")).distinct()


def filter_by_watchlist(prices: DataFrame, watchlist: DataFrame) -> DataFrame:
    return prices.join(watchlist, "asset", "left_semi")


def with_ticker(
    df: DataFrame, coin_symbols: DataFrame, id_column: str = "asset_id"
) -> DataFrame:
    """Add `asset`: the coin's ticker from `coin_symbols`, falling back to its uppercased id.

    The lookup is a stored table, so Spark knows its size and broadcasts it unless it is large.
    """
    tickers = coin_symbols.select(F.col("coin_id").alias(id_column), "ticker")
    asset = F.coalesce("ticker", F.upper(id_column)).alias("asset")
    return df.join(tickers, id_column, "left").select(*df.columns, asset)


def get_watched_coins(watchlists: DataFrame, coin_symbols: DataFrame) -> DataFrame:
    """Return each distinct `coin_id` in the crypto watchlists with its `asset` ticker."""
    coins = get_watched_symbols(watchlists, CRYPTO).withColumnRenamed(
        "asset", "coin_id"
    )
    return with_ticker(coins, coin_symbols, id_column="coin_id")


def _parse_stocks() -> Column:
    return parse_strict_json("content", "struct<stocks: array<variant>>")["stocks"]
