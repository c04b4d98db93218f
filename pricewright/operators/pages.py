"""Extract post dates, tables and market metrics from fetched forecast pages.

The payload's `source` identifies the layout: 'blog' or 'rating'. Each page is parsed in the task
that reads it. Deduplication shuffles only the parsed output.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions import numbers
from pricewright.functions.columns import (
    drop_first,
    drop_last,
    as_column,
    is_http_failure,
    evaluate_once,
)
from pricewright.functions.dates import parse_date_text
from pricewright.functions.markup import (
    element_text,
    element_texts,
    elements,
    find_first_element,
    has_element,
    table_grid,
    strip_hidden_content,
)
from pricewright.operators.dedupe import keep_first
from pricewright.operators.skew import broadcast_if_small, repartition_by_key
from pricewright.schemas import ARRIVAL_COLUMNS

SITES = ("blog", "rating")
PUBLICATION_KEY = ("asset", "issued_at")

# Snapshot column -> (suffix of the metric's label, parser for its value).
METRICS = {
    "price": ("Price", numbers.parse_money),
    "change_24h_pct": ("Price Change 24h", numbers.parse_percent),
    "change_7d_pct": ("Price Change 7d", numbers.parse_percent),
    "market_cap": ("Market cap", numbers.parse_money),
    "circulating_supply": ("Circulating Supply", numbers.parse_digits),
    "volume": ("Trading Volume", numbers.parse_money),
    "all_time_high": ("All time high", numbers.parse_money),
    "all_time_low": ("All time low", numbers.parse_money),
    "price_pred_7d": ("Price Prediction 7d", numbers.parse_first_number),
    "fear_greed": ("Fear-Greed Index", numbers.parse_digits),
    "sentiment": ("Sentiment", as_column),
    "volatility_pct": ("Volatility", numbers.parse_percent),
    "green_days_pct": ("Green Days", numbers.parse_bracket_percent),
    "sma_50d": ("50-Day SMA", numbers.parse_money),
    "sma_200d": ("200-Day SMA", numbers.parse_money),
    "rsi_14d": ("14-Day RSI", numbers.parse_number),
}


def get_site_pages(payloads: DataFrame, *sites: str) -> DataFrame:
    """Filter payloads to `sites` and add the visible `markup` for successful fetches."""
    markup = F.when(~is_http_failure(), strip_hidden_content("body"))
    return payloads.filter(F.col("source").isin(*sites)).withColumn(
        "markup", evaluate_once(markup)
    )


def get_dated_pages(payloads: DataFrame, *sites: str) -> DataFrame:
    """Return the pages from `sites`, each with either its post date `issued_at` or an `error`."""
    return _with_issue_date(get_site_pages(payloads, *sites))


def extract_post_dates(payloads: DataFrame, *sites: str) -> DataFrame:
    """Like `get_dated_pages`, but drop the content and parse past the first table only if needed."""
    body_prefix = F.left("body", F.instr("body", "<table") + len("<table"))
    is_prefix_sufficient = has_element("top", "table") & ~F.endswith(
        "top", _post_date_element("top")
    )
    markup = F.when(is_prefix_sufficient, F.col("top")).when(
        ~is_http_failure(), strip_hidden_content("body")
    )
    pages = payloads.filter(F.col("source").isin(*sites))
    pages_with_markup = pages.withColumn(
        "top", evaluate_once(strip_hidden_content(body_prefix))
    ).withColumn("markup", evaluate_once(markup))
    return _with_issue_date(pages_with_markup).drop("body", "top", "markup")


def filter_valid_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(F.isnull("error"))


def get_failed_pages(pages: DataFrame) -> DataFrame:
    """Return the pages that failed validation, with their error in `reasons`."""
    failed = pages.filter(F.isnotnull("error"))
    return failed.select(
        *ARRIVAL_COLUMNS, "source", "asset", F.array("error").alias("reasons")
    )


def keep_first_fetches(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by publication key, keeping the earliest fetch."""
    return keep_first(pages, PUBLICATION_KEY, ARRIVAL_COLUMNS)


def get_selected_pages(
    payloads: DataFrame, selected_pages: DataFrame, site: str
) -> DataFrame:
    """Apply `get_site_pages` to the selected dated pages, repartitioned by `payload_id`.

    New pages are concentrated in a few files, so only a few tasks would parse them otherwise.
    """
    issue_dates = broadcast_if_small(selected_pages.select("payload_id", "issued_at"))
    return get_site_pages(
        repartition_by_key(payloads.join(issue_dates, "payload_id"), "payload_id"), site
    )


def deduplicate_parsed_pages(parsed: DataFrame) -> DataFrame:
    """Drop raw content from parsed `get_selected_pages` output and deduplicate by `payload_id`."""
    return parsed.drop("body", "markup").dropDuplicates(["payload_id"])


def extract_tables(pages: DataFrame) -> DataFrame:
    """Return one text `grid` per table, skipping a rating page's last table, a duplicate."""
    unique_tables = F.when(_is_rating(), drop_last("tables")).otherwise(F.col("tables"))
    return (
        pages.withColumn("tables", elements("markup", "table"))
        .select(
            "payload_id",
            "source",
            evaluate_once(F.transform(unique_tables, table_grid)).alias("grids"),
        )
        .distinct()
        .select(
            "payload_id", "source", F.posexplode("grids").alias("table_idx", "grid")
        )
    )


def extract_table_cells(tables: DataFrame) -> DataFrame:
    """Return one row per body cell with its header. A rating page's first table has no header."""
    has_header = ~(_is_rating() & (F.col("table_idx") == 0))
    body = F.when(has_header, drop_first("grid")).otherwise(F.col("grid"))
    return (
        tables.withColumn("header", F.when(has_header, F.get("grid", 0)))
        .select("*", F.posexplode(body).alias("row_idx", "cells"))
        .select("*", F.posexplode("cells").alias("col_idx", "text"))
        .withColumn("name", F.get("header", "col_idx"))
        .select("payload_id", "table_idx", "row_idx", "col_idx", "name", "text")
    )


def extract_metric_pairs(pages: DataFrame) -> DataFrame:
    """Extract each page's metric names and raw values, numbered in page order."""
    parsed = pages.select(
        "payload_id", evaluate_once(_metric_texts()).alias("pairs")
    ).distinct()
    pairs = parsed.select("payload_id", F.posexplode("pairs").alias("pos", "pair"))
    return pairs.select(
        "payload_id",
        "pos",
        F.get("pair", 0).alias("name"),
        F.get("pair", 1).alias("value"),
    )


def with_metrics(
    pages: DataFrame, metric_names: Collection[str] = tuple(METRICS)
) -> DataFrame:
    """Add a typed column for each requested metric, using the first pair with a matching label."""

    def find_metric_value(suffix: Column) -> Column:
        matches = F.filter("pairs", lambda pair: F.endswith(F.get(pair, 0), suffix))
        return F.get(F.get(matches, 0), 1)

    suffixes = F.lit([f" {METRICS[name][0]}" for name in metric_names])
    parsed_columns = {
        name: METRICS[name][1](F.get("texts", index))
        for index, name in enumerate(metric_names)
    }
    return (
        pages.withColumn("pairs", evaluate_once(_metric_texts()))
        .withColumn("texts", evaluate_once(F.transform(suffixes, find_metric_value)))
        .withColumns(parsed_columns)
        .drop("pairs", "texts")
    )


def extract_market_snapshots(pages: DataFrame) -> DataFrame:
    """Return one row per page with all metrics as typed columns."""
    return (
        with_metrics(pages).select("payload_id", *PUBLICATION_KEY, *METRICS).distinct()
    )


def _post_date_element(markup: str) -> Column:
    return find_first_element(markup, "span", "post-date")


def _with_issue_date(pages: DataFrame) -> DataFrame:
    error = (
        F.when(is_http_failure(), "http_error")
        .when(F.isnull("post_date"), "no_date")
        .when(F.isnull("issued_at"), "bad_date")
        .when(~has_element("markup", "table"), "no_tables")
    )
    return (
        pages.withColumn(
            "post_date", evaluate_once(element_text(_post_date_element("markup")))
        )
        .withColumn("issued_at", parse_date_text("post_date"))
        .withColumn("error", evaluate_once(error))
        .withColumn("issued_at", F.when(F.isnull("error"), F.col("issued_at")))
        .drop("post_date")
    )


def _is_rating() -> Column:
    return F.col("source") == "rating"


def _metric_texts() -> Column:
    """Extract [name, value] pairs from a blog's overview blocks or a rating page's first table."""
    overview_pairs = F.transform(
        elements("markup", "div", "overview-table__item"),
        lambda block: F.array(
            find_first_element(block, "div", "overview-table__item-name"),
            find_first_element(block, "div", "overview-table__item-value"),
        ),
    )
    table_pairs = F.transform(
        elements(find_first_element("markup", "table"), "tr"),
        lambda row: elements(row, "t[dh]"),
    )
    return F.transform(
        F.when(_is_rating(), table_pairs).otherwise(overview_pairs), element_texts
    )
