"""Extract forecasts from valid pages as one typed row per hour, day, month or year.

Each page is first parsed into arrays of cell text. The arrays are then exploded, with `pos`
holding the row index.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import drop_first, drop_last, evaluate_once
from pricewright.functions.dates import (
    epoch_to_utc,
    parse_date_text,
    parse_month_text,
    parse_year_text,
    utc_date,
)
from pricewright.functions.json_text import (
    TIME_SERIES_SCHEMA,
    is_time_series,
    parse_strict_json,
)
from pricewright.functions.markup import (
    get_attribute,
    select_columns_by_header,
    element_texts,
    elements,
    find_first_element,
    table_grid,
)
from pricewright.functions.numbers import parse_money, parse_percent
from pricewright.functions.prices import BAND_PRICE_COLUMNS, repair_price_band
from pricewright.functions.scripts import extract_chart_data
from pricewright.operators.pages import PUBLICATION_KEY

# Headers of a band's three prices, and the blog widget's cell CSS classes in the same order.
_BAND_HEADERS = ("Minimum Price", "Average Price", "Maximum Price")
_WIDGET_CELLS = ("month-item", "min-item", "average-item", "max-item")

_ROW_KEY_COLUMNS = ("payload_id", "pos", *PUBLICATION_KEY)


@dataclass(frozen=True)
class BlogLayout:
    """Zero-based indices of the tables that hold each forecast horizon on a blog page."""

    daily: int = 0
    monthly: range = range(13, 24)
    yearly: int = 24


BLOG_LAYOUT = BlogLayout()
BLOG_PARTS = ("days", "widget", "months", "years")


def with_blog_cells(
    pages: DataFrame,
    parts: Collection[str] = BLOG_PARTS,
    layout: BlogLayout = BLOG_LAYOUT,
) -> DataFrame:
    """Add each requested part of a blog page as an array of rows, extracting tables only once."""
    table_specs = {
        "days": (range(layout.daily, layout.daily + 1), ("Date", "Price", "Change")),
        "months": (layout.monthly, ("Month", *_BAND_HEADERS)),
        "years": (range(layout.yearly, layout.yearly + 1), ("Year", *_BAND_HEADERS)),
    }
    if "widget" in parts:
        pages = _with_widget(pages)
    selected_specs = {name: spec for name, spec in table_specs.items() if name in parts}
    table_indices = [
        index for indices, _ in selected_specs.values() for index in indices
    ]
    grids = F.transform(
        elements("markup", "table"),
        lambda table, index: F.when(index.isin(table_indices), table_grid(table)),
    )
    rows_by_part = {
        name: _body_rows(F.slice("grids", indices.start + 1, len(indices)), headers)
        for name, (indices, headers) in selected_specs.items()
    }
    return (
        pages.withColumn("grids", evaluate_once(grids))
        .withColumns(rows_by_part)
        .drop("grids")
    )


def daily_forecasts(cells: DataFrame) -> DataFrame:
    """Parse a blog's `days`, deriving dates from the first row as later dates are often wrong."""
    parsed_columns = _evaluate_once(
        F.date_add(utc_date(parse_date_text("first_label")), "pos").alias(
            "target_date"
        ),
        parse_money(F.get("cells", 1)).alias("close_price"),
        parse_percent(F.get("cells", 2)).alias("change_pct"),
    )
    return _explode_rows(cells, F.col("days")).select(*_ROW_KEY_COLUMNS, parsed_columns)


def extract_active_year_bands(cells: DataFrame) -> DataFrame:
    """Extract the active year's monthly bands from a blog's `widget`, as published."""
    return _bands(
        _explode_rows(cells, F.col("widget")), parse_month_text(F.get("cells", 0))
    )


def extract_monthly_bands(cells: DataFrame) -> DataFrame:
    """Extract bands from a blog's `widget` followed by `months`, reordering mislabelled prices."""
    monthly_rows = _explode_rows(cells, F.concat("widget", "months"))
    return _bands(monthly_rows, parse_month_text(F.get("cells", 0))).withColumns(
        repair_price_band()
    )


def extract_yearly_bands(cells: DataFrame) -> DataFrame:
    """Extract a blog's `years` bands as published. The years have gaps, so each label is parsed."""
    return _bands(
        _explode_rows(cells, F.col("years")), parse_year_text(F.get("cells", 0))
    )


def blog_bands(cells: DataFrame) -> DataFrame:
    """Union a blog's monthly and yearly bands, tagged by `horizon`."""
    monthly_bands = extract_monthly_bands(cells).withColumn("horizon", F.lit("month"))
    return monthly_bands.unionByName(
        extract_yearly_bands(cells).withColumn("horizon", F.lit("year"))
    )


def extract_rating_bands(pages: DataFrame) -> DataFrame:
    """Extract a rating page's monthly and yearly bands, dated from each horizon's first label."""

    def build_horizon(name: str, header: str) -> Column:
        grids = F.filter("grids", lambda grid: F.array_contains(F.get(grid, 0), header))
        return F.struct(
            F.lit(name).alias("horizon"),
            _body_rows(grids, (header, *_BAND_HEADERS)).alias("found"),
        )

    grids = F.transform(drop_last(drop_first("tables")), table_grid)
    horizons = (
        pages.withColumn("tables", elements("markup", "table"))
        .select("payload_id", *PUBLICATION_KEY, evaluate_once(grids).alias("grids"))
        .distinct()
        .select(
            "*",
            F.inline(
                F.array(build_horizon("month", "Month"), build_horizon("year", "Year"))
            ),
        )
    )
    is_monthly = F.col("horizon") == "month"
    target_month = F.add_months(parse_month_text("first_label"), "pos")
    target_year = F.add_months(parse_year_text("first_label"), F.col("pos") * 12)
    target_date = F.when(is_monthly, target_month).otherwise(target_year)
    prices = (
        F.when(is_monthly, repaired).otherwise(F.col(name)).alias(name)
        for name, repaired in repair_price_band().items()
    )
    bands = _bands(_explode_rows(horizons, F.col("found")), target_date, "horizon")
    return bands.select(
        "payload_id", "horizon", "pos", *PUBLICATION_KEY, "target_date", *prices
    )


def with_chart(pages: DataFrame, chart_id: str = "price24") -> DataFrame:
    """Add `chart`, the [time, price] pairs of the chart's first series; null if parsing fails."""
    return (
        pages.withColumn("chart", evaluate_once(extract_chart_data("body", chart_id)))
        .withColumn(
            "chart", evaluate_once(parse_strict_json("chart", TIME_SERIES_SCHEMA))
        )
        .withColumn("chart", F.when(is_time_series(F.col("chart")), F.col("chart")))
    )


def extract_hourly_forecasts(charts: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode `chart` into one row per [time, price] pair, keeping `passthrough_columns`."""
    return charts.select("*", F.posexplode("chart").alias("pos", "pair")).select(
        *_ROW_KEY_COLUMNS,
        epoch_to_utc(F.get("pair", 0)).alias("target_time"),
        F.get("pair", 1).alias("price"),
        *passthrough_columns,
    )


def _body_rows(grids: Column, headers: Sequence[str]) -> Column:
    return F.flatten(
        F.transform(grids, lambda grid: select_columns_by_header(grid, headers))
    )


def _with_widget(pages: DataFrame) -> DataFrame:
    """Add the `widget` rows, dropping the final total and appending the active year to months."""

    def extract_cell_texts(row: Column) -> Column:
        return element_texts(
            F.array(*(find_first_element(row, "td", name) for name in _WIDGET_CELLS))
        )

    def append_year(cells: Column) -> Column:
        return F.array_prepend(
            drop_first(cells), F.concat(cells[0], F.lit(" "), "active_year")
        )

    active_tab = find_first_element(
        "markup", "figure", "prediction-table__prediction-tab-item", "active"
    )
    body = F.coalesce(
        find_first_element("markup", "tbody", "prediction-table__table-body"), F.lit("")
    )
    rows = F.transform(drop_last("widget"), extract_cell_texts)
    return (
        pages.withColumn(
            "active_year",
            evaluate_once(F.trim(get_attribute(active_tab, "data-prediction-tab"))),
        )
        .withColumn(
            "widget", evaluate_once(elements(body, "tr", "prediction-table__body-row"))
        )
        .withColumn("widget", evaluate_once(F.transform(rows, append_year)))
    )


def _explode_rows(pages: DataFrame, rows: Column) -> DataFrame:
    """Explode a page's rows into `pos` and `cells`; `first_label` is the first row's first cell."""
    return (
        pages.withColumn("rows", rows)
        .withColumn("first_label", F.get(F.get("rows", 0), 0))
        .select("*", F.posexplode("rows").alias("pos", "cells"))
    )


def _bands(df: DataFrame, target_date: Column, *passthrough_columns: str) -> DataFrame:
    prices = (
        parse_money(F.get("cells", index)).alias(name)
        for index, name in enumerate(BAND_PRICE_COLUMNS, 1)
    )
    return df.select(
        *_ROW_KEY_COLUMNS,
        *passthrough_columns,
        _evaluate_once(target_date.alias("target_date"), *prices),
    )


def _evaluate_once(*columns: Column) -> Column:
    """Like `evaluate_once` for multiple columns, so downstream checks do not re-parse them."""
    return F.inline(F.array(F.struct(*columns)))
