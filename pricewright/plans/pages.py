"""Per-page data extraction from fetched forecast pages. Redelivered pages are deduplicated."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators import page_forecasts, pages
from pricewright.operators.increments import flag_new_publications, marks
from pricewright.schemas import FORECAST_PAYLOADS, MARKET_SNAPSHOT
from pricewright.sources.inputs import read_table


def page_issue_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's post date, report errors for invalid pages and flag new publications."""
    dated_pages = pages.extract_post_dates(
        _read_payloads(spark, data_dir), *pages.SITES
    )
    issue_dates = dated_pages.select(
        "payload_id", "asset", "issued_at", "error"
    ).distinct()
    snapshots = read_table(spark, data_dir, MARKET_SNAPSHOT)
    return flag_new_publications(issue_dates, marks(snapshots, "issued_at"))


def page_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the tables of all pages into cells labelled with their headers."""
    tables = pages.extract_tables(
        pages.get_site_pages(_read_payloads(spark, data_dir), *pages.SITES)
    )
    return pages.extract_table_cells(tables)


def page_metric_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract metric names and raw text values from both sites' pages."""
    return pages.extract_metric_pairs(
        pages.get_site_pages(_read_payloads(spark, data_dir), *pages.SITES)
    )


def page_market_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each page into one typed row of 16 market metrics."""
    return pages.extract_market_snapshots(
        _read_valid_pages(spark, data_dir, *pages.SITES)
    )


def page_hourly_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 24-hour forecast from each rating page's chart script."""
    charts = page_forecasts.with_chart(_read_valid_pages(spark, data_dir, "rating"))
    return page_forecasts.extract_hourly_forecasts(_deduplicate_pages(charts, "chart"))


def page_daily_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each blog page's 30-day forecast, deriving its dates from the start date."""
    return page_forecasts.daily_forecasts(_read_blog_cells(spark, data_dir, "days"))


def page_active_year_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the monthly bands from each blog page's widget without correcting their labels."""
    return page_forecasts.extract_active_year_bands(
        _read_blog_cells(spark, data_dir, "widget")
    )


def page_monthly_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each blog page's monthly price bands, correcting mislabelled bands."""
    return page_forecasts.extract_monthly_bands(
        _read_blog_cells(spark, data_dir, "widget", "months")
    )


def page_yearly_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each blog page's yearly price bands as published."""
    return page_forecasts.extract_yearly_bands(
        _read_blog_cells(spark, data_dir, "years")
    )


def rating_page_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each rating page's monthly and yearly bands, reconstructing their dates."""
    return page_forecasts.extract_rating_bands(
        _read_valid_pages(spark, data_dir, "rating")
    )


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FORECAST_PAYLOADS)


def _read_valid_pages(spark: SparkSession, data_dir: str, *sites: str) -> DataFrame:
    return pages.filter_valid_pages(
        pages.get_dated_pages(_read_payloads(spark, data_dir), *sites)
    )


def _read_blog_cells(spark: SparkSession, data_dir: str, *parts: str) -> DataFrame:
    return _deduplicate_pages(
        page_forecasts.with_blog_cells(
            _read_valid_pages(spark, data_dir, "blog"), parts
        ),
        *parts
    )


def _deduplicate_pages(parsed: DataFrame, *content: str) -> DataFrame:
    return parsed.select("payload_id", *pages.PUBLICATION_KEY, *content).distinct()
