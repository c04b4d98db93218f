"""Date and timestamp parsing and conversion in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.columns import ColumnOrName, as_column

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400
_YEAR = r"(?!0000)\d{4}"

# Supported input formats, as (full-match regex, Spark datetime pattern) pairs.
_US_DATE_FORMAT = (rf"\d\d?/\d\d?/{_YEAR}", "M/d/yyyy")
_DATE_FORMATS = (
    (rf"{_YEAR}-\d\d-\d\d \d\d:\d\d:\d\d", "yyyy-MM-dd HH:mm:ss"),
    (rf"{_YEAR}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d:\d\d", "yyyy-MM-dd'T'HH:mm:ssXXX"),
    (rf"{_YEAR}-\d\d-\d\d", "yyyy-MM-dd"),
    _US_DATE_FORMAT,
    (rf"[A-Za-z]{{3}} \d\d?, {_YEAR}", "MMM d, yyyy"),
    (rf"[A-Za-z]{{4,9}} \d\d?, {_YEAR}", "MMMM d, yyyy"),
)
_MONTH_FORMATS = (
    (rf"[A-Za-z]{{3}} {_YEAR}", "MMM yyyy"),
    (rf"[A-Za-z]{{4,9}} {_YEAR}", "MMMM yyyy"),
)


def utc_date(instant: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: ColumnOrName) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(instant), "month")


def utc_hour(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def utc_midnight(day: ColumnOrName) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * _SECONDS_PER_DAY)


def epoch_to_utc(milliseconds: ColumnOrName) -> Column:
    return F.timestamp_millis(F.floor(milliseconds))


def format_utc(instant: ColumnOrName) -> Column:
    """The instant as `2024-03-05 09:30:00+00:00`, cut to whole seconds."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    timestamp_ntz = F.timestamp_add("SECOND", F.unix_seconds(instant), epoch)
    return F.date_format(timestamp_ntz, "yyyy-MM-dd HH:mm:ss'+00:00'")


def year_month(day: ColumnOrName) -> Column:
    return F.date_format(day, "yyyy-MM")


def next_local_date(instant: ColumnOrName, time_zone: str) -> Column:
    """Return the day after the timestamp's local date in `time_zone`."""
    return F.date_add(utc_date(F.from_utc_timestamp(instant, time_zone)), 1)


def parse_date_text(text: ColumnOrName) -> Column:
    """Parse a date string as a timestamp, defaulting the time to midnight and the zone to UTC."""
    return _parse_with_formats(text, *_DATE_FORMATS)


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict ISO format, such as `2024-03-05`."""
    return F.when(
        _matches_pattern(text, rf"{_YEAR}-\d\d-\d\d"), as_column(text).try_cast("date")
    )


def parse_us_date(text: ColumnOrName) -> Column:
    """Parse a valid date in month-first format, such as `3/5/2024`."""
    return utc_date(_parse_with_formats(text, _US_DATE_FORMAT))


def parse_month_text(text: ColumnOrName) -> Column:
    """Parse `March 2024` or `Mar 2024` as the first day of that month."""
    return utc_date(_parse_with_formats(text, *_MONTH_FORMATS))


def parse_year_text(text: ColumnOrName) -> Column:
    """Parse a four-digit year as January 1 of that year."""
    return F.when(_matches_pattern(text, _YEAR), as_column(text).try_cast("date"))


def _matches_pattern(text: ColumnOrName, regex: str) -> Column:
    return F.rlike(text, F.lit(rf"^{regex}\z"))


def _parse_with_formats(text: ColumnOrName, *formats: tuple[str, str]) -> Column:
    utc_text = F.concat(text, F.lit("Z"))
    candidates = []
    for regex, pattern in formats:
        if pattern.endswith("X"):
            instant = F.try_to_timestamp(text, F.lit(pattern))
        else:
            instant = F.try_to_timestamp(utc_text, F.lit(f"{pattern}X"))
        candidates.append(F.when(_matches_pattern(text, regex), instant))
    return F.coalesce(*candidates)
