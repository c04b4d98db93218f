"""Parsing of historical daily forecast vintages stored as CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import evaluate_once
from pricewright.functions.dates import parse_us_date, utc_midnight
from pricewright.functions.numbers import number_text
from pricewright.schemas import ARRIVAL_COLUMNS

_LINE_SCHEMA = (
    "issue_date string, target_date string, close_price string, malformed string"
)
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "malformed"}


def parse_forecast_lines(payloads: DataFrame) -> DataFrame:
    """Parse each non-empty CSV line after the header into a daily forecast row.

    Unparseable fields are null, and all fields are null unless the line has exactly three. The
    price remains a string so that it can be rounded from its exact decimal value.
    """
    fields = F.when(F.isnull("fields.malformed"), F.col("fields"))
    # Valid fields never contain commas, and a line with thousands would make the CSV parser fail.
    three_field_line = F.when(F.regexp_count("line", F.lit(",")) == 2, F.col("line"))
    lines = F.posexplode(F.split("body", r"\r?\n")).alias("line_no", "line")
    return (
        payloads.filter(F.col("source") == "csv")
        .select(*ARRIVAL_COLUMNS, "asset", lines)
        .filter((F.col("line_no") > 0) & (F.col("line") != ""))
        .withColumn(
            "fields",
            evaluate_once(F.from_csv(three_field_line, _LINE_SCHEMA, _CSV_OPTIONS)),
        )
        .withColumns(
            {
                "issued_at": utc_midnight(parse_us_date(fields["issue_date"])),
                "target_date": parse_us_date(fields["target_date"]),
                "close_price": number_text(fields["close_price"]),
                "change_pct": F.lit(None).cast("double"),
            }
        )
        .drop("fields")
    )
