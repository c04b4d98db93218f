"""Parse trade worksheets stored as CSV text, one full snapshot per asset and fetch.

Spark's CSV reader skips empty lines and tolerates malformed quotes. Trades are identified only by
position, so each file is validated as a whole and parsed with regexes that do neither.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.columns import drop_first, evaluate_once
from pricewright.functions.numbers import parse_scientific
from pricewright.operators.constraints import validate_rows
from pricewright.operators.ledger import parse_sheet_entries
from pricewright.operators.ordered import with_previous
from pricewright.operators.skew import (
    broadcast_if_small,
    join_lookup,
    repartition_by_key,
)
from pricewright.schemas import LEDGER_TRADES

FILE_ORDER = ("fetched_at", "file_id")

# Output column name -> CSV header. All headers except the note are required.
_HEADERS = {
    "date_text": "Date",
    "txn_type": "type",
    "amount": "amount",
    "price": "price",
    "fee": "fee",
    "note": "note",
}
_NUMERIC_COLUMNS = ("amount", "price", "fee")
_TRADE_COLUMNS = ("ts", "txn_type", *_NUMERIC_COLUMNS)

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_CSV_PATTERN = rf"\A{_FIELD_PATTERN}(?:(?:,|\r?\n){_FIELD_PATTERN})*+\z"


def validate_files(files: DataFrame) -> DataFrame:
    """Return one result per file, with `error` set unless it is CSV with the required headers."""
    required_headers = F.lit(
        [header for name, header in _HEADERS.items() if name != "note"]
    )
    error = (
        F.when(F.isnull("body"), "no_body")
        .when(~_body_without_bom().rlike(_CSV_PATTERN), "not_csv")
        .when(
            F.size(F.array_except(required_headers, _parse_header())) > 0,
            "missing_column",
        )
    )
    return files.select(
        "asset", *FILE_ORDER, evaluate_once(error).alias("error")
    ).distinct()


def get_latest_valid_files(validation_results: DataFrame) -> DataFrame:
    latest_file = F.max(F.struct(*FILE_ORDER)).alias("newest")
    return (
        validation_results.filter(F.isnull("error")).groupBy("asset").agg(latest_file)
    )


def get_failed_files(validation_results: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their `reasons`."""
    failed = validation_results.filter(F.isnotnull("error"))
    return failed.select("asset", *FILE_ORDER, F.array("error").alias("reasons"))


def get_unsuperseded_failures(validation_results: DataFrame) -> DataFrame:
    """Return the failed files that have no later valid file for the same asset."""
    is_superseded = F.struct(*FILE_ORDER) < F.col("newest")
    failed = join_lookup(
        get_failed_files(validation_results),
        get_latest_valid_files(validation_results),
        ["asset"],
        ["file_id"],
    )
    return failed.filter(F.isnull("newest") | ~is_superseded).drop("newest")


def parse_sheet_rows(files: DataFrame, selected_files: DataFrame) -> DataFrame:
    """Parse the selected valid files into one typed row per record. The header counts as row 1."""
    files_to_parse = files.join(
        broadcast_if_small(selected_files.select("file_id")), "file_id", "left_semi"
    )
    column_indices = F.transform(
        F.lit(list(_HEADERS.values())),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    records = drop_first(
        F.regexp_extract_all(_body_without_bom(), F.lit(_RECORD_PATTERN), 1)
    )

    def parse_cell(index: int, name: str) -> Column:
        text = F.nullif(_unquote(F.get("fields", F.col("places")[index])), F.lit(""))
        return (parse_scientific(text) if name in _NUMERIC_COLUMNS else text).alias(
            name
        )

    return (
        repartition_by_key(files_to_parse, "file_id")
        .distinct()
        .withColumn("header", evaluate_once(_parse_header()))
        .withColumn("places", evaluate_once(column_indices))
        .select(
            "asset", "file_id", "places", F.posexplode(records).alias("pos", "record")
        )
        .withColumn("fields", evaluate_once(_fields(F.col("record"))))
        .select(
            "asset",
            (F.col("pos") + 2).cast("bigint").alias("row_no"),
            *(parse_cell(index, name) for index, name in enumerate(_HEADERS)),
            "file_id",
        )
    )


def diff_file_versions(files: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Compare the trades in each valid file with the previous valid file for the same asset.

    Each trade counts +1 for its own file and -1 for the next. Summing by trade and position finds
    changed positions; summing again by trade alone finds additions and removals.
    """
    valid_files = validation_results.filter(F.isnull("error"))
    version_pairs = with_previous(valid_files, ["asset"], FILE_ORDER, []).filter(
        F.isnotnull("previous")
    )
    version_pairs = version_pairs.select(
        "file_id", "asset", F.col("previous.file_id").alias("prev_file_id")
    )
    signed_file_ids = F.explode(
        F.create_map(F.lit(1), "file_id", F.lit(-1), "prev_file_id")
    )
    valid_trades, _ = validate_rows(
        parse_sheet_entries(parse_sheet_rows(files, valid_files)), LEDGER_TRADES
    )
    pos = F.row_number().over(Window.partitionBy("file_id").orderBy("row_no")) - 1
    trades = valid_trades.select(
        F.col("file_id").alias("read"), pos.cast("bigint").alias("pos"), *_TRADE_COLUMNS
    )

    sign = F.when(F.isnull("pos"), 0).otherwise(F.col("sign"))
    net = F.col("net")
    return (
        version_pairs.select("*", signed_file_ids.alias("sign", "read"))
        .join(trades, "read", "left")
        .repartition("file_id")
        .groupBy(*version_pairs.columns, *_TRADE_COLUMNS, "pos")
        .agg(F.sum(sign).alias("net"), F.count_if(sign > 0).alias("n_trades"))
        .groupBy(*version_pairs.columns, *_TRADE_COLUMNS)
        .agg(
            F.sum("n_trades").alias("n_trades"),
            F.sum(net).alias("net"),
            F.min(F.when(net < 0, F.col("pos"))).alias("pos"),
        )
        .groupBy(*version_pairs.columns)
        .agg(
            F.sum("n_trades").alias("n_trades"),
            F.sum(F.greatest(net, F.lit(0))).alias("n_added"),
            F.sum(F.greatest(-net, F.lit(0))).alias("n_removed"),
            F.min("pos").alias("first_changed_pos"),
        )
    )


def _body_without_bom() -> Column:
    return F.regexp_replace("body", "^\ufeff", "")


def _parse_header() -> Column:
    return F.transform(
        _fields(F.regexp_extract(_body_without_bom(), _RECORD_PATTERN, 1)), _unquote
    )


def _fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )


def _unquote(field: Column) -> Column:
    return F.regexp_replace(field, r'\A"|"(")|"\z', "$1")
