"""Strict JSON parsing with an explicit schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewright.functions.columns import ColumnOrName

TIME_SERIES_SCHEMA = "array<array<double>>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Inclusive epoch-millisecond bounds of the years 1 to 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def parse_strict_json(text: ColumnOrName, schema: str) -> Column:
    """Parse JSON with the given schema, returning null unless the entire text is valid JSON.

    A type mismatch nulls only the affected field. `from_json` alone accepts trailing text, so the
    document is wrapped in an object that must then have exactly the expected keys. One key is a
    hash of the text, so the input cannot spoof it.
    """

    def is_valid(record: Column) -> Column:
        # The parser recovers from some syntax errors as if they were type mismatches, but not when
        # it only has to skip the document. Reparse with a schema that omits it to tell them apart.
        reparsed = F.from_json(
            record["_corrupt_record"], "closed boolean", _STRICT_JSON_OPTIONS
        )
        return record["closed"] & (
            F.isnull(record["_corrupt_record"]) | reparsed["closed"]
        )

    sentinel_key = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"document":'),
        text,
        F.lit(',"'),
        sentinel_key,
        F.lit('":0,"closed":true}'),
    )
    is_single_value = F.json_object_keys(wrapped) == F.array(
        F.lit("document"), sentinel_key, F.lit("closed")
    )
    wrapper_schema = f"document {schema}, closed boolean, _corrupt_record string"
    parsed = F.when(
        is_single_value, F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)
    )
    return F.get(F.filter(F.array(parsed), is_valid), 0)["document"]


def string_value(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, or null for any other JSON type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def is_time_series(pairs: Column) -> Column:
    """Check that the array is non-null and holds only `[epoch millis, number or null]` pairs."""
    well_formed = F.forall(
        pairs,
        lambda pair: (F.array_size(pair) == 2)
        & F.get(pair, 0).between(*_EPOCH_MILLIS_RANGE),
    )
    return F.coalesce(well_formed, F.lit(False))
