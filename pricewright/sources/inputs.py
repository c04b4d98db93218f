"""Readers for the tables in an input folder.

A table is read from the Parquet file or folder `<name>.parquet`. Once a load has written to
`<name>`, that table takes precedence, so reports can read load output from the same warehouse.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.schemas import TableSpec
from pricewright.sources import files
from pricewright.sources.commits import CommitLog


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return spark.read.schema(spec.ddl).parquet(
        *_resolve_table_paths(spark, data_dir, spec)
    )


def read_table_or_empty(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it is missing (e.g. before its first load)."""
    if files.exists(spark, _resolve_table_paths(spark, data_dir, spec)[0]):
        return read_table(spark, data_dir, spec)
    return create_empty_df(spark, spec.columns)


def read_assets(
    spark: SparkSession, data_dir: str, spec: TableSpec, assets: Sequence[str] | None
) -> DataFrame:
    """Read the rows for `assets` using predicate pushdown, or all rows if `assets` is None."""
    df = read_table(spark, data_dir, spec)
    return df if assets is None else df.filter(F.col("asset").isin(*assets))


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def _resolve_table_paths(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> list[str]:
    path = f"{data_dir}/{spec.name}"
    return CommitLog(spark, path).locations() or [f"{path}.parquet"]
