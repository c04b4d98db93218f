"""Versioned report tables that can be queried by name in SQL.

Each report version is an immutable Parquet folder, and a view in the session catalog points to the
latest one. Publishing alters the view atomically, so concurrent queries and interruptions never
expose a partial version, and a running query keeps reading the version it started with.
"""

import re
import secrets
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricewright.sources import files


@dataclass(frozen=True)
class NamedTables:
    """The reports in `<folder>/published`, registered as views in the session's current database."""

    spark: SparkSession
    folder: str

    def publish(self, name: str, df: DataFrame, *, replace: bool = True) -> DataFrame:
        """Create the table or replace its schema and data, and return the published view.

        If `replace` is False, an existing table is left unchanged.
        """
        versions = self.versions(name)
        if replace or not versions:
            version_number = _parse_version_number(versions[-1]) + 1 if versions else 1
            version = f"{version_number:010d}-{secrets.token_hex(4)}"
            df.write.parquet(f"{self._path(name)}/{version}")
            files.create_marker(self.spark, f"{self._path(name)}/_versions/{version}")
        return self.attach(name)

    def versions(self, name: str) -> list[str]:
        """Return the folder names of a table's committed versions, oldest first."""
        return files.list_children(self.spark, f"{self._path(name)}/_versions")

    def read(self, name: str, version: int) -> DataFrame:
        """Read a table at the given version (numbered from 1) without changing its view."""
        version_dirs = {
            _parse_version_number(folder): folder for folder in self.versions(name)
        }
        if version not in version_dirs:
            raise LookupError(f"{name} has no version {version}")
        return self.spark.sql(self._query(name, version_dirs[version]))

    def restore(self, name: str, version: int) -> DataFrame:
        """Roll back by republishing an earlier version. The replaced version stays readable."""
        return self.publish(name, self.read(name, version))

    def attach(self, name: str) -> DataFrame | None:
        """Point the view at the latest version and return it, or None if no version exists."""
        versions = self.versions(name)
        if not versions:
            return None
        command = "ALTER" if self.spark.catalog.tableExists(name) else "CREATE"
        self.spark.sql(f"{command} VIEW `{name}` AS {self._query(name, versions[-1])}")
        return self.spark.table(name)

    def attach_all(self) -> list[str]:
        """Register all published tables in the session catalog and return their names."""
        names = files.list_children(self.spark, f"{self.folder}/published")
        return [name for name in names if self.attach(name) is not None]

    def _query(self, name: str, version: str) -> str:
        table_uri = "{}://{}{}".format(*files.address(self.spark, self._path(name)))
        escaped_uri = f"{table_uri}/{version}".replace("`", "``")
        return f"SELECT * FROM parquet.`{escaped_uri}`"

    def _path(self, name: str) -> str:
        if not re.fullmatch("[a-z][a-z0-9_]*", name):
            raise ValueError(
                f"Name a table with small letters, digits and underscores: {name!r}"
            )
        return f"{self.folder}/published/{name}"


def _parse_version_number(version: str) -> int:
    return int(version.split("-")[0])
