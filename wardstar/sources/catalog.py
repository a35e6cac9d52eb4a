"""Expose a directory of tables to SQL clients through the session catalog."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from os.path import commonprefix
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from wardstar.folders import Folder


@dataclass(frozen=True)
class Namespace:
    """A directory of tables and the name of its catalog database, which may not exist yet."""

    spark: SparkSession
    path: str
    name: str

    @cached_property
    def uri(self) -> str:
        return Folder(self.spark, self.path).uri

    def create(self) -> None:
        """Create the database if needed. Raise ``ValueError`` if it exists at another location."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {_quote_sql_string(self.uri)}"
        )
        if not self.is_created():
            raise ValueError(
                f"database {self.name} exists, but isn't kept in {self.path}"
            )

    def is_created(self) -> bool:
        """Return whether the database exists in the catalog with this directory as its location."""
        catalog = self.spark.catalog
        if not catalog.databaseExists(self.name):
            return False
        return unquote(catalog.getDatabase(self.name).locationUri) == unquote(self.uri)

    def list_table(
        self, table: str, uris: Sequence[str], schema: StructType | None
    ) -> None:
        """Register Parquet files and directories under a table name, without modifying them.

        This uses an external table if a schema is given and all paths are on one file system.
        Otherwise it uses a view, which infers its schema from the files.
        """
        name = f"{self.name}.{table}"
        patterns = _build_glob_patterns(uris)
        catalog = self.spark.catalog
        as_table = schema is not None and len(patterns) == 1
        existing_type = catalog.tableExists(name) and catalog.getTable(name).tableType
        if existing_type == ("VIEW" if as_table else "EXTERNAL"):
            self.spark.sql(f"DROP {'VIEW' if as_table else 'TABLE'} {name}")
        if not as_table:
            columns = (
                ", ".join(f"`{column}`" for column in schema.names) if schema else "*"
            )
            scans = (
                f"SELECT {columns} FROM parquet.`{pattern}` WITH (recursiveFileLookup = true)"
                for pattern in patterns
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {name} AS {' UNION ALL '.join(scans)}"
            )
        elif existing_type == "EXTERNAL":
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(patterns[0])}"
            )
        else:
            self.spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
                f"OPTIONS (recursiveFileLookup true) LOCATION {_quote_sql_string(patterns[0])}"
            )


def _build_glob_patterns(uris: Sequence[str]) -> list[str]:
    """Build one glob pattern per file system. Together they match exactly the given paths."""
    patterns = []
    for _, (first, *others) in groupby(sorted(uris), key=lambda uri: urlsplit(uri)[:2]):
        prefix = commonprefix([first, *others]).rpartition("/")[0] + "/"
        suffixes = (
            uri.removeprefix(prefix).replace(",", r"\,") for uri in (first, *others)
        )
        patterns.append(prefix + "{" + ",".join(suffixes) + "}" if others else first)
    return patterns


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
