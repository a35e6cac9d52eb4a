"""Parquet tables with atomic commits.

Spark's plain overwrite deletes a table before the new rows exist, and its plain append can leave
a partial load behind. Here every write is ordinary partitioned Parquet in its own directory, and
is committed by renaming a manifest of the table's current paths into place::

    fact_encounters/data/write-<id>/folder=2024/part-*.parquet
    fact_encounters/versions/v00000002/contents.json

A named batch is committed only once, which makes retries and replayed micro-batches idempotent.
"""

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardstar.folders import Folder, VersionedFolder, exclude_paths
from wardstar.operators.columns import conform_to_schema
from wardstar.scratch import write_parquet
from wardstar.sources.catalog import Namespace

FILE_COLUMN = "stored_file"

_MANIFEST_FILE = "contents.json"
_PARTITION_COLUMN = "folder"


def source_file_column() -> Column:
    """Return the source file path of each ``Table.read`` row, aliased as ``FILE_COLUMN``."""
    return F.col("_metadata.file_path").alias(FILE_COLUMN)


@dataclass(frozen=True)
class TableLayout:
    """A table's partitioning, sort order and tracked surrogate keys.

    Attributes:
        folder: Returns the partition expression, which must be a low-cardinality integer.
        order: The columns to sort by within each file.
        keys: The surrogate keys whose maximum values are recorded on each write.
    """

    folder: Callable[[], Column] | None = None
    order: Sequence[str] = ()
    keys: Sequence[str] = ()


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version of a table.

    Attributes:
        paths: The directories and files that hold this version's data.
        superseded: The paths replaced by the latest overwrite. They are retained until the next
            one, for in-flight readers and for recovery.
        batches: The last batch number and write ID for each batch name or numbered series.
        highest: The high-water mark of each surrogate key across all writes.
    """

    number: int = 0
    paths: Sequence[str] = ()
    superseded: Sequence[str] = ()
    batches: dict[str, tuple[int, str]] = field(default_factory=dict)
    highest: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Table:
    """A versioned table. Once its namespace is in the catalog, every commit registers it there.

    Attributes:
        schema: The declared schema. If omitted, it is inferred from the data written.
        seed: Path to existing Parquet data that initializes the table. It is read in place and
            never modified, giving a zero-copy clone of a table of any size.
    """

    namespace: Namespace
    name: str
    schema: StructType | None = None
    seed: str | None = None
    layout: TableLayout = TableLayout()

    @property
    def spark(self) -> SparkSession:
        return self.namespace.spark

    @property
    def catalog_name(self) -> str:
        """The qualified table name used by SQL clients."""
        return f"{self.namespace.name}.{self.name}"

    @cached_property
    def data(self) -> Folder:
        """The data directory, with one subdirectory per write."""
        return Folder(self.spark, f"{self.namespace.uri}/{self.name}/data")

    @cached_property
    def versions(self) -> VersionedFolder:
        return VersionedFolder(
            self.spark, f"{self.namespace.path}/{self.name}/versions"
        )

    def contents(self) -> Manifest:
        """Return the current manifest, with absolute paths."""
        if not (version_number := self.versions.latest_number()):
            return Manifest(
                paths=[Folder(self.spark, self.seed).uri] if self.seed else []
            )
        manifest = Manifest(
            **json.loads(
                self.versions.version(version_number).read_file(_MANIFEST_FILE)
            )
        )
        return _map_manifest_paths(
            manifest, lambda p: p if ":/" in p else f"{self.data.path}/{p}"
        )

    def exists(self) -> bool:
        return bool(self.seed or self.versions.latest_number())

    def create(self, replace: bool = False) -> None:
        """Create the table if it doesn't exist. ``replace`` clears its rows and batch history."""
        manifest = self.contents()
        if replace:
            self._commit(manifest, Manifest(superseded=manifest.paths))
        elif not manifest.number:
            self._commit(manifest, manifest)

    def read(self) -> DataFrame:
        """Read the current snapshot, which remains readable through one later overwrite."""
        return self.read_files(self._paths())

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that ``df`` would be written to, plus unpartitioned data."""
        partition_by_path = {path: self._folder_of(path) for path in self._paths()}
        selected = {None}
        if set(partition_by_path.values()) - selected:
            partitions_df = df.select(self.layout.folder()).distinct()
            selected |= {partition for (partition,) in partitions_df.collect()}
        return self.read_files(
            [
                path
                for path, partition in partition_by_path.items()
                if partition in selected
            ]
        )

    def read_batch(self, batch: str) -> DataFrame:
        """Read the files that remain from ``batch``, which must be the latest in its series."""
        manifest = self.contents()
        _, write_id = manifest.batches[_parse_batch_name(batch)[0]]
        return self.read_files(
            [path for path in manifest.paths if write_id in path.split("/")]
        )

    def read_files(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.option("recursiveFileLookup", True)
        return (reader.schema(self.schema) if self.schema else reader).parquet(*paths)

    def has_batch(self, batch: str) -> bool:
        """Return whether the named batch has been committed since the table was last reset."""
        series, batch_number = _parse_batch_name(batch)
        return batch_number <= self.contents().batches.get(series, [-1])[0]

    def highest(self, key: str, at_least: int = 0) -> int:
        """Return a key's high-water mark, scanning only seed data above the known maximum."""
        manifest = self.contents()
        known_max = max(at_least, manifest.highest.get(key, 0))
        if seed_paths := [path for path in manifest.paths if not self._is_own(path)]:
            above_max_df = self.read_files(seed_paths).where(F.col(key) > known_max)
            return above_max_df.select(F.max(key)).first()[0] or known_max
        return known_max

    def append(self, df: DataFrame, batch: str | None = None) -> int:
        """Append ``df``, matching columns by name, and return the number of rows written."""
        return self._change(self.contents(), [], df, batch)

    def replace(self, df: DataFrame, batch: str | None = None) -> int:
        """Overwrite the table with ``df``, which may derive from it, and return the row count."""
        manifest = self.contents()
        return self._change(manifest, manifest.paths, df, batch)

    def replace_files(
        self, files: Sequence[str], df: DataFrame, batch: str | None = None
    ) -> int:
        """Replace only ``files`` (URL-encoded paths, as reported by Spark) with ``df``."""
        uris = [Folder(self.spark, unquote(file)).uri for file in files]
        return self._change(self.contents(), uris, df, batch)

    def revise(
        self, changes_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite only the files listed in the ``FILE_COLUMN`` column of ``changes_df``."""
        # Safe to collect: these are a subset of the paths Spark already listed to plan the scan.
        if files := [
            file for (file,) in changes_df.select(FILE_COLUMN).distinct().collect()
        ]:
            self.replace_files(
                files, transform(self.read_files(list(map(unquote, files))))
            )

    def delete(self, condition: Column) -> None:
        """Delete the rows that match ``condition``."""
        affected_files_df = self.read().where(condition).select(source_file_column())
        self.revise(affected_files_df, lambda df: df.where(~condition.eqNullSafe(True)))

    def clustered(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` for well-sized output files, by range on the sort columns if any."""
        if self.layout.order:
            return df.repartitionByRange(*self.layout.order)
        if self.layout.folder:
            with_partition_df = df.withColumn(_PARTITION_COLUMN, self.layout.folder())
            return with_partition_df.hint("rebalance", _PARTITION_COLUMN).drop(
                _PARTITION_COLUMN
            )
        return df.hint("rebalance")

    def compact(self) -> int:
        """Compact the small files left by repeated appends."""
        return self.replace(self.clustered(self.read()))

    def unused_paths(self) -> list[str]:
        """Return orphaned paths from earlier runs that are not needed for reads or recovery."""
        manifest = self.contents()
        write_paths = [write_dir.path for write_dir in self.data.data_entries()]
        return exclude_paths(
            self.spark, write_paths, [*manifest.paths, *manifest.superseded]
        )

    def register(self) -> None:
        """Register the current snapshot in the catalog without writing any files."""
        self._list(self._paths())

    def _list(self, paths: Sequence[str]) -> None:
        self.namespace.list_table(
            self.name, paths or [f"{self.data.path}/_empty"], self.schema
        )

    def _paths(self) -> Sequence[str]:
        manifest = self.contents()
        if not (manifest.number or manifest.paths):
            raise FileNotFoundError(
                f"there is no table {self.name} in {self.namespace.path}"
            )
        return manifest.paths

    def _is_own(self, path: str) -> bool:
        return path.startswith(f"{self.data.path}/")

    def _folder_of(self, path: str) -> int | None:
        match = re.match(
            rf"/[^/]+/{_PARTITION_COLUMN}=(-?\d+)", path.removeprefix(self.data.path)
        )
        return int(match[1]) if match else None

    def _change(
        self,
        manifest: Manifest,
        removed_paths: Sequence[str],
        df: DataFrame,
        batch: str | None,
    ) -> int:
        if batch and self.has_batch(batch):
            return 0
        write_dir = self.data.new_child("write")
        try:
            row_count, max_by_key = self._write(df, write_dir.path)
        except Exception:
            write_dir.retire()
            raise
        added_paths = [
            entry.path
            for entry in (
                write_dir.data_entries() if self.layout.folder else [write_dir]
            )
        ]
        batches = dict(manifest.batches)
        if batch:
            series, batch_number = _parse_batch_name(batch)
            batches[series] = batch_number, write_dir.path.rpartition("/")[2]
        new_manifest = Manifest(
            paths=[
                *exclude_paths(self.spark, manifest.paths, removed_paths),
                *added_paths,
            ],
            superseded=removed_paths or manifest.superseded,
            batches=batches,
            highest={
                key: max(max_by_key[key] or 0, manifest.highest.get(key, 0))
                for key in max_by_key
            },
        )
        self._commit(manifest, new_manifest)
        return row_count

    def _write(self, df: DataFrame, path: str) -> tuple[int, dict[str, int | None]]:
        """Write ``df`` to ``path`` and return the row count and the maximum value of each key."""
        if self.schema:
            df = conform_to_schema(df, self.schema, self.name)
        partition_cols = [_PARTITION_COLUMN] if self.layout.folder else []
        if partition_cols:
            df = df.withColumn(_PARTITION_COLUMN, self.layout.folder())
            df = df.sortWithinPartitions(_PARTITION_COLUMN, *self.layout.order)
        observation = Observation()
        max_exprs = [F.max(key).alias(key) for key in self.layout.keys]
        write_parquet(
            df.observe(observation, F.count("*").alias("rows"), *max_exprs),
            path,
            *partition_cols,
        )
        metrics = observation.get
        return metrics.pop("rows"), metrics

    def _commit(self, current: Manifest, updated: Manifest) -> None:
        # Store the table's own paths as relative paths so the warehouse can be relocated.
        relative_manifest = _map_manifest_paths(
            updated, lambda path: path.removeprefix(f"{self.data.path}/")
        )
        with self.versions.after(current.number) as version:
            payload = asdict(replace(relative_manifest, number=current.number + 1))
            version.write_file(_MANIFEST_FILE, json.dumps(payload, indent=1).encode())
        if self.namespace.is_created():
            self._list(updated.paths)
        if expired := set(filter(self._is_own, current.superseded)).difference(
            updated.superseded
        ):
            depth = self.data.path.count("/") + 2
            write_paths = {"/".join(path.split("/")[:depth]) for path in expired}
            for path in exclude_paths(
                self.spark, write_paths, [*updated.paths, *updated.superseded]
            ):
                Folder(self.spark, path).retire()


def _map_manifest_paths(manifest: Manifest, convert: Callable[[str], str]) -> Manifest:
    paths, superseded = (
        list(map(convert, path_list))
        for path_list in (manifest.paths, manifest.superseded)
    )
    return replace(manifest, paths=paths, superseded=superseded)


def _parse_batch_name(batch: str) -> tuple[str, int]:
    """Parse ``<series>#<number>``. A series arrives in order, so only its last batch is tracked."""
    if not (match := re.fullmatch(r"([\w.-]+)(?:#(\d+))?", batch, re.ASCII)):
        raise ValueError(
            f"a batch name may hold letters, digits, '_', '.' and '-': {batch!r}"
        )
    return match[1], int(match[2] or 0)
