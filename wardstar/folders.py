"""Hadoop file system helpers for managing folders and publishing them by atomic rename.

Only uniquely named folders created by the current run, and their contents, are ever deleted.
"""

import logging
import re
from collections.abc import Collection, Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

_PUBLICATION_MARKER = "_PUBLICATION"

_made_in_this_run: set[str] = set()
# Maps each publication ID from this run to its (file count, total bytes) at publish time.
_published_in_this_run: dict[bytes, tuple[int, int]] = {}


class Folder:
    """A path on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make(self) -> None:
        if not self._files.mkdirs(self._path):
            raise OSError(f"could not create {self.path}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def data_entries(self) -> list["Folder"]:
        """Return the entries visible to Parquet readers, skipping hidden and metadata entries."""
        return [self / name for name in self.names() if name[0] not in "._"]

    def size(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def read_file(self, name: str) -> bytes:
        with closing(self._files.open((self / name)._path)) as stream:
            return bytes(stream.readAllBytes())

    def write_file(self, name: str, content: bytes) -> None:
        """Create a small file in this folder. Fails if the file already exists."""
        with closing(self._files.create((self / name)._path, False)) as stream:
            stream.write(content)

    def move_to(self, target: "Folder") -> None:
        """Rename this folder. Fails if the target exists, e.g. after a concurrent write."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not publish {self.path} as {target.path}")

    def new_child(self, prefix: str) -> "Folder":
        """Return a new, unique child path and register it as deletable by ``retire``."""
        child = Folder(self.spark, f"{self.uri}/{prefix}-{uuid4().hex}")
        _made_in_this_run.add(child.path)
        return child

    def retire(self) -> None:
        """Delete this path only if it or an ancestor is registered as created by this run."""
        if _made_in_this_run.intersection(_with_parents(self.uri)):
            self._files.delete(self._path, True)
            _made_in_this_run.discard(self.uri)


def exclude_paths(
    spark: SparkSession, uris: Collection[str], omitted: Collection[str]
) -> list[str]:
    """Return the fewest paths that cover ``uris``, excluding the ``omitted`` files and folders."""
    omitted = set(omitted)
    affected_uris = {parent for uri in omitted for parent in _with_parents(uri)}

    def iter_remaining_paths(uri: str) -> Iterator[str]:
        if uri not in affected_uris:
            yield uri
        elif uri not in omitted:
            for entry in Folder(spark, uri).data_entries():
                yield from iter_remaining_paths(entry.path)

    return [path for uri in uris for path in iter_remaining_paths(uri)]


class VersionedFolder:
    """A folder of numbered versions, where the highest number is the current version.

    Each version is written to a staging folder and committed by rename, so readers never see a
    partial write. Concurrency is optimistic: if two writers start from the same version, the
    second commit fails.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.root = Folder(spark, path)

    def latest_number(self) -> int:
        """Return the current version number (starting at 1), or 0 if there are no versions."""
        version_names = (
            name for name in self.root.names() if re.fullmatch(r"v\d+", name)
        )
        return max((int(name[1:]) for name in version_names), default=0)

    def version(self, number: int) -> Folder:
        return self.root / f"v{number:08d}"

    @contextmanager
    def after(self, number: int) -> Iterator[Folder]:
        """Yield a staging folder and commit it as version ``number + 1`` on success."""
        staging_dir = self.root.new_child("staging")
        target = self.version(number + 1)
        yield staging_dir
        if self.latest_number() != number:
            raise OSError(f"could not publish {target.path}: another writer came first")
        staging_dir.move_to(target)
        _made_in_this_run.symmetric_difference_update({staging_dir.path, target.uri})
        self.version(number - 1).retire()


@contextmanager
def publication(spark: SparkSession, destination: str) -> Iterator[Folder]:
    """Yield a staging folder that replaces ``destination`` on success.

    Readers never see a partial publication, but the path is briefly missing between two renames.
    The previous publication is deleted if this run created it and its file count and size are
    unchanged. Otherwise it is archived in ``_<name>.superseded`` next to the destination. Raises
    ``FileExistsError`` if the destination is non-empty and has no publication marker.
    """
    target = Folder(spark, destination)
    if target.names() and _PUBLICATION_MARKER not in target.names():
        raise FileExistsError(f"{destination} holds something else than a publication")
    parent, _, name = target.uri.rpartition("/")
    archive_dir = Folder(spark, f"{parent}/_{name}.superseded")
    staging_dir = archive_dir.new_child("staging")
    publication_id = uuid4().hex
    try:
        yield staging_dir
        staging_dir.write_file(_PUBLICATION_MARKER, publication_id.encode())
        _published_in_this_run[publication_id.encode()] = staging_dir.size()
        backup_dir = _swap(
            staging_dir, target, archive_dir / f"before-{publication_id}"
        )
    finally:
        staging_dir.retire()
    if _PUBLICATION_MARKER in backup_dir.names():
        if (
            _published_in_this_run.pop(backup_dir.read_file(_PUBLICATION_MARKER), None)
            == backup_dir.size()
        ):
            _made_in_this_run.add(backup_dir.uri)
            backup_dir.retire()
        else:
            log.info("the earlier publication now lies in %s", backup_dir.path)


def _swap(staging_dir: Folder, target: Folder, backup_dir: Folder) -> Folder:
    if target.exists():
        target.move_to(backup_dir)
    try:
        staging_dir.move_to(target)
    except Exception:
        if backup_dir.exists():
            backup_dir.move_to(target)
        raise
    return backup_dir


def _with_parents(uri: str) -> Iterator[str]:
    while uri:
        yield uri
        uri = uri.rpartition("/")[0]
