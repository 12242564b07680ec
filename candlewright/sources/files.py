"""Utilities for Hadoop-compatible file systems. Existing data is never overwritten.

Output is staged in a hidden file or folder and published by renaming it, so the file system must
support atomic renames, as HDFS, ABFS and local disks do.
"""

import errno
from collections.abc import Callable
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """File system operations on a folder and its small files and subfolders."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._apache = spark._jvm.org.apache
        self._path_type = self._apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path_type(self.path).getFileSystem(hadoop_conf)
        uri = self._system.makeQualified(self._at()).toUri()
        self.absolute_path: str = uri.getPath()
        self._local = Path(self.absolute_path) if uri.getScheme() == "file" else None

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str = ""):
        return self._path_type(self / name)

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._system.exists(self._at(name))

    def is_file(self) -> bool:
        """Return whether the path points to a file."""
        return self._system.isFile(self._at())

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._system.mkdirs(self._at())

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._matches(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def _matches(self, pattern: str):
        return self._system.globStatus(self._at(pattern)) or []

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._system.open(self._at(name))
        try:
            return self._apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically write a small text file, raising :class:`FileExistsError` if it exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write binary content with the same guarantees as :meth:`write_text`."""
        parent, sep, _ = name.rpartition("/")
        staging_name = f"{parent}{sep}{self.draft_name()}"
        stream = self._system.create(self._at(staging_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.reveal(staging_name, name)

    def touch(self, name: str) -> None:
        """Create an empty file."""
        if self._local:
            # Bypass Hadoop, which would spawn two shell processes to create a local file.
            (self._local / name).touch()
        else:
            self._system.createNewFile(self._at(name))

    @staticmethod
    def draft_name() -> str:
        """Return a unique staging name that Spark's readers ignore."""
        return f"_draft-{uuid4().hex}"

    def reveal(self, source: str, name: str) -> None:
        """Rename staged output to ``name``, raising :class:`FileExistsError` if it exists."""
        if self._local:
            _rename_no_overwrite(self._local / source, self._local / name)
            return
        is_folder = self._system.isDirectory(self._at(source))
        renamed = not self.exists(name) and self._system.rename(
            self._at(source), self._at(name)
        )
        # If another writer creates the target first, renaming a file fails, but renaming a folder
        # moves it inside the target.
        if not renamed or (is_folder and self.exists(f"{name}/{source}")):
            raise FileExistsError(self / name)


def _rename_no_overwrite(source: Path, target: Path) -> None:
    """Rename a local file or folder without overwriting existing data.

    A plain rename would silently replace a file, whereas a hard link fails if the target exists.
    """
    if source.is_file():
        target.hardlink_to(source)
        source.unlink()
        return
    try:
        source.rename(target)
    except OSError as error:
        if error.errno == errno.ENOTEMPTY:
            raise FileExistsError(target) from error
        raise


class VersionedOutput:
    """Output published as complete versions: ``edition-00000001``, ``edition-00000002``, etc.

    The latest version is the current one. It is published atomically, so readers never see
    partial output and a failed run leaves the previous version current.
    """

    _PATTERN = "edition-[0-9]*"

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def current(self) -> str:
        """Return the path of the latest version."""
        name = self._folder.last_name(self._PATTERN)
        if name is None:
            raise FileNotFoundError(f"no edition in {self._folder.path}")
        return self._folder / name

    def publish(self, write_fn: Callable[[str], None]) -> str:
        """Stage output with ``write_fn``, publish it as the next version and return its path."""
        staging_name = self._folder.draft_name()
        write_fn(self._folder / staging_name)
        previous = self._folder.last_name(self._PATTERN) or "edition-0"
        name = f"edition-{int(previous.removeprefix('edition-')) + 1:08d}"
        self._folder.reveal(staging_name, name)
        return self._folder / name


def resolve_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a folder or file path to a form that Spark's file stream source accepts."""
    source = Folder(spark, path)
    if not source.exists():
        raise FileNotFoundError(f"source not found: {path}")
    if not source.is_file():
        return source.path
    # File streams accept only folders and globs, so wrap the file name in a brace pattern.
    parent, sep, name = source.path.rpartition("/")
    return f"{parent}{sep}{{{name}}}"
