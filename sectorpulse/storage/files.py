"""File system operations not covered by Spark's readers and writers."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """File metadata, with plain and percent-encoded paths. `is_hidden` marks files that Spark's readers skip by name."""

    path: str
    encoded_path: str
    size: int
    modified_millis: int
    is_hidden: bool


class Folder:
    """A directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        fs, path = self._locate()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def files(self) -> Iterator[FileEntry]:
        """Recursively yield every file under this path, which may be a glob pattern."""
        fs, pattern = self._locate()

        def walk(statuses, parent_is_hidden: bool) -> Iterator[FileEntry]:
            for status in statuses:
                path = status.getPath()
                is_hidden = parent_is_hidden or _is_hidden(path.getName())
                if status.isDirectory():
                    yield from walk(fs.listStatus(path), is_hidden)
                else:
                    encoded_path = (
                        Folder(self.spark, path.toString())
                        ._locate()[1]
                        .toUri()
                        .toString()
                    )
                    yield FileEntry(
                        path.toString(),
                        encoded_path,
                        status.getLen(),
                        status.getModificationTime(),
                        is_hidden,
                    )

        for match in fs.globStatus(pattern) or ():
            yield from walk(fs.listStatus(match.getPath()), False)

    def move_to(self, target: "Folder") -> None:
        """Move this file or directory to `target`, which must not already exist."""
        fs, path = self._locate()
        target_path = target._locate()[1]
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise OSError(f"{self.path} could not be moved to {target.path}.")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    def make(self) -> None:
        fs, path = self._locate()
        fs.mkdirs(path)

    def mark(self, marker: str) -> None:
        """Create an empty marker file in the directory to record that a step is complete."""
        fs, path = (self / marker)._locate()
        fs.create(path).close()

    def is_marked(self, marker: str) -> bool:
        fs, path = (self / marker)._locate()
        return fs.exists(path)

    def new_child(self, name: str) -> "OwnFolder":
        """Create a subdirectory, raising `FileExistsError` if it already exists."""
        child = OwnFolder(self.spark, f"{self.path}/{name}")
        fs, path = child._locate()
        if fs.exists(path):
            raise FileExistsError(child.path)
        fs.mkdirs(path)
        return child

    def _locate(self):
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


class OwnFolder(Folder):
    """A directory created by the current run through `new_child`. Only these directories can be deleted."""

    def remove(self) -> None:
        fs, path = self._locate()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)

    def remove_at_exit(self) -> None:
        fs, path = self._locate()
        fs.deleteOnExit(path)


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )
