"""Basic file and folder operations for any file system that Spark can access."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the path with its scheme and host, so it resolves identically on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """List the sorted entry names in a folder, excluding those Spark treats as hidden."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Move a file or folder to ``target``, which must not already exist."""
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> "OwnPath":
        """Create a small text file atomically."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(bytearray(text.encode()))
        self.move(temp_path, path)
        return OwnPath(self, path)

    def new_folder(self, parent: str, prefix: str) -> "OwnPath":
        """Create a uniquely named folder under ``parent``."""
        folder = OwnPath(self, f"{parent}/{prefix}-{uuid4().hex}")
        self.make_folder(folder.path)
        return folder


class OwnPath:
    """A file or folder created by this run. A run may only delete paths that it created."""

    def __init__(self, fs: HadoopFileSystem, path: str):
        self._files = fs
        self.path = path

    def remove(self) -> None:
        self._files._fs.delete(self._files._path(self.path), True)

    def remove_at_exit(self) -> None:
        self._files._fs.deleteOnExit(self._files._path(self.path))
