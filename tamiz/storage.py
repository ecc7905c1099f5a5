"""Path operations on any file system that Spark can read."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A directory or single file, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._path = self._files.makeQualified(self._new_path(path))

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self, name: str = ".") -> bool:
        """Return whether this path, or its child ``name``, exists."""
        return self._files.exists(self._entry(name))

    def is_empty(self, name: str) -> bool:
        """Return whether the subdirectory ``name`` is empty."""
        return len(self._files.listStatus(self._entry(name))) == 0

    def walk(self) -> Iterator[tuple[str, tuple[str, ...], int]]:
        """Recursively yield (URI, relative path parts, size) per file, including hidden files."""
        stack = [(self._path, ())] if self.exists() else []
        while stack:
            directory, parent_parts = stack.pop()
            for status in self._files.listStatus(directory):
                path = status.getPath()
                path_parts = (*parent_parts, path.getName())
                if status.isDirectory():
                    stack.append((path, path_parts))
                else:
                    yield path.toUri().toString(), path_parts, status.getLen()

    def move(self, name: str, target: "Folder") -> None:
        """Move the child ``name`` into ``target``, where it must not already exist."""
        if target.exists(name) or not self._files.rename(
            self._entry(name), target._entry(name)
        ):
            raise OSError(f"cannot move {name} from {self} to {target}")

    def _entry(self, name: str):
        return self._new_path(self._path, name)
