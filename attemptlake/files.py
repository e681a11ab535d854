"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A folder addressed by path or URI. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        """Create the folder if it doesn't exist."""
        self._fs.mkdirs(self._root)

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._fs.exists(self._entry(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in the folder or a subfolder; empty if it doesn't exist."""
        if not self.has(subfolder):
            return []
        # Concatenate the paths in the JVM to avoid a Py4J round trip per entry.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._entry(subfolder))
        )
        path_seq = getattr(jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
            paths
        )
        return sorted(
            path.rpartition("/")[2]
            for path in path_seq.mkString("\0").split("\0")
            if path
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the entries matching a glob pattern, as sorted paths relative to the folder."""
        statuses = self._fs.globStatus(self._entry(pattern)) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._fs.create(self._entry(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.has(new_name) or not self._fs.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise OSError(f"could not rename {self.child(name)} to {new_name}")

    def adopt(self, source: str, name: str) -> None:
        """Atomically move the fully written folder ``source`` to the new entry ``name``."""
        source_path = self._to_path(source)
        if self.has(name):
            raise FileExistsError(self.child(name))
        if not self._fs.rename(source_path, self._entry(name)):
            raise OSError(f"could not rename {source} to {self.child(name)}")
        # If a concurrent writer just created the destination, the rename nests the source in it.
        if self.has(f"{name}/{source_path.getName()}"):
            self._fs.rename(self._entry(f"{name}/{source_path.getName()}"), source_path)
            raise FileExistsError(self.child(name))

    def _entry(self, name: str):
        return self._to_path(self.child(name))
