"""Files of shared folders, through the Hadoop file system of their path."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    """The Hadoop file system of a path, through the session's JVM."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._Path(path).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self._Path(path)))

    def mkdirs(self, path: str) -> None:
        self.fs.mkdirs(self._Path(path))

    def touch(self, path: str) -> None:
        self.fs.create(self._Path(path), False).close()

    def rename(self, src: str, dst: str) -> bool:
        return bool(self.fs.rename(self._Path(src), self._Path(dst)))

    def remove(self, path: str) -> None:
        """Remove a folder that the caller made in this run."""
        self.fs.delete(self._Path(path), True)

    def glob(self, pattern: str) -> list[str]:
        """Paths matching a glob pattern, in one listing call."""
        found = self.fs.globStatus(self._Path(pattern))
        return [] if found is None else [str(st.getPath().toUri().getPath()) for st in found]

    def children(self, path: str) -> list[tuple[str, bool]]:
        p = self._Path(path)
        if not self.fs.exists(p):
            return []
        return [(s.getPath().getName(), bool(s.isDirectory())) for s in self.fs.listStatus(p)]
