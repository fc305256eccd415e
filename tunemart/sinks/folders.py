"""Small-file I/O on any file system accessible to Spark."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from uuid import uuid4

from py4j.java_gateway import JVMView
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        sc = spark.sparkContext
        self._path_of, self._paths_of, self._printed = _get_java_helpers(sc._jvm)
        path = self._path_of(location)
        self._file_system = path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(path)
        self._temporary = False
        self.location: str = self._path.toString()

    def create(self) -> None:
        """Create the folder if it doesn't exist."""
        self._file_system.mkdirs(self._path)

    def create_temporary(self) -> None:
        """Create the folder, which must not exist, and mark it for deletion on application exit."""
        if self._file_system.exists(self._path):
            raise FileExistsError(self.location)
        self.create()
        self._file_system.deleteOnExit(self._path)
        self._temporary = True

    def discard(self) -> None:
        """Delete the folder immediately. Only allowed if ``create_temporary`` created it."""
        if not self._temporary:
            raise PermissionError(
                f"{self.location} isn't a temporary folder of this run"
            )
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)

    def holds(self, name: str) -> bool:
        """Return whether the file or subfolder ``name`` exists."""
        return self._file_system.exists(self._path_of(self._path, name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching the glob ``pattern``, relative to this folder."""
        statuses = self._file_system.globStatus(self._path_of(self._path, pattern))
        # Format the paths as "{a,b}" on the JVM to fetch them all in a single Py4J call.
        listing = self._printed(self._paths_of(statuses))[1:-1]
        return sorted(f",{listing}".split(f",{self.location}/")[1:])

    def read_text(self, name: str) -> str:
        """Read the file ``name`` as UTF-8 text."""
        stream = self._file_system.open(self._path_of(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically write ``text`` to the file ``name`` as UTF-8."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically write ``content`` to the file ``name``."""
        temp_path = self._path_of(self._path, f".{uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._path_of(self._path, name)):
            raise FileExistsError(f"{self.location}/{name}")


@cache
def _get_java_helpers(jvm: JVMView) -> tuple[Callable, Callable, Callable]:
    """Resolve and cache the Java helpers, since each part of a dotted name costs a Py4J call."""
    hadoop_fs = jvm.org.apache.hadoop.fs
    commons_lang = jvm.org.apache.commons.lang3
    return (
        hadoop_fs.Path,
        hadoop_fs.FileUtil.stat2Paths,
        commons_lang.ArrayUtils.toString,
    )
