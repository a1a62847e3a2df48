"""File operations missing from Spark's readers and writers, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

# Hadoop's local file system cannot build the checksum path for a file name with a colon, so it fails to open the file.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def raw_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that disables globbing and ignores corrupt or missing files. Callers must detect missing data.

    File lookup is recursive, so directories such as ``year=2020`` do not trigger partition discovery.
    """
    reader = spark.read.options(ignoreCorruptFiles="true", ignoreMissingFiles="true")
    return reader.options(recursiveFileLookup="true", __globPaths__="false")


def list_indexed_files(scan: DataFrame) -> DataFrame:
    """Return the ``uri`` of every file in a scan's file index, without transferring the list out of the JVM."""
    spark = scan.sparkSession
    uri_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uri_seq, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


class Folder:
    """A directory on a Hadoop-compatible file system. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "Folder":
        """Return the directory at ``path``, raising ``FileNotFoundError`` if it does not exist."""
        folder = cls(spark, path)
        if not folder.exists():
            raise FileNotFoundError(f"The folder {path} does not exist")
        return folder

    def is_local(self) -> bool:
        """Return whether the directory is on a local or mounted disk."""
        return self._files.getUri().getScheme() == "file"

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._path)

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def names(self) -> list[str]:
        """The names of the entries; none if the folder does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._files.exists(self._hadoop_path(self._path, name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_opening(self, path: str, n_bytes: int) -> bytes | None:
        """Return the first ``n_bytes`` bytes of a file under this directory, or None if it cannot be read."""
        fs = (
            self._files.getRawFileSystem()
            if self.is_local() and ":" in path
            else self._files
        )
        try:
            stream = fs.open(self._hadoop_path(f"{self._path.toString()}/{path}"))
            try:
                return bytes(stream.readNBytes(n_bytes))
            finally:
                stream.close()
        except Py4JJavaError:
            return None

    def write_text(self, name: str, text: str) -> None:
        """Write a small file in place. The write is not atomic, so readers may see partial content."""
        stream = self._files.create(self._hadoop_path(self._path, name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small file by writing a temporary file and renaming it. Fails if the file exists."""
        tmp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_text(tmp_name, text)
        if self.has(name) or not self._files.rename(
            *(self._hadoop_path(self._path, file) for file in (tmp_name, name))
        ):
            raise FileExistsError(
                f"{self._path.toString()}/{name} was written by another job"
            )

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Yield the path of a new temporary subdirectory, which is deleted recursively on exit."""
        tmp_dir = self._hadoop_path(self._path, f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(tmp_dir)
        try:
            yield tmp_dir.toString()
        finally:
            self._files.delete(tmp_dir, True)
