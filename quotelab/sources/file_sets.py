"""Collections of raw quotation files, backed by a directory tree or by a table with one row per file.

Both expose file contents as chunks (the ``*_pieces`` methods). A chunk is a row holding consecutive complete lines or
records, their offset in the file (``n_before``), and whether it is large enough to distribute across tasks
(``is_long``). Most files are a single chunk. Downstream operators handle both sources identically.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from copy import copy
from functools import cached_property, reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, octet_length

from quotelab.functions import delimited
from quotelab.functions.paths import (
    CSV,
    TXT,
    has_suffix,
    is_quotation_file,
    to_relative_path,
)
from quotelab.functions.text import decode_report, is_utf8, split_trimmed_lines
from quotelab.scaling.joins import broadcast_if_small
from quotelab.scaling.workspace import materialize
from quotelab.sources.conventions import IngestConfig
from quotelab.sources.filesystem import (
    NO_CHECKSUM_OPTIONS,
    Folder,
    list_indexed_files,
    raw_reader,
)
from quotelab.sources.large_files import LargeFiles

# Files up to this size are read whole. Larger ones are read in parallel splits, with the same result.
WHOLE_FILE_BYTES = 32 * 2**20

# If a file that is read whole exceeds this size, its lines are repartitioned across tasks before parsing.
LARGE_FILE_BYTES = 128 * 2**10

# Spark's readers take file paths as arguments, so selected paths are collected to the driver in batches of this size.
FILES_PER_PORTION = 10_000

RECURSIVE_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": f"*.{{{TXT},{CSV}}}",
}


class FileSet(ABC):
    """The non-hidden ``.txt`` and ``.csv`` files of an archive, identified by their path relative to its root.

    A file that cannot be read completely yields no chunks.
    """

    conventions: IngestConfig

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return the ``path`` of every file, including empty and unreadable ones."""

    @abstractmethod
    def readable(self) -> DataFrame:
        """Return the ``path`` and ``is_empty`` flag of every readable file."""

    @abstractmethod
    def report_pieces(self) -> DataFrame:
        """Return text report chunks: ``path``, ``n_before``, ``is_long`` and the trimmed, non-empty ``lines`` array."""

    @abstractmethod
    def delimited_pieces(self, suffixes: Sequence[str]) -> DataFrame:
        """Return ``path``, ``encoding``, ``header``, ``n_before``, ``is_long`` and ``records`` (header included)."""

    @abstractmethod
    def among(self, paths: DataFrame) -> Iterator["FileSet"]:
        """Yield batches of the files matching these distinct ``path`` values, or nothing if ``paths`` is empty."""

    def without(self, known_paths: DataFrame) -> Iterator["FileSet"]:
        """Yield batches of the files whose ``path`` is not in ``known_paths``. Only paths are compared."""
        return self.among(self.listing().join(known_paths, "path", "left_anti"))

    def read_by(self, conventions: IngestConfig) -> "FileSet":
        """Return a copy of this file set that uses a different ingestion config."""
        file_set = copy(self)
        file_set.conventions = conventions
        return file_set

    def require_files(self) -> None:
        """Raise ``FileNotFoundError`` if there are no quotation files."""
        if self.listing().isEmpty():
            raise FileNotFoundError(f"No .{TXT} or .{CSV} file was found")


class PackedFiles(FileSet):
    """Files stored in a table with ``path`` and ``content`` columns. Null content marks an unreadable file.

    If ``size`` gives the file size without reading the content, large and small files are each read only once.
    """

    def __init__(
        self,
        table: DataFrame,
        conventions: IngestConfig = IngestConfig(),
        size: Column | None = None,
    ) -> None:
        self.conventions = conventions
        self._table = table
        self._size = octet_length("content") if size is None else size

    def listing(self) -> DataFrame:
        return self._files([TXT, CSV]).select("path")

    def readable(self) -> DataFrame:
        readable_df = self._files([TXT, CSV]).filter(col("content").isNotNull())
        return readable_df.select(
            "path", (octet_length("content") == 0).alias("is_empty")
        )

    def report_pieces(self) -> DataFrame:
        content = col("content")
        lines = split_trimmed_lines(
            decode_report(content, is_utf8(content), self.conventions.encoding)
        )
        return self._files([TXT]).select(
            "path", *self._as_one_piece(), lines.alias("lines")
        )

    def delimited_pieces(self, suffixes: Sequence[str]) -> DataFrame:
        content_without_bom = col("bare")
        return (
            self._files(suffixes)
            .withColumn("bare", delimited.strip_byte_order_mark(col("content")))
            .withColumn(
                "encoding", delimited.detect_encoding(is_utf8(content_without_bom))
            )
            .withColumn("text", delimited.decode(content_without_bom, col("encoding")))
            .select(
                "path",
                "encoding",
                delimited.first_record(col("text")).alias("header"),
                *self._as_one_piece(),
                delimited.split_records(col("text")).alias("records"),
            )
        )

    def among(self, paths: DataFrame) -> Iterator[FileSet]:
        selected = materialize(
            paths.select("path"), first=F.min("path"), last=F.max("path")
        )
        if selected.n_rows:
            # The range filter lets Parquet skip row groups that contain none of the selected files.
            pruned_df = self._table.filter(
                col("path").between(selected.figures["first"], selected.figures["last"])
            )
            files_df = pruned_df.join(broadcast_if_small(selected), "path", "left_semi")
            yield PackedFiles(files_df, self.conventions, self._size)

    def _files(self, suffixes: Sequence[str]) -> DataFrame:
        return self._table.filter(is_quotation_file(col("path"), suffixes))

    def _as_one_piece(self) -> tuple[Column, Column]:
        return lit(0).cast("long").alias("n_before"), (
            self._size > LARGE_FILE_BYTES
        ).alias("is_long")


class FolderFiles(FileSet):
    """Files in a directory tree of any depth, optionally limited to the paths in ``only``. They are listed once."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        conventions: IngestConfig = IngestConfig(),
        only: Sequence[str] = (),
    ) -> None:
        self.conventions = conventions
        self._spark = spark
        self._root = root
        self._folder = Folder.existing(spark, root)
        self._sources = [f"{root}/{path}" for path in only] or [root]
        self._scan = self._new_scan({})
        # A scan returns no row for an empty file, so take the paths from Spark's file index.
        paths = (
            list_indexed_files(self._scan)
            .select(self._path_of(col("uri")))
            .filter(is_quotation_file(col("path")))
        )
        listing = paths.join(
            self._with_paths(self._scan).select("path", "size"), "path", "left"
        ).fillna(0, ["size"])
        self._listing = materialize(
            listing, largest=F.max("size"), any_colon=bool_or(col("path").contains(":"))
        )

    def listing(self) -> DataFrame:
        return self._listing.table.select("path")

    def readable(self) -> DataFrame:
        empty_files = self._listing.table.filter(col("size") == 0).select(
            "path", lit(True).alias("is_empty")
        )
        files = empty_files.union(self._whole_files([TXT, CSV]).readable())
        return (
            files.union(self._large_files.readable().select("path", lit(False)))
            if self._large_files
            else files
        )

    def report_pieces(self) -> DataFrame:
        chunks = self._whole_files([TXT]).report_pieces()
        if self._large_files:
            return chunks.unionByName(
                self._large_files.report_pieces(self.conventions.encoding)
            )
        return chunks

    def delimited_pieces(self, suffixes: Sequence[str]) -> DataFrame:
        chunks = self._whole_files(suffixes).delimited_pieces(suffixes)
        return (
            chunks.unionByName(self._large_files.delimited_pieces(suffixes))
            if self._large_files
            else chunks
        )

    def among(self, paths: DataFrame) -> Iterator[FileSet]:
        return iter_file_batches(self._root, paths, self.conventions)

    @cached_property
    def _large_files(self) -> LargeFiles | None:
        if (self._listing.figures["largest"] or 0) <= WHOLE_FILE_BYTES:
            return None
        return LargeFiles(
            self._root, self._listing.table.filter(col("size") > WHOLE_FILE_BYTES)
        )

    @cached_property
    def _scans(self) -> list[DataFrame]:
        if not (self._listing.figures["any_colon"] and self._folder.is_local()):
            return [self._scan]
        has_colon = col("_metadata.file_name").contains(":")
        return [
            self._scan.filter(~has_colon),
            self._new_scan(NO_CHECKSUM_OPTIONS).filter(has_colon),
        ]

    def _new_scan(self, options: dict[str, str]) -> DataFrame:
        return (
            raw_reader(self._spark)
            .options(**RECURSIVE_READ_OPTIONS, **options)
            .load(self._sources, "binaryFile")
        )

    def _whole_files(self, suffixes: Sequence[str]) -> PackedFiles:
        # Spark evaluates filters on file metadata before opening any file.
        predicate = has_suffix(col("_metadata.file_name"), suffixes) & (
            col("_metadata.file_size") <= WHOLE_FILE_BYTES
        )
        files_df = reduce(
            DataFrame.union,
            (self._with_paths(scan.filter(predicate)) for scan in self._scans),
        )
        return PackedFiles(files_df, self.conventions, col("size"))

    def _with_paths(self, scan: DataFrame) -> DataFrame:
        path = self._path_of(col("_metadata.file_path"))
        return scan.select(path, col("_metadata.file_size").alias("size"), "content")

    def _path_of(self, uri: Column) -> Column:
        return to_relative_path(uri, self._folder.absolute_path()).alias("path")


def iter_file_batches(
    root: str, paths: DataFrame, conventions: IngestConfig
) -> Iterator[FileSet]:
    """Yield the files at ``paths`` under ``root`` in batches of ``FILES_PER_PORTION``, without listing other files."""
    selected = materialize(paths.select("path"))
    partitioned_df = selected.table.repartition(
        selected.n_rows // FILES_PER_PORTION + 1, "path"
    )
    path_iter = (row.path for row in partitioned_df.toLocalIterator())
    while batch := list(islice(path_iter, FILES_PER_PORTION)):
        yield FolderFiles(paths.sparkSession, root, conventions, only=batch)
