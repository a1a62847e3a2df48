"""A versioned Parquet table with atomic partition overwrites, so readers never see a partial write."""

import json
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    day,
    floor,
    lit,
    month,
    pmod,
    raise_error,
    xxhash64,
    year,
    zeroifnull,
)
from pyspark.sql.types import StructType

from quotelab.scaling.workspace import GrowingTable
from quotelab.sources.editions import VersionedOutput
from quotelab.sources.filesystem import Folder, escape_glob

# Divisors that truncate a YYYYMMDD integer date to each period.
PERIOD_DIVISORS = {"year": 10_000, "month": 100, "day": 1}

UNPARTITIONED = "nothing"


class Split(NamedTuple):
    """A partition spec: a ``label`` stored with the table, and a ``part`` expression giving each row's partition ID."""

    label: str
    part: Column


def partition_by_period(date_column: str, period: str) -> Split:
    """Partition by calendar period, such as 2024, 202403 or 20240315. Rows with a null date go to partition 0."""
    date_key = (
        year(date_column).cast("long") * 10_000
        + month(date_column) * 100
        + day(date_column)
    )
    return Split(
        f"{period} of {date_column}",
        zeroifnull(floor(date_key / PERIOD_DIVISORS[period])),
    )


def partition_by_value(column: str) -> Split:
    """Partition by a low-cardinality, non-null integer column, such as a year or a batch ID."""
    return Split(column, col(column))


def partition_by_hash(column: str, num_buckets: int) -> Split:
    """Hash-partition by a column into a fixed number of buckets."""
    return Split(
        f"{num_buckets} buckets of {column}", pmod(xxhash64(column), num_buckets)
    )


def unpartitioned() -> Split:
    """Use a single partition, for tables that stay small."""
    return Split(UNPARTITIONED, lit(0))


class RevisableTable:
    """A partitioned table that is updated by overwriting whole partitions.

    Each version contains only the partitions it changes, and is published with a manifest that maps each partition
    to the version storing it. A job that stops before publishing has no effect on readers. A single-partition write
    only extends the previous manifest, so a stream that adds one partition per batch does not slow down over time.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, split: Split
    ) -> None:
        self._spark = spark
        self._editions = VersionedOutput(spark, path)
        self._schema = schema
        self._split = split

    @classmethod
    def like(cls, df: DataFrame, path: str, split: Split) -> "RevisableTable":
        """Return the table at ``path``, using the schema of a batch or streaming DataFrame."""
        return cls(df.sparkSession, path, df.schema, split)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "RevisableTable":
        """Open an existing table as read-only."""
        output = VersionedOutput(spark, path)
        version = output.current_number()
        if version is None or not (manifest_json := output.note(version)):
            raise FileNotFoundError(f"There is no table at {path}")
        manifest = json.loads(manifest_json)
        split = Split(
            manifest["split"],
            raise_error("The table was opened for reading").cast("long"),
        )
        return cls(spark, path, StructType.fromJson(manifest["schema"]), split)

    def parts(self) -> list[int]:
        """Return the partition IDs of the current version."""
        return sorted(self._index())

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions, or of the whole table. Later writes do not affect the result."""
        return self._read(self._index(), partitions)

    def replace(self, df: DataFrame, emptied: Collection[int] = ()) -> None:
        """Overwrite the partitions present in ``df``, and clear any other partitions listed in ``emptied``."""
        self._replace(self._index(), df, emptied)

    def replace_part(self, partition: int, df: DataFrame) -> None:
        """Overwrite one partition without a shuffle. All rows of ``df`` must belong to that partition."""
        with self.new_part(partition) as staging_table:
            staging_table.append(df)

    @contextmanager
    def new_part(self, partition: int) -> Iterator[GrowingTable]:
        """Yield an empty staging table that replaces the partition if the block exits without an error."""
        parent_version, _ = next(self._notes(), (None, None))
        version = self._editions.next_number()
        staging_table = GrowingTable(
            self._spark,
            f"{self._editions.folder(version)}/part={partition}",
            self._schema,
        )
        yield staging_table
        if not staging_table.is_written:
            staging_table.append(staging_table.read())
        self._publish(
            version,
            {partition: version},
            None if self._split.label == UNPARTITIONED else parent_version,
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> list[int]:
        """Rewrite the affected partitions as ``merge_fn(existing_df, updates_df)`` and return their IDs."""
        partitions = [
            row[0] for row in updates_df.select(self._split.part).distinct().collect()
        ]
        if partitions:
            index = self._index()
            self._replace(
                index,
                merge_fn(self._read(index, partitions), updates_df),
                emptied=partitions,
            )
        return partitions

    def unused_folders(self) -> list[str]:
        """Return the version directories no longer referenced, for a retention policy to delete while the table is idle."""
        referenced_versions = {
            *self._index().values(),
            *(version for version, _ in self._notes()),
        }
        return sorted(
            map(
                self._editions.folder,
                set(self._editions.numbers()) - referenced_versions,
            )
        )

    def _read(
        self, index: dict[int, int], partitions: Collection[int] | None
    ) -> DataFrame:
        selected = (
            index.keys() if partitions is None else index.keys() & set(partitions)
        )
        paths = [
            escape_glob(f"{self._editions.folder(index[partition])}/part={partition}")
            for partition in sorted(selected)
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _replace(
        self, index: dict[int, int], df: DataFrame, emptied: Collection[int]
    ) -> None:
        version = self._editions.next_number()
        version_dir = self._editions.folder(version)
        partitioned_df = df.select(*self._schema.names, self._split.part.alias("part"))
        partitioned_df.hint("rebalance", "part").write.parquet(
            version_dir, partitionBy="part"
        )
        partition_dirs = [
            name
            for name in Folder(self._spark, version_dir).names()
            if name.startswith("part=")
        ]
        retained_index = {
            partition: index[partition] for partition in index.keys() - set(emptied)
        }
        self._publish(
            version,
            retained_index
            | {int(name.removeprefix("part=")): version for name in partition_dirs},
        )

    def _notes(self) -> Iterator[tuple[int, dict[str, Any]]]:
        """Yield ``(version, manifest)`` for the current version, then for each ancestor whose manifest it extends."""
        version = self._editions.current_number()
        while version is not None and (manifest_json := self._editions.note(version)):
            manifest = json.loads(manifest_json)
            if manifest["split"] != self._split.label:
                raise ValueError(
                    f"The table is split by {manifest['split']}, not by {self._split.label}"
                )
            yield version, manifest
            version = manifest.get("extends")

    def _index(self) -> dict[int, int]:
        oldest_first = reversed(list(self._notes()))
        return {
            int(partition): version
            for _, manifest in oldest_first
            for partition, version in manifest["parts"].items()
        }

    def _publish(
        self, version: int, index: dict[int, int], parent_version: int | None = None
    ) -> None:
        manifest = {
            "split": self._split.label,
            "schema": self._schema.jsonValue(),
            "parts": index,
            "extends": parent_version,
        }
        self._editions.publish(version, json.dumps(manifest, sort_keys=True))
