"""A partitioned Parquet table with atomic commits.

Spark's built-in overwrite deletes before it commits, so a failure midway would lose data. Here each write goes
to a new folder, and then a small manifest records the folders of each partition. Until that manifest
exists, readers see the previous version. Appends and upserts write only the incoming rows (merge-on-read):
readers filter out rows superseded by a later upsert until the partition is next compacted.
"""

import json
import math
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtally.functions.periods import timestamp_literal
from gridtally.operators.joins import LookupTable, estimate_total_bytes, union_all
from gridtally.schema import conform_to_schema, empty_dataframe
from gridtally.session import run_concurrently, with_settings
from gridtally.sources import files

# A partition is compacted into a single folder once it reaches this many folders.
MAX_FOLDERS = 64

# Approximate bytes sorted per compaction task. In memory, rows take dozens of times their size in Parquet.
SORT_BYTES = 128 * 1024 * 1024

_PARTITION = "part"
_WRITE_NO = "write_no"
_UPSERT_NO = "upsert_no"
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# Concurrent writers let a task write to a few partitions without first sorting all its rows by partition.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _Version:
    """The manifest of a table version: the folders of each partition and the last committed micro-batch ID.

    Rows in the ``upserts`` folders supersede earlier rows with the same ``keys``.
    """

    number: int = 0
    batch_id: int = -1
    seeded: bool = False
    schema: dict | None = None
    partitions: dict[str, list[str]] = field(default_factory=dict)
    upserts: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        names = (
            self.partitions
            if partitions is None
            else sorted(self.partitions.keys() & set(partitions))
        )
        return [folder for name in names for folder in self.partitions[name]]


class VersionedTable:
    """A single-writer, multi-reader table at ``path``.

    ``partition`` computes a row's partition value, which must be a short, non-null string that is safe as a
    folder name. ``rebalance`` shuffles rows before writing to produce well-sized files; disable it when
    writes have only a few partitions. Columns missing from the input are filled with nulls. A table that
    has never been written reads as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: Column,
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.partition = partition.cast("string")
        self.rebalance = rebalance
        self._last_seen = _find_latest_version(spark, self.path)
        self._own_folders: set[str] = set()

    def partitions(self) -> list[str]:
        """List the non-empty partitions."""
        return sorted(self._current().partitions)

    def partitions_present(self) -> Column:
        """Return an aggregate expression that collects the distinct partition values."""
        return F.sort_array(F.collect_set(self.partition))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later commits don't affect the result."""
        return _scan(self.spark, self.path, self._current(), self.schema, partitions)

    def matching(self, keys: DataFrame, time: str | None = None) -> DataFrame:
        """Return the stored rows that match a row of ``keys``, whose columns must determine the partition.

        The scan is pruned to those partitions and, if ``time`` is given, to the range of that key column.
        """
        if not self.partitions():
            return self.read()
        bound_aggs = (
            {"first": F.min(time).cast("string"), "last": F.max(time).cast("string")}
            if time
            else {}
        )
        lookup = LookupTable(
            keys.distinct(),
            keys.columns,
            partitions=self.partitions_present(),
            **bound_aggs,
        )

        def filter_by_keys(df: DataFrame) -> DataFrame:
            bounds = [timestamp_literal(lookup.measures[name]) for name in bound_aggs]
            return lookup.matching(
                df.filter(F.col(time).between(*bounds)) if time else df
            )

        return _scan(
            self.spark,
            self.path,
            self._current(),
            self.schema,
            lookup.measures["partitions"],
            filter_by_keys,
        )

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        condense: Transform = lambda df: df,
    ) -> None:
        """Append rows. Passing a stream's ``batch_id`` makes the write idempotent if the batch is replayed.

        ``condense`` is applied to the existing rows of any partition that this append compacts.
        """
        if self._holds(batch_id):
            return
        if fragmented := self._scattered():
            rows = union_all([rows, condense(self.read(fragmented))])
        self._commit(
            self._laid_out(rows, gather=bool(fragmented)), fragmented, batch_id
        )

    def replace(self, rows: DataFrame, partitions: Collection[str]) -> None:
        """Atomically drop ``partitions`` and add ``rows``."""
        self._commit(self._laid_out(rows), partitions)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        initial: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Insert ``rows``, replacing existing rows with the same key. All upserts must use the same ``keys``.

        The key must determine the partition. The first time ``initial`` is given, it seeds the table before the
        upsert, skipping keys that already exist. The call is safe to retry after a failure, and with a
        ``batch_id`` it is applied exactly once.
        """
        if initial is not None and not self._current().seeded:
            seed_df = _anti_join(
                conform_to_schema(initial, self.schema), self.read(), keys
            )
            with with_settings(self.spark, _CONCURRENT_WRITER_SETTINGS):
                self._commit(self._laid_out(seed_df), seeds=True)
        if self._holds(batch_id):
            return
        if fragmented := self._scattered():
            self._commit(self._laid_out(self.read(fragmented), gather=True), fragmented)
        self._commit(self._laid_out(rows), batch_id=batch_id, upsert_keys=keys)

    def merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        resolve: Callable[[DataFrame, DataFrame], DataFrame],
        initial: DataFrame | None = None,
    ) -> None:
        """Merge ``rows`` by rewriting their partitions. Costlier than ``upsert``, but reads stay plain scans.

        ``resolve`` takes the existing rows with matching keys and ``rows``, and returns the rows to keep. A table
        that has never been written is seeded with ``initial`` in the same commit.
        """
        lookup = LookupTable(
            rows.select(*keys).distinct(), keys, partitions=self.partitions_present()
        )
        affected = lookup.measures["partitions"]
        if initial is not None and self._current().number == 0:
            matched_df, unmatched_df = lookup.split(
                conform_to_schema(initial, self.schema),
                ruled_out=~self.partition.isin(affected),
            )
        elif affected:
            matched_df, unmatched_df = lookup.split(self.read(affected))
        else:
            return
        self.replace(union_all([unmatched_df, resolve(matched_df, rows)]), affected)

    def compact(self, file_bytes: int, sort_cols: Sequence[str]) -> None:
        """Rewrite partitions that have multiple folders or too many small files, sorted by ``sort_cols``.

        Output files are capped at about ``file_bytes`` and omit superseded rows. Readers see no change.
        Rows are sorted in chunks of about ``SORT_BYTES``, which are then concatenated into those files.
        """
        current, sizes_to_compact = self._current(), {}
        for name, folders in current.partitions.items():
            file_count, size = files.total_size(
                self.spark, *(f"{self.path}/{folder}" for folder in folders)
            )
            if len(folders) > 1 or file_count > 2 * math.ceil(size / file_bytes):
                sizes_to_compact[name] = size
        if sizes_to_compact:
            stored_df = _read_stored(
                self.spark, self.path, self.schema, current.folders(sizes_to_compact)
            )
            [estimated_bytes] = stored_df.agg(estimate_total_bytes(self.schema)).first()
            range_count = math.ceil(
                max(
                    estimated_bytes / SORT_BYTES,
                    sum(sizes_to_compact.values()) / file_bytes,
                )
            )
            sorted_df = self._read_in_ranges(
                sizes_to_compact, range_count, sort_cols
            ).sortWithinPartitions(_PARTITION, *sort_cols)
            self._commit(sorted_df, sizes_to_compact, file_bytes=file_bytes)

    def reclaim(self) -> None:
        """Delete folders that this instance wrote and has since replaced. Reads of older snapshots will fail.

        Folders written by other runs are never deleted; use ``list_unreferenced_folders`` to find them.
        """
        for folder in self._own_folders - set(self._current().folders()):
            files.remove_folder(self.spark, f"{self.path}/{folder}")
            self._own_folders.remove(folder)

    def next_version(self) -> int:
        """Return the version number of the next commit, starting from 1."""
        return self._current().number + 1

    def _current(self) -> _Version:
        self._last_seen = _find_latest_version(self.spark, self.path, self._last_seen)
        return self._last_seen

    def _holds(self, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id <= self._current().batch_id

    def _scattered(self) -> list[str]:
        return [
            name
            for name, folders in self._current().partitions.items()
            if len(folders) >= MAX_FOLDERS
        ]

    def _laid_out(self, rows: DataFrame, gather: bool = False) -> DataFrame:
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        partitioned_df = conform_to_schema(rows, self.schema).withColumn(
            _PARTITION, self.partition
        )
        return (
            partitioned_df.hint("rebalance", _PARTITION)
            if gather or self.rebalance
            else partitioned_df
        )

    def _read_in_ranges(
        self, partitions: Collection[str], count: int, sort_cols: Sequence[str]
    ) -> DataFrame:
        """Read the current rows with their partition column, in ``count`` ranges by it and ``sort_cols``."""

        def repartition_by_range(rows: DataFrame) -> DataFrame:
            return rows.withColumn(_PARTITION, self.partition).repartitionByRange(
                count, _PARTITION, *sort_cols
            )

        current = self._current()
        folders = set(current.folders(partitions))
        upserts = folders.intersection(current.upserts)
        if not upserts or not set(sort_cols) <= set(current.keys):
            return repartition_by_range(self.read(partitions))

        # All rows of a key land in the same range, which avoids a join. Range sampling would run that join twice.
        read = partial(_read_stored, self.spark, self.path, self.schema)
        stored_df = union_all(
            [
                read(folders - upserts),
                read(upserts).withColumn(_UPSERT_NO, F.col(_WRITE_NO)),
            ]
        )
        latest_upsert = F.max(_UPSERT_NO).over(
            Window.partitionBy(_PARTITION, *current.keys)
        )
        is_current = F.zeroifnull(_WRITE_NO) >= F.zeroifnull(_UPSERT_NO)
        return (
            repartition_by_range(stored_df)
            .withColumn(_UPSERT_NO, latest_upsert)
            .filter(is_current)
            .drop(_WRITE_NO, _UPSERT_NO)
        )

    def _commit(
        self,
        partitioned_df: DataFrame,
        replaced_partitions: Collection[str] = (),
        batch_id: int | None = None,
        upsert_keys: Sequence[str] = (),
        seeds: bool = False,
        file_bytes: int | None = None,
    ) -> None:
        previous = self._current()
        write_folder = f"data/{uuid.uuid4().hex}"
        versioned_df = partitioned_df.withColumn(_WRITE_NO, F.lit(previous.number + 1))
        versioned_df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).partitionBy(
            _PARTITION
        ).parquet(f"{self.path}/{write_folder}")

        partitions = {
            name: folders
            for name, folders in previous.partitions.items()
            if name not in replaced_partitions
        }
        upserts = sorted(
            set(previous.upserts) - set(previous.folders(replaced_partitions))
        )
        for entry in files.list_names(self.spark, f"{self.path}/{write_folder}"):
            name, folder = (
                entry.removeprefix(f"{_PARTITION}="),
                f"{write_folder}/{entry}",
            )
            if upsert_keys and name in partitions:
                upserts.append(folder)
            partitions[name] = [*partitions.get(name, []), folder]
            self._own_folders.add(folder)
        if file_bytes is not None:
            self._fill_files(write_folder, file_bytes)
        new_version = _Version(
            number=previous.number + 1,
            batch_id=previous.batch_id if batch_id is None else batch_id,
            seeded=previous.seeded or seeds,
            schema=self.schema.jsonValue(),
            partitions=partitions,
            upserts=upserts,
            keys=list(upsert_keys or previous.keys),
        )
        files.publish_text(
            self.spark,
            _version_path(self.path, new_version.number),
            json.dumps(asdict(new_version)),
        )
        self._last_seen = new_version

    def _fill_files(self, write_folder: str, file_bytes: int) -> None:
        """Concatenate adjacent files of an uncommitted write into files of up to ``file_bytes``."""
        folders = (
            f"{write_folder}/{entry}"
            for entry in files.list_names(self.spark, f"{self.path}/{write_folder}")
        )
        groups = (
            group
            for folder in folders
            for group in self._neighbours(folder, file_bytes)
        )
        concat_jobs = [
            partial(self._concatenate, group) for group in groups if len(group) > 1
        ]
        run_concurrently(
            self.spark, concat_jobs, at_once=self.spark.sparkContext.defaultParallelism
        )

    def _neighbours(self, folder: str, file_bytes: int) -> list[list[str]]:
        """Bin-pack a folder's files, in task order, into groups of up to ``file_bytes``."""
        groups, remaining_bytes = [], 0
        for name in sorted(
            files.list_names(self.spark, f"{self.path}/{folder}"),
            key=_parse_task_number,
        ):
            size = files.total_size(self.spark, f"{self.path}/{folder}/{name}").bytes
            if size > remaining_bytes:
                groups.append([])
                remaining_bytes = file_bytes
            groups[-1].append(f"{folder}/{name}")
            remaining_bytes -= size
        return groups

    def _concatenate(self, part_files: Sequence[str]) -> None:
        """Replace newly written files with a single file, streaming their rows in order."""
        staging_path = f"{self.path}/{part_files[0]}.draft"
        rows = union_all(
            _read_stored(self.spark, self.path, self.schema, [part_file])
            for part_file in part_files
        )
        rows.coalesce(1).write.options(
            **_NO_SUCCESS_MARKER_OPTIONS, maxRecordsPerFile=0
        ).parquet(staging_path)
        [name] = files.list_names(self.spark, staging_path)
        for part_file in part_files:
            files.remove_file(self.spark, f"{self.path}/{part_file}")
        files.move_file(
            self.spark, f"{staging_path}/{name}", f"{self.path}/{part_files[0]}"
        )
        files.remove_folder(self.spark, staging_path)


def read_versioned(
    spark: SparkSession, path: str, partitions: Collection[str] | None = None
) -> DataFrame:
    """Read the latest version of the table at ``path``, using the schema in its manifest."""
    current = _find_latest_version(spark, path)
    if current.number == 0:
        raise FileNotFoundError(f"No table at {path}")
    return _scan(spark, path, current, StructType.fromJson(current.schema), partitions)


def list_partition_folders(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Map each partition of a table to its folders, which stay the same as long as its rows do."""
    return _find_latest_version(spark, path).partitions


def list_unreferenced_folders(spark: SparkSession, path: str) -> list[str]:
    """List the data folders left by older versions and uncommitted writes, for a retention job to remove."""
    referenced = set(_find_latest_version(spark, path).folders())
    write_folders = (f"data/{name}" for name in files.list_names(spark, f"{path}/data"))
    folders = (
        f"{parent}/{name}"
        for parent in write_folders
        for name in files.list_names(spark, f"{path}/{parent}")
    )
    return [f"{path}/{folder}" for folder in folders if folder not in referenced]


def _version_path(path: str, number: int) -> str:
    return f"{path}/versions/{number:010}.json"


def _find_latest_version(
    spark: SparkSession, path: str, known: _Version = _Version()
) -> _Version:
    """Find the latest version by exponential search. Version numbers are contiguous, so no listing is needed."""
    number, stride = known.number, 1
    while stride:
        if files.exists(spark, _version_path(path, number + stride)):
            number, stride = number + stride, 2 * stride
        else:
            stride //= 2
    if number == known.number:
        return known
    return _Version(**json.loads(files.read_text(spark, _version_path(path, number))))


def _parse_task_number(file_name: str) -> int:
    return int(file_name.split("-")[1])


def _read_stored(
    spark: SparkSession, path: str, schema: StructType, entries: Collection[str]
) -> DataFrame:
    """Read all rows in the given folders or files, including superseded ones, with their write number."""
    reader = spark.read.schema(StructType([*schema]).add(_WRITE_NO, "integer"))
    return reader.parquet(*(f"{path}/{entry}" for entry in sorted(entries)))


def _scan(
    spark: SparkSession,
    path: str,
    version: _Version,
    schema: StructType,
    partitions: Collection[str] | None,
    narrowed: Transform = lambda df: df,
) -> DataFrame:
    def read(folders: Collection[str]) -> DataFrame:
        return narrowed(_read_stored(spark, path, schema, folders))

    folders = set(version.folders(partitions))
    if not folders:
        return empty_dataframe(spark, schema)
    upserts = folders.intersection(version.upserts)
    merge_folders = {
        folder
        for group in version.partitions.values()
        if not upserts.isdisjoint(group)
        for folder in group
    }
    dfs = [read(folders - merge_folders)] if folders - merge_folders else []
    if upserts:
        latest_upserts_df = (
            read(upserts).groupBy(*version.keys).agg(F.max(_WRITE_NO).alias(_WRITE_NO))
        )
        is_older = F.zeroifnull(f"own.{_WRITE_NO}") < F.col(f"rival.{_WRITE_NO}")
        dfs.append(
            _anti_join(read(merge_folders), latest_upserts_df, version.keys, is_older)
        )
    return union_all(dfs).select(*schema.names)


def _anti_join(
    rows: DataFrame, rivals: DataFrame, keys: Sequence[str], *conditions: Column
) -> DataFrame:
    key_conditions = (
        F.col(f"own.{key}").eqNullSafe(F.col(f"rival.{key}")) for key in keys
    )
    return rows.alias("own").join(
        rivals.alias("rival"), [*key_conditions, *conditions], "left_anti"
    )
