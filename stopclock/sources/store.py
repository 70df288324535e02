"""Versioned output tables with atomic commits, so an interrupted job cannot corrupt them.

Spark's built-in overwrite deletes before it writes, so a failure in between loses data, and it cannot
replace files that the same job reads. Here every write goes to a new folder of ordinary
partitioned Parquet or CSV files. A small version file listing the current folders is committed last::

    history/write=5f0c.../service_date=2025-04-01/part-....parquet
    history/write=9b21.../service_date=2025-04-02/part-....parquet
    history/_versions/000000002.json

Readers use the latest version file, so changes become visible atomically. Writes never delete anything;
:mod:`stopclock.plans.expiry` handles unreferenced folders. A table supports only one writer at a time.
"""

from __future__ import annotations

import bz2
import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopclock.operators.layout import create_empty_df
from stopclock.sources.bzip2_parts import write_bzip2_csv
from stopclock.sources.filesystem import Folder, cache_written_folders
from stopclock.sources.schemas import Schema, to_ddl

log = logging.getLogger(__name__)

Partition = tuple[object, ...]
"""Values of a table's partition columns, or of a prefix of them."""

Metadata = Mapping[str, Any]
"""Table metadata recorded by writers. Each entry carries over until a later commit overwrites it."""

# Maximum number of appends a partition can accumulate before it is worth compacting.
MAX_PIECES = 16

# Multiline CSV files are not splittable and are read by a single task, so cap their size.
MAX_ROWS_PER_CSV_FILE = 1_000_000

_FEW_PARTITIONS_THRESHOLD = 4

# Folder names for null and empty-string partition values. Spark would write both to the default partition.
_SPECIAL_PARTITION_NAMES = {None: "__HIVE_DEFAULT_PARTITION__", "": "__EMPTY_TEXT__"}


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with the read and write options needed for a lossless round trip.

    ``extra_files`` maps file names to contents; these files are added to every written folder.
    """

    source: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)
    extra_files: Mapping[str, bytes] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
        """Write ``df`` to a new folder at ``path``."""
        if (self.source, self.write_options.get("compression")) == ("csv", "bzip2"):
            write_bzip2_csv(
                df, path, partition_by, header=self.write_options["header"] == "true"
            )
        else:
            df.write.options(**self.write_options).partitionBy(*partition_by).save(
                path, self.source
            )


_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Null is written as an empty field and an empty string as "". The reader only distinguishes them if
# nullValue is something else, so use Unicode noncharacters, which should not occur in real text.
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": "true",
    "nullValue": "\ufdd0\ufdd1",
    "mode": "FAILFAST",
}
_CSV_WRITE_OPTIONS = {**_CSV_DIALECT, "maxRecordsPerFile": str(MAX_ROWS_PER_CSV_FILE)}

PARQUET = FileFormat("parquet")
CSV = FileFormat("csv", _CSV_WRITE_OPTIONS, _CSV_READ_OPTIONS)
BZIP2_CSV = FileFormat(
    "csv", {**_CSV_WRITE_OPTIONS, "compression": "bzip2"}, _CSV_READ_OPTIONS
)


def make_concatenable_bzip2_format(header: Sequence[str]) -> FileFormat:
    """Build a format in which a folder's ``.bz2`` files, concatenated in name order, form one compressed CSV file.

    bzip2 streams can be concatenated, so the rows are written in parallel and the header goes in a separate file.
    """
    return FileFormat(
        "csv",
        {**BZIP2_CSV.write_options, "header": "false"},
        {**BZIP2_CSV.read_options, "header": "false", "pathGlobFilter": "part-*"},
        {"header.csv.bz2": bz2.compress(f"{','.join(header)}\n".encode())},
    )


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot after a commit: its data folders and its metadata (``facts``)."""

    number: int = 0
    folders: Sequence[str] = ()
    facts: Metadata = field(default_factory=dict)

    def writes_by_partition(self) -> dict[Partition, list[str]]:
        """Map each partition to the names of the writes that hold its rows. They change whenever its rows do."""
        writes: dict[Partition, list[str]] = {}
        for folder in self.folders:
            writes.setdefault(_parse_partition(folder), []).append(
                folder.partition("/")[0]
            )
        return writes


@dataclass(frozen=True)
class StoredTable:
    """A versioned table under ``root`` that can be updated in full or by partition.

    With ``regroup``, rows are rebalanced by partition before writing, which produces a few evenly
    sized files: small partitions share a task and large ones are split across many. Disable it when
    each task already holds rows from only a few partitions. ``sort_by`` lists SQL expressions to
    sort each file by and always triggers a rebalance. ``label`` is a prefix for write folder names,
    for writers that need to identify their own folders later.
    """

    spark: SparkSession
    root: str
    schema: Schema
    partition_by: Sequence[str] = ()
    file_format: FileFormat = PARQUET
    regroup: bool = True
    sort_by: Sequence[str] = ()
    label: str = ""

    def version(self) -> TableVersion:
        """Return the current version, whose number is 0 if the table has never been written.

        Version numbers are contiguous, so exponential search finds the latest without a directory listing.
        """
        versions_dir = self._versions()
        number = 0
        step = 1
        while versions_dir.has(_version_file_name(number + step)):
            number, step = number + step, 2 * step
        while step := step // 2:
            number += step * versions_dir.has(_version_file_name(number + step))
        if not number:
            return TableVersion()
        version_data = json.loads(versions_dir.read(_version_file_name(number)))
        return TableVersion(
            number, version_data["folders"], version_data.get("facts", {})
        )

    def folders(self, partitions: Iterable[Partition] | None = None) -> list[str]:
        """Return the current data paths for ``partitions``, or for all partitions by default."""
        current_folders = self.version().folders
        selected_folders = (
            current_folders
            if partitions is None
            else _filter_folders_by_partition(current_folders, partitions)
        )
        return [f"{self.root}/{folder}" for folder in selected_folders]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        folders = self.folders(partitions)
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.options(
            basePath=self.root, **self.file_format.read_options
        )
        df = reader.load(
            folders, self.file_format.source, to_ddl({**self.schema, "write": "string"})
        )
        return self._columns(df, _SPECIAL_PARTITION_NAMES[""], becomes="")

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partitions in ``df``. The result scales with the folder count, not the row count."""
        return [
            tuple(values)
            for values in df.select(*self.partition_by).distinct().collect()
        ]

    def within(self, df: DataFrame, partitions: Iterable[Partition]) -> DataFrame:
        """Filter ``df`` to the rows in ``partitions``. The table must have exactly one partition column."""
        (column,) = self.partition_by
        values = [value for (value,) in partitions]
        in_partitions = (
            F.col(column)
            .cast("string")
            .isin([str(value) for value in values if value is not None])
        )
        return df.filter(
            F.coalesce(in_partitions, F.lit(False))
            | (F.isnull(column) & F.lit(None in values))
        )

    def overwrite(self, df: DataFrame, **metadata: Any) -> None:
        """Overwrite the entire table with ``df``."""
        self._publish(self.version(), self._write(df), metadata)

    def append(self, df: DataFrame, **metadata: Any) -> list[Partition]:
        """Append ``df`` to the table and return the partitions that were written."""
        base_version = self.version()
        new_folders = self._write(df)
        self._publish(base_version, [*base_version.folders, *new_folders], metadata)
        return [_parse_partition(folder) for folder in new_folders]

    def replace(
        self, df: DataFrame, partitions: Sequence[Partition] = (), **metadata: Any
    ) -> list[Partition]:
        """Overwrite the partitions present in ``df``, and truncate any others listed in ``partitions``.

        All remaining partitions keep their files. Returns the partitions that were written. If only a
        few partitions are given, the rows are assumed to belong to them and are not rebalanced.
        """
        base_version = self.version()
        new_folders = self._write(
            df, few_partitions=0 < len(partitions) <= _FEW_PARTITIONS_THRESHOLD
        )
        written_partitions = [_parse_partition(folder) for folder in new_folders]
        stale_folders = set(
            _filter_folders_by_partition(
                base_version.folders, [*written_partitions, *partitions]
            )
        )
        self._publish(
            base_version,
            [
                *(
                    folder
                    for folder in base_version.folders
                    if folder not in stale_folders
                ),
                *new_folders,
            ],
            metadata,
        )
        return written_partitions

    def consolidate(
        self,
        still_growing: Iterable[Partition] = (),
        thin: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Compact partitions fragmented by appends, applying ``thin`` to their rows. Skips those in ``still_growing``."""
        current_folders = self.version().folders
        folder_counts = Counter(
            map(
                _parse_partition,
                set(current_folders)
                - set(_filter_folders_by_partition(current_folders, still_growing)),
            )
        )
        fragmented = [
            partition
            for partition, count in folder_counts.items()
            if count > MAX_PIECES
        ]
        if fragmented:
            self.replace(thin(self.read(fragmented)))

    def superseded_folders(self) -> list[str]:
        """Return the paths not referenced by the current version: replaced data and uncommitted writes.

        They are safe to delete once no job that started earlier is still running.
        """
        existing_folders = Folder(self.spark, self.root).matching(
            self._folder_pattern("write=*")
        )
        return [
            f"{self.root}/{folder}"
            for folder in sorted(set(existing_folders) - set(self.version().folders))
        ]

    def _write(self, df: DataFrame, few_partitions: bool = False) -> list[str]:
        df = self._columns(df, "", becomes=_SPECIAL_PARTITION_NAMES[""])
        if self.sort_by or (self.regroup and not few_partitions):
            df = df.hint("rebalance", *self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *map(F.expr, self.sort_by))
        write_folder = f"write={self.label}{uuid.uuid4().hex}"
        self.file_format.write(df, f"{self.root}/{write_folder}", self.partition_by)
        new_folders = Folder(self.spark, self.root).matching(
            self._folder_pattern(write_folder)
        )
        cache_written_folders(
            self.spark,
            f"{self.root}/{write_folder}",
            (f"{self.root}/{folder}" for folder in new_folders),
        )
        for name, content in self.file_format.extra_files.items():
            for folder in new_folders:
                Folder(self.spark, f"{self.root}/{folder}").create(name, content)
        return new_folders

    def _columns(self, df: DataFrame, old_value: str, becomes: str) -> DataFrame:
        """Select the table's columns, replacing ``old_value`` with ``becomes`` in string partition columns."""
        string_columns = [
            name for name in self.partition_by if self.schema[name] == "string"
        ]
        replacement_exprs = {
            name: f"if({name} = '{old_value}', '{becomes}', {name}) AS {name}"
            for name in string_columns
        }
        return df.selectExpr(
            *(replacement_exprs.get(name, name) for name in self.schema)
        )

    def _publish(
        self, before: TableVersion, folders: Sequence[str], metadata: Metadata
    ) -> None:
        version = TableVersion(before.number + 1, folders, {**before.facts, **metadata})
        self._versions().create(
            _version_file_name(version.number), json.dumps(asdict(version), indent=1)
        )
        log.info("Published version %d of %s", version.number, self.root)

    def _folder_pattern(self, write_folder: str) -> str:
        return "/".join(
            [write_folder, *(f"{column}=*" for column in self.partition_by)]
        )

    def _versions(self) -> Folder:
        return Folder(self.spark, f"{self.root}/_versions")


def partition_name(value: object) -> str:
    """Convert a partition value to a string for use in table metadata. The string selects the same partition."""
    return _SPECIAL_PARTITION_NAMES.get(value, str(value))


def _version_file_name(number: int) -> str:
    return f"{number:09d}.json"


def _parse_partition(folder: str) -> Partition:
    return tuple(
        unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:]
    )


def _filter_folders_by_partition(
    folders: Iterable[str], partitions: Iterable[Partition]
) -> list[str]:
    """Return the folders that belong to any of ``partitions``."""
    prefixes = {tuple(map(partition_name, partition)) for partition in partitions}
    depths = {len(partition) for partition in prefixes}
    return [
        folder
        for folder in folders
        if any(_parse_partition(folder)[:depth] in prefixes for depth in depths)
    ]
