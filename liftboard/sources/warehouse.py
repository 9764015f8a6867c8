"""Typed Parquet tables in Spark's catalog, overwritten by writing a new version and pointing the catalog at it.

Each version is stored in ``<root>/<name>/<number>_<label>_<token>/``. A version is committed once Spark writes
its ``_SUCCESS`` marker, so readers never see a partial write and an interrupted job needs no recovery. The label
identifies the load or build that produced the version, which jobs use to determine where to resume.

Data is never deleted: :meth:`StoredTable.superseded` lists the paths a retention policy may remove. Concurrent
writers to the same table are not supported.
"""

import hashlib
import logging
import re
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liftboard.functions.dates import event_date, period_start
from liftboard.sources import files, scratch
from liftboard.sources.schemas import build_schema

_LOG = logging.getLogger(__name__)
_VERSION_PATTERN = re.compile(r"\d{8}_(?P<label>[A-Za-z0-9.-]+)_[0-9a-f]{8}")
_SUCCESS_MARKER = "_SUCCESS"
_STREAM_METADATA_DIR = "_spark_metadata"
# A merge-on-read table is compacted into a single partition once it has this many partitions.
_COMPACTION_THRESHOLD = 10
_COMPACTION_LABEL = "compaction"
# Relocating a partition needs its own statement and takes about as long as adding this many to a new catalog entry.
_ADDITIONS_PER_MOVE = 20


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    ``order_by`` sorts rows globally and requires a shuffle; ``sort_files_by`` sorts within each file and does not.
    At most one of the following applies:

    - ``partition_by`` names a non-null date or integer column. Partitions are overwritten individually.
    - ``by_week`` partitions events by week, so that time-range queries can prune partitions.
    - ``merged_by`` maps every non-``key`` column to a SQL aggregate, making the table merge-on-read. A load only
      appends its own rows, which are aggregated with earlier rows of the same key at read time.
    """

    name: str
    comment: str
    schema: StructType
    key: tuple[str, ...] = ()
    order_by: tuple[str, ...] = ()
    sort_files_by: tuple[str, ...] = ()
    partition_by: str | None = None
    by_week: bool = False
    merged_by: Mapping[str, str] | None = None

    @property
    def folders_by(self) -> str | None:
        return (
            "event_week"
            if self.by_week
            else "layer_no" if self.merged_by else self.partition_by
        )

    @property
    def stored_schema(self) -> StructType:
        partition_fields = (
            build_schema(self.folders_by).fields
            if self.by_week or self.merged_by
            else []
        )
        return StructType([*self.schema.fields, *partition_fields])

    @property
    def stored_name(self) -> str:
        """The name of the physical table. A merge-on-read table is exposed in the catalog as a view over it."""
        return f"{self.name}_changes" if self.merged_by else self.name


def _partition_clause(spec: TableSpec, value: str) -> str:
    return f"PARTITION ({spec.folders_by} = {_quote_sql_string(value)})"


class ReportSpec(NamedTuple):
    """A report table whose schema is taken from its DataFrame."""

    name: str
    comment: str
    rows: DataFrame


class StoredTable:
    """A versioned table in a :class:`Warehouse`. It is registered on opening if its catalog entry is missing or stale."""

    def __init__(self, warehouse: "Warehouse", spec: TableSpec):
        self.spark = warehouse.spark
        self.spec = spec
        self.name = warehouse.full_name(spec.name)
        self.folder = warehouse.folder(spec)
        self._warehouse = warehouse
        self._versions = [
            entry.name
            for entry in files.list_entries(self.spark, self.folder)
            if _VERSION_PATTERN.fullmatch(entry.name)
            and files.exists(self.spark, self._path(entry.name, _SUCCESS_MARKER))
        ]
        self._partitions: dict[str, str] = {}
        for version in self._versions:
            self._adopt(version)
        if self.exists and not warehouse.is_registered(spec, self._versions[-1]):
            self._register()

    @property
    def exists(self) -> bool:
        return bool(self._versions)

    @property
    def labels(self) -> list[str]:
        """The labels of all committed versions, oldest first."""
        return [
            _VERSION_PATTERN.fullmatch(version)["label"] for version in self._versions
        ]

    @property
    def written_at(self) -> int:
        """The commit time of the latest version, in epoch milliseconds."""
        return files.list_entries(
            self.spark, self._path(self._versions[-1], _SUCCESS_MARKER)
        )[0].modified

    @property
    def next_version(self) -> int:
        return int(self._versions[-1][:8]) + 1 if self.exists else 1

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table has never been written."""
        return (
            self.spark.table(self.name).select(*self.spec.schema.names)
            if self.exists
            else self._empty()
        )

    def replace(self, df: DataFrame, label: str = "build") -> None:
        """Overwrite the table or, with ``partition_by``, only the partitions present in ``df``."""
        version = f"{self.next_version:08d}_{label}_{uuid.uuid4().hex[:8]}"
        if not _VERSION_PATTERN.fullmatch(version):
            raise ValueError(
                f"a label consists of letters, digits, dots and hyphens, unlike {label!r}"
            )
        writer = self._laid_out(df).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._path(version), partitionBy=self.spec.folders_by)

        was_registered = self.exists
        old_partitions = self._partitions
        self._versions.append(version)
        self._adopt(version)
        moved_count = sum(
            self._partitions.get(value) != path
            for value, path in old_partitions.items()
        )
        few_moved = moved_count <= 1 + len(old_partitions) / _ADDITIONS_PER_MOVE
        if (
            was_registered
            and few_moved
            and not self.spec.by_week
            and old_partitions.keys() <= self._partitions.keys()
        ):
            self._warehouse.relocate(
                self.spec, self._path(version), old_partitions, self._partitions
            )
        else:
            self._register()
        _LOG.info("Stored %s in %s", self.name, self._path(version))

    def recreate(self) -> None:
        """Reset a full-overwrite table by writing an empty version."""
        self.replace(self._empty())

    def append(self, df: DataFrame) -> None:
        """Append rows to the current version of a full-overwrite table."""
        if not self.exists:
            self.recreate()
        self._laid_out(df).write.insertInto(self.name)

    def merge(self, df: DataFrame, label: str) -> None:
        """Add a load to a merge-on-read table as a new partition, compacting once the threshold is reached."""
        self.replace(df.withColumn("layer_no", F.lit(self.next_version)), label)
        if len(self._partitions) >= _COMPACTION_THRESHOLD:
            self.replace(
                self.read().withColumn("layer_no", F.lit(0)), _COMPACTION_LABEL
            )

    def superseded(self) -> list[str]:
        """List the paths the table no longer references, excluding ``_SUCCESS`` markers, which must be kept."""
        candidate_versions = (
            self._versions
            if self.spec.partition_by or self.spec.merged_by
            else self._versions[:-1]
        )
        stored_paths = {
            self._path(version, entry.name)
            for version in candidate_versions
            for entry in files.list_entries(self.spark, self._path(version))
            if entry.name != _SUCCESS_MARKER
        }
        return sorted(stored_paths - set(self._partitions.values()))

    def _path(self, *parts: str) -> str:
        return "/".join((self.folder, *parts))

    def _empty(self) -> DataFrame:
        # limit(0) lets the optimiser treat this as an empty relation.
        return self.spark.createDataFrame([], self.spec.schema).limit(0)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        spec = self.spec
        if spec.by_week:
            df = df.withColumn("event_week", period_start(event_date(), "week"))
        # Select first so that a missing column raises an error; `to` alone would fill it with nulls.
        df = df.select(*spec.stored_schema.names).to(spec.stored_schema)
        # Sort by the partition column first, otherwise the writer would sort the rows again.
        partition_cols = [spec.folders_by] if spec.folders_by else []
        if spec.order_by:
            return df.orderBy(*partition_cols, *spec.order_by)
        return (
            df.sortWithinPartitions(*partition_cols, *spec.sort_files_by)
            if spec.sort_files_by
            else df
        )

    def _adopt(self, version: str) -> None:
        """Update the partition locations with the partitions written in ``version``."""
        names = (
            (
                entry.name
                for entry in files.list_entries(self.spark, self._path(version))
            )
            if self.spec.folders_by
            else ()
        )
        new_partitions = {
            name.partition("=")[2]: self._path(version, name)
            for name in names
            if "=" in name
        }
        is_compaction = (
            self.spec.merged_by
            and _VERSION_PATTERN.fullmatch(version)["label"] == _COMPACTION_LABEL
        )
        if is_compaction and new_partitions.keys() - {"0"}:
            raise ValueError(
                f"{self._path(version)} compacts only part of its table; rebuild that in a new folder"
            )
        self._partitions = (
            new_partitions
            if self.spec.by_week or is_compaction
            else self._partitions | new_partitions
        )

    def _register(self) -> None:
        self._warehouse.register(
            self.spec, self._path(self._versions[-1]), self._partitions
        )


class Warehouse:
    """A root directory of tables and the catalog database they are registered in.

    If ``root`` is omitted, a new directory in the cluster's shared scratch space is used. The ``database``
    name is derived from the root path, so that a warehouse never drops tables it does not own.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root or scratch.new_scratch_path(spark))
        self.database = (
            f"liftboard_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        self._tables: dict[str, StoredTable] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote_sql_string(self.root)}"
        )

    def full_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    def folder(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.name}"

    def table(self, spec: TableSpec) -> StoredTable:
        if spec.name not in self._tables:
            self._tables[spec.name] = StoredTable(self, spec)
        return self._tables[spec.name]

    def scan(self, spec: TableSpec) -> DataFrame:
        """Read an existing table, including ``event_week`` if it is partitioned by week."""
        if not self.table(spec).exists:
            # Tables written by Spark's streaming file sink have a metadata log instead of versions.
            if not files.exists(
                self.spark, f"{self.folder(spec)}/{_STREAM_METADATA_DIR}"
            ):
                raise LookupError(f"{spec.name} has not been built in {self.root}")
            if not self.is_registered(spec):
                self.register(spec, self.folder(spec))
            self.spark.catalog.refreshTable(self.full_name(spec.name))
        return self.spark.table(self.full_name(spec.name))

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the declared columns of an existing table."""
        return self.scan(spec).select(*spec.schema.names)

    def store(self, spec: TableSpec, df: DataFrame, label: str = "build") -> DataFrame:
        """Overwrite a table and return its stored contents."""
        self.table(spec).replace(df, label)
        return self.read(spec)

    def store_reports(self, *reports: ReportSpec) -> list[DataFrame]:
        """Overwrite report tables and return their stored contents. They are small, so they are written concurrently."""
        specs = (
            TableSpec(report.name, report.comment, report.rows.schema.toNullable())
            for report in reports
        )
        with ThreadPoolExecutor() as pool:
            # Wrap each call so that its thread gets its own copy of the caller's job group and other local properties.
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(self.store), spec, report.rows
                )
                for spec, report in zip(specs, reports)
            ]
        return [future.result() for future in futures]

    def is_registered(self, spec: TableSpec, version: str = "") -> bool:
        """Return whether the table is in the catalog and points at ``version``, if given."""
        if not self.spark.catalog.tableExists(self.full_name(spec.name)):
            return False
        table_info = self.spark.sql(
            f"SHOW TABLE EXTENDED IN {self.database} LIKE {_quote_sql_string(spec.stored_name)}"
        )
        return any(version in row.information for row in table_info.collect())

    def register(
        self,
        spec: TableSpec,
        location: str,
        partitions: Mapping[str, str] | None = None,
    ) -> None:
        """Drop and recreate a table's catalog entry. The table is external, so dropping it keeps the files.

        The new entry is built under a staging name and then renamed, so readers never see it with missing partitions.
        """
        name = self.full_name(spec.stored_name)
        staging_name = self.full_name(f"{spec.name}_next")
        partitioning = f"PARTITIONED BY ({spec.folders_by})" if spec.folders_by else ""
        self.spark.sql(f"DROP TABLE IF EXISTS {staging_name}")
        self.spark.sql(
            f"CREATE TABLE {staging_name} ({spec.stored_schema.toDDL()}) USING parquet {partitioning} "
            f"COMMENT {_quote_sql_string(spec.comment)} LOCATION {_quote_sql_string(location)}"
        )
        self._add_partitions(staging_name, spec, partitions or {})
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")
        if spec.merged_by:
            self.define_view(spec.name, spec.comment, self.merged_query(spec))

    def relocate(
        self,
        spec: TableSpec,
        location: str,
        old_paths: Mapping[str, str],
        new_paths: Mapping[str, str],
    ) -> None:
        """Update catalog locations in place. The table stays available, with each partition at its old or new version."""
        name = self.full_name(spec.stored_name)
        self._add_partitions(
            name,
            spec,
            {
                value: path
                for value, path in new_paths.items()
                if value not in old_paths
            },
        )
        for value in old_paths:
            if new_paths[value] != old_paths[value]:
                self.spark.sql(
                    f"ALTER TABLE {name} {_partition_clause(spec, value)} SET LOCATION {_quote_sql_string(new_paths[value])}"
                )
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(location)}")

    def _add_partitions(
        self, name: str, spec: TableSpec, partitions: Mapping[str, str]
    ) -> None:
        if partitions:
            clauses = (
                f"{_partition_clause(spec, value)} LOCATION {_quote_sql_string(path)}"
                for value, path in partitions.items()
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}")

    def merged_query(self, spec: TableSpec) -> str:
        """Return the SQL that aggregates a merge-on-read table to one row per key."""
        columns = ", ".join(
            f"{spec.merged_by.get(name, name)} AS {name}" for name in spec.schema.names
        )
        return f"SELECT {columns} FROM {self.full_name(spec.stored_name)} GROUP BY {', '.join(spec.key)}"

    def define_view(self, name: str, comment: str, query: str) -> DataFrame:
        view = self.full_name(name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} COMMENT {_quote_sql_string(comment)} AS {query}"
        )
        return self.spark.table(view)
