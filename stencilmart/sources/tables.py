"""Parquet tables in the Spark catalog with copy-on-write updates.

Parquet has no ``UPDATE`` or ``DELETE``, so each change is written to a new version folder and the
catalog location is updated afterwards. Until then, or if the write fails, readers see the previous
version, and tasks retried during the write can still read their input. Concurrent writes to the
same table are not supported.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stencilmart.session import session_option, run_concurrently
from stencilmart.sources.folders import ScratchFolder, qualify_path, glob, make_folder

log = logging.getLogger(__name__)

Partition = tuple[str | None, ...]
"""The values of a table's partition columns, as strings."""

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableExistsError(RuntimeError):
    """Raised when creating a table that already exists."""


def validate_identifier(name: str) -> str:
    """Validate that a name is a safe SQL identifier of ASCII letters, digits and underscores."""
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain name")
    return name


def validate_prefix(prefix: str) -> str:
    """Validate that a prefix is empty or a valid identifier."""
    return prefix and validate_identifier(prefix)


def rebalance_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Shuffle rows so that small partitions go to one task each and large ones are split."""
    return df.hint("rebalance", *partition_by)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), arranged: bool = False
) -> None:
    """Write Parquet to a new folder, rebalancing by partition first unless ``arranged`` is set."""
    if not partition_by:
        df.write.parquet(path)
        return
    writer = (
        df if arranged else rebalance_by_partition(df, partition_by)
    ).write.partitionBy(*partition_by)
    # Many small files cost more to open than their size suggests, so keep parallelism high.
    min_size_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    with session_option(df.sparkSession, min_size_key, "1k"):
        writer.parquet(path)


def _sql_string_literal(text: str | None) -> str:
    if text is None:
        return "null"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _as_partition(values: Iterable[object]) -> Partition:
    return tuple(None if value is None else str(value) for value in values)


def _parse_partition(path: str, depth: int) -> Partition:
    values = (unquote(segment.split("=", 1)[1]) for segment in path.split("/")[-depth:])
    return tuple(None if value == _NULL_PARTITION else value for value in values)


class Table:
    """An external Parquet table whose files are stored under its database's location."""

    def __init__(self, spark: SparkSession, database: str, name: str) -> None:
        self.spark = spark
        self.database = validate_identifier(database)
        self.name = validate_identifier(name)
        self.sql_name = f"`{database}`.`{name}`"
        self._in_use: dict[ScratchFolder, set[Partition]] = {}

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.sql_name)

    def read(self) -> DataFrame:
        """Read the full table."""
        return self.spark.table(self.sql_name)

    def refresh(self) -> Table:
        """Invalidate this session's cache of the table to pick up external changes."""
        self.spark.catalog.refreshTable(self.sql_name)
        return self

    def read_partitions(self, partitions: Iterable[Sequence[object]]) -> DataFrame:
        """Read the given partitions, pruning the rest."""
        return self.read().where(self.in_partitions(partitions))

    def in_partitions(self, partitions: Iterable[Sequence[object]]) -> str:
        """Build a SQL predicate that matches rows in any of the given partitions."""
        predicates = [
            " AND ".join(self._terms(_as_partition(p), "<=>")) for p in partitions
        ]
        return " OR ".join(predicates) or "false"

    @cached_property
    def partition_columns(self) -> list[str]:
        """The columns that the table is partitioned by."""
        return self._describe().get("partition_columns", [])

    def partitions(self) -> set[Partition]:
        """Return the partitions registered in the catalog, including empty ones."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.sql_name}").collect()
        return {
            _parse_partition(row.partition, len(self.partition_columns)) for row in rows
        }

    def properties(self) -> dict[str, str]:
        """Return the table properties from the catalog."""
        return self._describe().get("table_properties", {})

    def set_property(self, key: str, value: str) -> None:
        """Set a table property in the catalog."""
        self._alter(
            f"SET TBLPROPERTIES ({_sql_string_literal(key)} = {_sql_string_literal(value)})"
        )

    def create(
        self, df: DataFrame, partition_by: Sequence[str] = (), distinct: bool = False
    ) -> Table:
        """Create the table from ``df``, registering it only after all files are written."""
        self._refuse_existing()
        folder = self._write_version(df.distinct() if distinct else df, partition_by)
        self._register(df.schema, partition_by, folder.path)
        if partition_by:
            self._add_partitions(self._partitions_in(folder))
        return self

    def create_keyed(
        self,
        df: DataFrame,
        key: str,
        num_buckets: int,
        partition_by: Sequence[str] = (),
    ) -> Table:
        """Create the table bucketed and sorted by ``key`` so per-key operations avoid a shuffle."""
        self._refuse_existing()
        writer = df.write.format("parquet").option("path", self._new_folder().path)
        writer = (
            writer.partitionBy(*partition_by).bucketBy(num_buckets, key).sortBy(key)
        )
        writer.saveAsTable(self.sql_name)
        return self

    def create_empty(self, schema: str, partition_by: Sequence[str] = ()) -> Table:
        """Create an empty table. If two calls race, the catalog lets only one succeed."""
        self._refuse_existing()
        folder = self._new_folder()
        make_folder(self.spark, folder.path)
        self._register(StructType.fromDDL(schema), partition_by, folder.path)
        return self

    def ensure(self, schema: str, partition_by: Sequence[str] = ()) -> Table:
        """Create an empty table if it does not exist."""
        return self if self.exists() else self.create_empty(schema, partition_by)

    def attach(self, path: str) -> Table:
        """Register existing Parquet files as this table without copying them."""
        location = _sql_string_literal(qualify_path(self.spark, path))
        self.spark.sql(
            f"CREATE TABLE {self.sql_name} USING parquet LOCATION {location}"
        )
        return self

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by position."""
        expected = len(self.read().columns)
        actual = len(df.columns)
        if actual != expected:
            raise ValueError(
                f"{self.sql_name} has {expected} columns, the new rows have {actual}"
            )
        df.write.insertInto(self.sql_name)
        # A micro-batch belongs to a separate session, and its write refreshes only that session.
        self.refresh()

    def replace(self, df: DataFrame) -> Table:
        """Atomically overwrite an unpartitioned table with ``df``, which may read from it."""
        if not self.exists():
            return self.create(df)
        if self.partition_columns:
            raise ValueError(
                f"{self.sql_name} is partitioned; replace its partitions instead"
            )
        folder = self._write_version(self._conform(df))
        self._alter(f"SET LOCATION {_sql_string_literal(folder.path)}")
        self._supersede(folder, {()})
        return self

    def replace_partitions(
        self,
        df: DataFrame,
        also: Iterable[Sequence[object]] = (),
        arranged: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``also``.

        All files are written first, then each partition is committed separately. If a commit
        fails, the others are rolled back; if the process crashes, repeat the call to recover.
        Set ``arranged`` to skip the shuffle when each task already holds rows from only a few
        partitions.
        """
        folder = self._write_version(
            self._conform(df), self.partition_columns, arranged
        )
        written = self._partitions_in(folder)
        truncated = {
            p: self._path_of(folder, p)
            for p in map(_as_partition, also)
            if p not in written
        }
        for path in truncated.values():
            make_folder(self.spark, path)
        self._commit(folder, written | truncated)

    def replace_partition(self, partition: Sequence[object], df: DataFrame) -> None:
        """Overwrite one partition, preserving row order. ``df`` omits the partition columns."""
        fields = [
            field
            for field in self.read().schema
            if field.name not in self.partition_columns
        ]
        folder = self._write_version(df.to(StructType(fields)))
        self._commit(folder, {_as_partition(partition): folder.path})

    def define_as(self, query: str) -> Table:
        """Create or replace a view with this name from a SQL query."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name} AS {query}")
        return self

    def companion(self, ending: str) -> Table:
        """Return the table named ``<name>_<ending>`` in the same database."""
        return Table(self.spark, self.database, f"{self.name}_{ending}")

    def drop_partitions(self, partitions: set[Partition]) -> None:
        """Drop partitions from the catalog."""
        if partitions:
            self._alter(f"DROP IF EXISTS {', '.join(map(self._clause, partitions))}")
            self._release(partitions)

    def analyze(self, columns: Sequence[str]) -> None:
        """Compute column statistics and store them in the catalog for Spark's optimizer."""
        names = ", ".join(map(validate_identifier, columns))
        self.spark.sql(
            f"ANALYZE TABLE {self.sql_name} COMPUTE STATISTICS FOR COLUMNS {names}"
        )

    def drop(self) -> None:
        """Drop the table from the catalog and delete the files written by this instance.

        Other files are kept unless this is a managed table, in which case Spark deletes them.
        """
        self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name}")
        for partitions in self._in_use.values():
            partitions.clear()
        self.remove_superseded()

    def remove_superseded(self) -> None:
        """Delete the version folders that this instance wrote and has since fully superseded."""
        for folder in [
            folder for folder, partitions in self._in_use.items() if not partitions
        ]:
            folder.remove()
            del self._in_use[folder]

    def stale_folders(self) -> list[str]:
        """List unreferenced version folders from any run. Call only when no write is running."""
        live_paths = [self._describe().get("location", ""), *self.read().inputFiles()]
        live_segments = {segment for path in live_paths for segment in path.split("/")}
        versions = glob(self.spark, self._home, "version_*")
        return [
            path for path in versions if path.rsplit("/", 1)[1] not in live_segments
        ]

    @cached_property
    def _home(self) -> str:
        return (
            f"{self.spark.catalog.getDatabase(self.database).locationUri}/{self.name}"
        )

    def _describe(self, partition_spec: str = "") -> dict:
        result = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.sql_name} {partition_spec} AS JSON"
        )
        return json.loads(result.collect()[0][0])

    def _commit(self, folder: ScratchFolder, paths: dict[Partition, str]) -> None:
        """Point partitions at their new locations, rolling all of them back on error."""
        existing = list(self.partitions() & set(paths))
        lookups = (
            partial(self._describe, self._clause(partition)) for partition in existing
        )
        old_paths = {
            p: d["location"]
            for p, d in zip(existing, run_concurrently(self.spark, lookups))
        }
        added = {
            partition: path
            for partition, path in paths.items()
            if partition not in old_paths
        }
        try:
            self._add_partitions(added)
            self._move_partitions(
                {partition: paths[partition] for partition in existing}
            )
        except Exception:
            self._move_partitions(old_paths)
            self.drop_partitions(set(added))
            raise
        self._supersede(folder, set(paths))

    def _move_partitions(self, paths: dict[Partition, str]) -> None:
        clauses = (
            f"{self._clause(p)} SET LOCATION {_sql_string_literal(path)}"
            for p, path in paths.items()
        )
        run_concurrently(
            self.spark, (partial(self._alter, clause) for clause in clauses)
        )

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.sql_name} {clause}")

    def _refuse_existing(self) -> None:
        if self.exists():
            raise TableExistsError(f"{self.sql_name} already exists")

    def _conform(self, df: DataFrame) -> DataFrame:
        schema = self.read().schema
        return df.select(*schema.names).to(schema)

    def _new_folder(self) -> ScratchFolder:
        folder = ScratchFolder(self.spark, "version", self._home)
        self._in_use[folder] = {()}
        return folder

    def _write_version(
        self, df: DataFrame, partition_by: Sequence[str] = (), arranged: bool = False
    ) -> ScratchFolder:
        folder = self._new_folder()
        try:
            write_parquet(df, folder.path, partition_by, arranged)
        except Exception:
            folder.remove()
            raise
        return folder

    def _release(self, partitions: set[Partition]) -> None:
        for live_partitions in self._in_use.values():
            live_partitions -= partitions

    def _supersede(self, folder: ScratchFolder, partitions: set[Partition]) -> None:
        self._release(partitions)
        self._in_use[folder] = partitions

    def _register(
        self, schema: StructType, partition_by: Sequence[str], path: str
    ) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.sql_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"{partition_clause} LOCATION {_sql_string_literal(path)}"
        )
        self.partition_columns = list(partition_by)

    def _terms(self, partition: Partition, operator: str) -> list[str]:
        pairs = zip(self.partition_columns, partition, strict=True)
        return [
            f"{column} {operator} {_sql_string_literal(value)}"
            for column, value in pairs
        ]

    def _clause(self, partition: Partition) -> str:
        return f"PARTITION ({', '.join(self._terms(partition, '='))})"

    def _path_of(self, folder: ScratchFolder, partition: Partition) -> str:
        values = (
            _NULL_PARTITION if v is None else quote(v, safe="") for v in partition
        )
        pairs = zip(self.partition_columns, values, strict=True)
        return "/".join(
            [folder.path, *(f"{column}={value}" for column, value in pairs)]
        )

    def _partitions_in(self, folder: ScratchFolder) -> dict[Partition, str]:
        levels = [f"{column}=*" for column in self.partition_columns]
        paths = glob(self.spark, folder.path, "/".join(levels))
        return {_parse_partition(path, len(levels)): path for path in paths}

    def _add_partitions(self, paths: dict[Partition, str]) -> None:
        if paths:
            clauses = (
                f"{self._clause(p)} LOCATION {_sql_string_literal(path)}"
                for p, path in paths.items()
            )
            self._alter(f"ADD {' '.join(clauses)}")


@dataclass(frozen=True)
class TableFamily:
    """A group of tables in one database that share a name prefix."""

    spark: SparkSession
    database: str
    prefix: str = ""

    def __post_init__(self) -> None:
        validate_identifier(self.database)
        validate_prefix(self.prefix)

    @classmethod
    def create(
        cls, spark: SparkSession, database: str, location: str | None = None
    ) -> TableFamily:
        """Create an empty database, by default in Spark's warehouse directory."""
        location_clause = (
            ""
            if location is None
            else f"LOCATION {_sql_string_literal(qualify_path(spark, location))}"
        )
        spark.sql(
            f"CREATE DATABASE `{validate_identifier(database)}` {location_clause}"
        )
        return cls(spark, database)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> TableFamily:
        """Create an empty, uniquely named database in the shared scratch folder."""
        folder = ScratchFolder(spark, label)
        log.info("writing to the database %s in %s", folder.name, folder.path)
        return cls.create(spark, folder.name, folder.path)

    def with_prefix(self, prefix: str) -> TableFamily:
        """Return the family with the given prefix in the same database."""
        return replace(self, prefix=prefix)

    def table(self, name: str) -> Table:
        """Return a handle to the table ``<prefix><name>``, which need not exist yet."""
        return Table(self.spark, self.database, self.prefix + name)

    def existing_tables(self, ending: str = "") -> list[Table]:
        """List the family's tables in the catalog, optionally filtered by name suffix."""
        pattern = _sql_string_literal(f"{self.prefix}*{validate_prefix(ending)}")
        rows = self.spark.sql(
            f"SHOW TABLES IN `{self.database}` LIKE {pattern}"
        ).collect()
        return [
            Table(self.spark, self.database, t.tableName)
            for t in rows
            if not t.isTemporary
        ]
