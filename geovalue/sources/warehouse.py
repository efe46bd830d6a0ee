"""Versioned Parquet tables under one root directory, with atomic, crash-safe writes.

Every write goes to a new directory and is committed only once Spark has written its `_SUCCESS`
marker. A table is its latest snapshot plus the appends and upserts written since, so the cost of an
update depends only on its own size. Nothing is overwritten, so readers of an older version can
finish. The storage's retention policy may remove old snapshots, but appends and upserts are the
record of which deliveries have been applied.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, map_entries, max_by, struct, xxhash64

from geovalue.filesystem import (
    ManagedFolder,
    escape_glob,
    exists,
    glob_paths,
    qualify_path,
)
from geovalue.functions.literals import string
from geovalue.scratch import scratch_path
from geovalue.sources.layout import Layout

DELETED, VERSION = "_deleted", "_version"
_SNAPSHOT_KINDS = ("replace", "compact")


class _Version(NamedTuple):
    """A table version, stored in a directory `version-<number>-<kind>-<delivery>-<attempt>`."""

    number: int
    kind: str
    delivery: str
    path: str

    @classmethod
    def at(cls, path: str) -> _Version:
        _, number, *description, _ = path.rsplit("/", 1)[1].split("-")
        return cls(int(number), *(description or ("replace", "")), path)


def fingerprint(rows: DataFrame) -> str:
    """Return a content-based delivery ID, so that a rerun can detect rows it already wrote."""
    values = [
        map_entries(c) if dtype.startswith("map") else rows[c]
        for c, dtype in rows.dtypes
    ]
    row_hash = xxhash64(*values, *(value.isNull() for value in values))
    row_count, hash_sum = rows.agg(
        count("*"), F.sum(row_hash.cast("decimal(20)"))
    ).first()
    return f"{row_count}_{int(hash_sum or 0) % 2**64:016x}"


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9]\w*", name, re.ASCII):
        raise ValueError(
            f"A name may hold only letters, digits and inner underscores: {name!r}"
        )
    return name


def _database_location(spark: SparkSession, database: str) -> str | None:
    if not spark.catalog.databaseExists(_validate_name(database)):
        return None
    return qualify_path(spark, unquote(spark.catalog.getDatabase(database).locationUri))


def _build_writer(rows: DataFrame, layout: Layout | None) -> DataFrameWriter:
    writer = layout.writer(rows) if layout else rows.write
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def _versions_source_sql(versions: Sequence[_Version]) -> str:
    """Return a SQL table reference that scans versions of one table with the same schema."""
    parents, names = zip(*(version.path.rsplit("/", 1) for version in versions))
    return (
        f"parquet.`{escape_glob(parents[0]).replace('`', '``')}/{{{','.join(names)}}}`"
    )


@dataclass(frozen=True)
class Warehouse:
    """The tables stored under `root`. Each table supports only one writer at a time.

    A table is either versioned (`replace`, `ensure`, `append`, `upsert`, `read`) or an append-only
    log of batches (`add_batch`, `read_batches`). If `database` is set, versioned tables can also be
    queried in SQL as `database.name`.
    """

    spark: SparkSession
    root: str
    database: str | None = None

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse on shared storage for the lifetime of the application."""
        return cls(spark, scratch_path(spark))

    @classmethod
    def of_database(
        cls, spark: SparkSession, database: str, root_if_new: str
    ) -> Warehouse:
        """Return the warehouse at a catalog database's location, falling back to `root_if_new`."""
        return cls(spark, _database_location(spark, database) or root_if_new, database)

    def folder(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{_validate_name(name)}"

    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def version(self, name: str) -> int:
        """Return the table's latest committed version number, or 0 if there is none."""
        return max((version.number for version in self._versions(name)), default=0)

    def read(self, name: str, as_of: float = math.inf) -> DataFrame:
        """Read the table at its latest version, or at the earlier version number `as_of`."""
        return self.spark.sql(self._statement(name, as_of))

    def replace(
        self, name: str, rows: DataFrame, layout: Layout | None = None
    ) -> DataFrame:
        """Atomically replace the table's contents with `rows` and return the stored snapshot."""
        path = self._write(name, "replace", "", rows, layout)
        return self.spark.read.schema(rows.schema).parquet(escape_glob(path))

    def ensure(
        self, name: str, build: Callable[[], DataFrame], layout: Layout | None = None
    ) -> DataFrame:
        """Return the table, creating it from `build` only if it has no committed version."""
        if not self.exists(name):
            return self.replace(name, build(), layout)
        self._register(name)
        return self.read(name)

    def append(
        self,
        name: str,
        rows: DataFrame,
        layout: Layout | None = None,
        delivery: str = "",
    ) -> DataFrame:
        """Atomically append `rows`, creating the table if needed, and return the full table.

        `delivery` is an idempotency key: the write is skipped if it has already been committed.
        """
        if base := self._versions(name)[:1]:
            empty_df = self.spark.sql(
                f"SELECT * FROM {_versions_source_sql(base)} LIMIT 0"
            ).drop(VERSION, DELETED)
            rows = empty_df.unionByName(rows, allowMissingColumns=True)
            if rows.dtypes != empty_df.dtypes:
                raise ValueError(f"The rows do not fit the columns of table {name}.")
        if self.delivered(name, delivery) is None:
            self._write(name, "append", delivery, rows, layout)
        return self.read(name)

    def upsert(
        self, name: str, rows: DataFrame, keys: Sequence[str], delivery: str = ""
    ) -> None:
        """Atomically upsert `rows` on `keys` without rewriting the table (merge-on-read).

        Each row replaces all existing rows with the same key. A row with `DELETED` set to true is a
        tombstone and only deletes them. Columns starting with an underscore are visible only in
        `changes`. The write is skipped if `delivery` has already been committed.
        """
        if self.delivered(name, delivery) is None:
            rows = (
                rows
                if DELETED in rows.columns
                else rows.withColumn(DELETED, lit(False))
            )
            self._write(
                name,
                "upsert",
                delivery,
                rows.withMetadata(DELETED, {"keys": list(keys)}),
            )

    def changes(self, name: str) -> DataFrame | None:
        """Return upserted rows with their `VERSION`, or None if there are none.

        Includes at least the latest change for each key since the last `replace`.
        """
        versions = self._versions(name, ["replace", "history"])
        deltas = [
            version for version in versions if version.kind in ("upsert", "history")
        ]
        return (
            self.spark.sql(f"SELECT * FROM {_versions_source_sql(deltas)}")
            if deltas
            else None
        )

    def delivered(self, name: str, delivery: str) -> DataFrame | None:
        """Return the rows written by `delivery`, if it was committed since the last `replace`."""
        for version in self._versions(name, ["replace"], delivery) if delivery else ():
            if version.delivery == delivery:
                # The run that wrote it may have stopped before updating the catalog.
                self._register(name)
                return self.spark.read.parquet(escape_glob(version.path))
        return None

    def compact(
        self, name: str, layout: Layout | None = None, min_parts: int = 2
    ) -> None:
        """Compact the table into one snapshot if it consists of at least `min_parts` versions.

        This speeds up reads without changing the table's contents.
        """
        if len(self._versions(name)) < min_parts:
            return
        if (changes := self.changes(name)) is not None:
            metadata = changes.schema[DELETED].metadata
            latest = max_by(struct(*changes.columns), VERSION).alias("last")
            history = changes.groupBy(*metadata["keys"]).agg(latest).select("last.*")
            self._write(name, "history", "", history.withMetadata(DELETED, metadata))
        self._write(name, "compact", "", self.read(name), layout)

    def add_batch(
        self,
        name: str,
        batch_id: int | str,
        rows: DataFrame,
        partition: str | None = None,
    ) -> ManagedFolder | None:
        """Write `rows` as a batch and return its folder, or None if it is already committed."""
        prefix = f"batch-{_validate_name(str(batch_id))}"
        if self._finished(name, f"{prefix}-*"):
            return None
        folder = ManagedFolder(self.spark, f"{self.folder(name)}/{prefix}")
        _build_writer(rows, None).parquet(
            folder.path, mode="append", partitionBy=partition
        )
        return folder

    def has_batches(self, name: str) -> bool:
        return bool(self._finished(name, "batch-*"))

    def read_batches(self, name: str) -> DataFrame:
        if not (batch_paths := self._finished(name, "batch-*")):
            raise LookupError(f"Table {name} in {self.root} has no finished batch.")
        return self.spark.read.parquet(*map(escape_glob, batch_paths))

    def read_partitions(
        self, name: str, partition: str, values: Sequence[int], before: int
    ) -> DataFrame | None:
        """Read the given partitions of committed batches with IDs below `before`, if any exist."""
        pattern = f"batch-*/{partition}={{{','.join(map(str, values))}}}"
        paths = [
            escape_glob(path)
            for path in glob_paths(self.spark, self.folder(name), pattern)
            if int(path.split("/")[-2].split("-")[1]) < before
            and self._is_finished(path.rsplit("/", 1)[0])
        ]
        return self.spark.read.parquet(*paths) if paths else None

    def _is_finished(self, path: str) -> bool:
        return exists(self.spark, f"{path}/_SUCCESS")

    def _finished(self, name: str, pattern: str) -> list[str]:
        markers = glob_paths(self.spark, self.folder(name), f"{pattern}/_SUCCESS")
        return [marker.removesuffix("/_SUCCESS") for marker in markers]

    def _listed(self, name: str) -> list[_Version]:
        return list(
            map(_Version.at, glob_paths(self.spark, self.folder(name), "version-*"))
        )

    def _versions(
        self,
        name: str,
        base_kinds: Sequence[str] = _SNAPSHOT_KINDS,
        delivery: str | None = None,
        as_of: float = math.inf,
    ) -> list[_Version]:
        """Return the latest committed version of a kind in `base_kinds` and later data versions.

        If `delivery` is given, only the later versions written by that delivery are included.
        """
        versions = []
        for version in reversed(self._listed(name)):
            is_matching_data = version.kind != "history" and delivery in (
                None,
                version.delivery,
            )
            is_candidate = is_matching_data or version.kind in base_kinds
            if (
                is_candidate
                and version.number <= as_of
                and self._is_finished(version.path)
            ):
                versions.append(version)
                if version.kind in base_kinds:
                    break
        return versions[::-1]

    def _write(
        self,
        name: str,
        kind: str,
        delivery: str,
        rows: DataFrame,
        layout: Layout | None = None,
    ) -> str:
        number = max((version.number for version in self._listed(name)), default=0) + 1
        description = f"{number:010d}-{kind}-{delivery and _validate_name(delivery)}"
        path = f"{self.folder(name)}/version-{description}-{uuid.uuid4().hex}"
        if kind in ("append", "upsert"):
            rows = rows.withColumn(VERSION, lit(number))
        _build_writer(rows, layout).parquet(path)
        self._register(name)
        return path

    def _statement(self, name: str, as_of: float = math.inf) -> str:
        """Build the SQL that unions the table's versions and drops rows superseded by an upsert."""
        if not (versions := self._versions(name, as_of=as_of)):
            raise LookupError(f"There is no finished table {name} in {self.root}.")
        kinds = dict.fromkeys(version.kind for version in versions)
        scans = {
            kind: _versions_source_sql([v for v in versions if v.kind == kind])
            for kind in kinds
        }
        if versions[-1].kind in _SNAPSHOT_KINDS:
            return f"SELECT * FROM {scans[versions[-1].kind]}"
        schemas = {
            kind: self.spark.sql(f"SELECT * FROM {scans[kind]}").schema
            for kind in kinds
        }
        names = dict.fromkeys(
            column for schema in schemas.values() for column in schema.names
        )
        columns = [column for column in names if not column.startswith("_")]

        def build_select(kind: str) -> str:
            exprs = (
                f"`{c}`" if c in schemas[kind].names else f"NULL AS `{c}`"
                for c in columns
            )
            version_expr = 0 if kind in _SNAPSHOT_KINDS else VERSION
            where = f" WHERE NOT {DELETED}" if kind == "upsert" else ""
            return f"SELECT {', '.join(exprs)}, {version_expr} AS {VERSION} FROM {scans[kind]}{where}"

        union_sql = f"SELECT * EXCEPT ({VERSION}) FROM ({' UNION ALL '.join(map(build_select, kinds))}) stored"
        if "upsert" not in kinds:
            return union_sql
        keys = schemas["upsert"][DELETED].metadata["keys"]
        keys_match = " AND ".join(f"stored.`{key}` <=> later.`{key}`" for key in keys)
        is_superseded = f"{keys_match} AND stored.{VERSION} < later.{VERSION}"
        return f"{union_sql} LEFT ANTI JOIN {scans['upsert']} later ON {is_superseded}"

    def _register(self, name: str) -> None:
        """Register the current data in the catalog as an external table or a multi-version view."""
        if self.database is None:
            return
        spark = self.spark
        root = qualify_path(self.spark, self.root)
        if (db_location := _database_location(spark, self.database)) is None:
            spark.sql(f"CREATE DATABASE {self.database} LOCATION {string(root)}")
        elif db_location != root:
            raise ValueError(
                f"Database {self.database} is stored in {db_location}, not in {root}."
            )
        table = f"{self.database}.{name}"
        latest = self._versions(name)[-1]
        table_type = (
            spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType
        )
        if table_type == "VIEW" or latest.kind not in _SNAPSHOT_KINDS:
            if table_type == "EXTERNAL":
                # Dropping an external table does not delete its files.
                spark.sql(f"DROP TABLE {table}")
            spark.sql(f"CREATE OR REPLACE VIEW {table} AS {self._statement(name)}")
            return
        location = string(latest.path)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION {location}"
        )
        existing = spark.table(table).columns
        if added := [
            f"`{c}` {dtype}" for c, dtype in self.read(name).dtypes if c not in existing
        ]:
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(added)})")
        spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
