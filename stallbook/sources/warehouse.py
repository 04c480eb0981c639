"""A warehouse of Parquet tables with atomic writes.

Each table is a ``VersionStore`` whose manifest lists its data folders. The manifest also records the
progress of the job that wrote it, so data and progress are committed together. Superseded folders
are retained for active readers until ``reclaim`` is called.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager, ExitStack
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.operators.joins import lookup_join, semi_join, push_down_key_filter
from stallbook.scratch import create_scratch_folder
from stallbook.session import (
    create_local_dataframe,
    configure_session,
    get_shuffle_partitions,
    started_side_by_side,
)
from stallbook.sources import layout
from stallbook.sources.files import HadoopFileSystem
from stallbook.sources.tables import Table
from stallbook.sources.versions import PendingVersion, VersionStore

# Upserts are stored as delta files, and compacted once they exceed this fraction of the base files' size.
COMPACTION_THRESHOLD = 0.25

Progress = Mapping[str, int | str | None]
TableReader = Callable[[Table], DataFrame]


class TableNotFoundError(LookupError):
    """Raised when a table was never created or has been dropped."""


@dataclass(frozen=True)
class TableManifest:
    """A table's state after a commit: its definition, base loads, upsert deltas and job progress.

    ``buckets`` is None once unbucketed rows have been added. ``origin`` is the version that last created or
    replaced the table, and ``base_origin`` is the ``origin`` of the table named by ``belongs_to``.
    """

    table: Table
    buckets: int | None
    loads: list[int] = field(default_factory=list)
    changes: list[int] = field(default_factory=list)
    progress: Progress = field(default_factory=dict)
    origin: int | None = None
    base_origin: int | None = None


class StaleFolder(NamedTuple):
    """A version folder that the current manifest does not reference."""

    table_name: str
    folder: str
    bytes: int
    is_freed: bool


class Warehouse:
    """Manages the tables under ``location``. Without a location, tables last only as long as the application."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = configure_session(spark)
        self.location = HadoopFileSystem(spark).absolute(
            location or create_scratch_folder(spark, "warehouse")
        )

    def exists(self, table: Table) -> bool:
        return self._receipt(table.name) is not None

    def declaration(self, name: str) -> Table:
        """Return the stored table definition: columns, widths, keys and layout."""
        return self._required_receipt(name).table

    def table_names(self) -> list[str]:
        return [name for name in self._folder_names() if self._receipt(name)]

    def progress(self, table: Table) -> Progress:
        """Return the job progress committed with the table's data, such as a feed's high-water mark."""
        manifest = self._receipt(table.name)
        return manifest.progress if manifest else {}

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot. Later writes do not affect the returned DataFrame."""
        return self._rows(self._required_receipt(table.name))

    def read_or_empty(self, table: Table) -> DataFrame:
        return self._rows(self._receipt_or_new(table))

    def read_last_load(self, table: Table) -> DataFrame:
        """Read only the files of the latest append, or of the compaction that has since merged them."""
        manifest = self._receipt_or_new(table)
        return self._scan(manifest.table, manifest.loads[-1:]).drop("load")

    def read_by_load(self, table: Table) -> DataFrame:
        """Read the base files, ignoring upsert deltas, with the version that wrote each row in ``load``."""
        manifest = self._required_receipt(table.name)
        return self._scan(manifest.table, manifest.loads)

    def last_load(self, table: Table) -> int:
        """Return the latest committed version number, or 0. All later loads have a higher number."""
        return self._versions(table.name).newest() or 0

    def lookup(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return rows whose ``lookup_by`` key is in the materialized ``keys_df``. Small key sets read few pages."""
        key = table.lookup_by
        return semi_join(
            push_down_key_filter(self.read_or_empty(table), keys_df, key), keys_df, key
        )

    def read_bucketed(self, table: Table) -> DataFrame:
        """Like ``read``, but joins and aggregations on the bucket column need no shuffle.

        A bucketed scan runs one task per bucket. Falls back to a regular scan if a hot key has skewed
        one bucket, or if rows were added since the last compaction.
        """
        manifest = self._required_receipt(table.name)
        versions = self._versions(table.name)
        definition = manifest.table
        num_buckets = manifest.buckets
        is_bucketed = (
            definition.bucket_by
            and num_buckets
            and len(manifest.loads) == 1
            and not definition.partition_by
        )
        if is_bucketed and not layout.has_hot_bucket(
            self.spark, num_buckets, versions, manifest.loads
        ):
            return layout.read_buckets(
                self.spark, definition, versions.folder(manifest.loads[0]), num_buckets
            )
        return self._rows(manifest)

    def create_view(self, table: Table, view: str) -> None:
        """Create or replace a catalog view over the table's current snapshot, compacting pending upserts first."""
        if self._required_receipt(table.name).changes:
            self.compact(table)
        manifest = self._required_receipt(table.name)
        versions = self._versions(table.name)
        query = layout.register_external_table(
            self.spark, manifest.table, manifest.buckets, versions, manifest.loads
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW IDENTIFIER({{view}}) AS {query}", view=view
        )

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            with self._draft(table) as pending:
                self._publish(pending, self._new_receipt(table))

    def drop(self, table: Table) -> None:
        """Drop a table if it exists. As with an external table, its data files are not deleted."""
        if self.exists(table):
            with self._draft(table) as pending:
                self._versions(table.name).publish(pending, None)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        progress: Progress | None = None,
        rebalance: bool = False,
    ) -> DataFrame:
        """Overwrite the table with ``rows``, discarding earlier progress, and return the stored rows.

        For a bucketed table, set ``rebalance`` unless the rows come from a join or an aggregation on the
        bucket column; otherwise every task writes a file for every bucket.
        """
        return self._rewrite(self._new_receipt(table), rows, progress, rebalance)

    def replace_in_order(
        self, tables: Mapping[Table, DataFrame], progress: Progress | None = None
    ) -> None:
        """Overwrite several tables in order, stopping at the first failure and raising its error.

        Writes run concurrently, and each table is committed as soon as it and all preceding tables are
        written. A failure cancels the later writes.
        """
        with ExitStack() as stack:
            pending = {
                table: stack.enter_context(self._draft(table)) for table in tables
            }
            manifests = {
                table: replace(self._new_receipt(table), loads=[pending[table].number])
                for table in tables
            }
            writes = [
                partial(self._write, manifests[table], pending[table], rows)
                for table, rows in tables.items()
            ]
            with started_side_by_side(self.spark, writes) as futures:
                for table, future in zip(tables, futures, strict=True):
                    future.result()
                    self._publish(pending[table], manifests[table], progress)

    def append(
        self, table: Table, rows: DataFrame, progress: Progress | None = None
    ) -> None:
        """Append ``rows`` as new files without modifying existing ones.

        The rows stay unbucketed until ``compact``; otherwise a small increment would write one file per bucket.
        """
        manifest = self._receipt_or_new(table)
        with self._draft(table) as pending:
            layout.write_rows(rows, manifest.table, pending.folder)
            self._publish(
                pending,
                replace(
                    manifest, buckets=None, loads=[*manifest.loads, pending.number]
                ),
                progress,
            )

    def upsert(
        self, table: Table, rows: DataFrame, progress: Progress | None = None
    ) -> None:
        """Upsert ``rows`` by primary key, replacing all stored rows with a matching key and inserting the rest.

        IDs are random, so even a small batch touches every file. To avoid rewriting the table each time,
        changes are stored as delta files and merged on read until they exceed the compaction threshold.
        """
        manifest = self._receipt_or_new(table)
        versions = self._versions(table.name)
        if not manifest.loads:
            self.append(table, rows, progress)
            return
        with versions.draft() as pending:
            layout.write_rows(rows, manifest.table, pending.folder)
            self._publish(
                pending,
                replace(
                    manifest, buckets=None, changes=[*manifest.changes, pending.number]
                ),
                progress,
            )
        if versions.size(
            [*manifest.changes, pending.number]
        ) > COMPACTION_THRESHOLD * versions.size(manifest.loads):
            self.compact(table)

    def compact(self, table: Table) -> None:
        """Compact a table fragmented by appends or upserts, preserving its rows and progress."""
        manifest = self._required_receipt(table.name)
        compacted_manifest = replace(
            manifest, buckets=get_shuffle_partitions(self.spark), changes=[]
        )
        self._rewrite(compacted_manifest, self._rows(manifest), None, rebalance=True)

    def superseded_folders(self) -> list[tuple[str, str]]:
        """Return the table name and folder of each replaced, failed or dropped load. New readers never use them."""
        return [
            (name, self._versions(name).folder(load))
            for name, load in self._superseded_loads()
        ]

    def reclaim(self) -> list[StaleFolder]:
        """Delete the superseded folders written by this run, and return all superseded folders, deleted or not."""
        stale_folders = []
        for name, load in self._superseded_loads():
            versions = self._versions(name)
            stale_folders.append(
                StaleFolder(
                    name,
                    versions.folder(load),
                    versions.size([load]),
                    versions.free(load),
                )
            )
        return stale_folders

    def _superseded_loads(self) -> list[tuple[str, int]]:
        """List unreferenced loads older than each table's latest commit. Newer ones may be writes in progress."""
        superseded = []
        for name in self._folder_names():
            versions = self._versions(name)
            latest, manifest = versions.newest() or 0, self._receipt(name)
            in_use = {*manifest.loads, *manifest.changes} if manifest else set()
            superseded += [
                (name, load)
                for load in sorted(versions.numbers())
                if load < latest and load not in in_use
            ]
        return superseded

    def _folder_names(self) -> list[str]:
        return sorted(
            path.rpartition("/")[2]
            for path in HadoopFileSystem(self.spark).matching(f"{self.location}/[a-z]*")
        )

    def _rewrite(
        self,
        manifest: TableManifest,
        rows: DataFrame,
        progress: Progress | None,
        rebalance: bool,
    ) -> DataFrame:
        with self._draft(manifest.table) as pending:
            manifest = replace(manifest, loads=[pending.number])
            self._write(manifest, pending, rows, rebalance)
            self._publish(pending, manifest, progress)
        return self._rows(manifest)

    def _draft(self, table: Table) -> AbstractContextManager[PendingVersion]:
        return self._versions(table.name).draft()

    def _write(
        self,
        manifest: TableManifest,
        pending: PendingVersion,
        rows: DataFrame,
        rebalance: bool = False,
    ) -> None:
        table = manifest.table
        num_buckets = manifest.buckets
        output_df = (
            layout.rebalance_by_bucket(rows, table, num_buckets) if rebalance else rows
        )
        layout.write_rows(output_df, table, pending.folder, num_buckets)

    def _publish(
        self,
        pending: PendingVersion,
        manifest: TableManifest,
        progress: Progress | None = None,
    ) -> None:
        progress = {**manifest.progress, **(progress or {})}
        updated_manifest = replace(
            manifest, progress=progress, origin=manifest.origin or pending.number
        )
        self._versions(manifest.table.name).publish(pending, asdict(updated_manifest))

    def _rows(self, manifest: TableManifest) -> DataFrame:
        rows = self._scan(manifest.table, manifest.loads)
        if manifest.changes:
            # Wrap the key in a struct to make the joins null-safe.
            key = F.struct(manifest.table.primary_key)
            changes = self._scan(manifest.table, manifest.changes).withColumn(
                "_key", key
            )
            latest = changes.groupBy("_key").agg(F.max("load").alias("_latest"))
            unchanged = rows.withColumn("_key", key).join(latest, "_key", "left_anti")
            rows = unchanged.unionByName(
                lookup_join(changes, latest, "_key")
                .filter("load = _latest")
                .drop("_latest")
            )
        return rows.select(*manifest.table.columns)

    def _scan(self, table: Table, loads: list[int]) -> DataFrame:
        schema = f"{table.ddl}, load int"
        versions = self._versions(table.name)
        if not loads:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", versions.location)
        return reader.parquet(*map(versions.folder, loads))

    def _versions(self, name: str) -> VersionStore:
        return VersionStore(self.spark, f"{self.location}/{name}")

    def _receipt(self, name: str) -> TableManifest | None:
        raw_manifest = self._versions(name).receipt()
        manifest = (
            TableManifest(**{**raw_manifest, "table": Table(**raw_manifest["table"])})
            if raw_manifest
            else None
        )
        return (
            manifest
            if manifest and manifest.base_origin == self._base_origin(manifest.table)
            else None
        )

    def _base_origin(self, table: Table) -> int | None:
        base_manifest = self._receipt(table.belongs_to) if table.belongs_to else None
        return base_manifest.origin if base_manifest else None

    def _required_receipt(self, name: str) -> TableManifest:
        manifest = self._receipt(name)
        if manifest is None:
            raise TableNotFoundError(f"no table {name} in {self.location}")
        return manifest

    def _receipt_or_new(self, table: Table) -> TableManifest:
        return self._receipt(table.name) or self._new_receipt(table)

    def _new_receipt(self, table: Table) -> TableManifest:
        # Use one bucket per shuffle partition, so the output of a join or an aggregation on the bucket
        # column is already partitioned by bucket and can be written without another shuffle.
        return TableManifest(
            table,
            get_shuffle_partitions(self.spark),
            base_origin=self._base_origin(table),
        )
