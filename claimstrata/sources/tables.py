"""Versioned Parquet tables with atomic commits.

Every write goes to a new numbered folder and then publishes a commit marker::

    <table>/schema.ddl
    <table>/rows/_commit=7/service_year=2009/     rows that commit 7 added to a partition
    <table>/removed/_commit=7/service_year=2009/  tombstones: keys it deleted from earlier commits
    <table>/commits/7.merge.<label>               its marker, which lists all active folders

Readers use the latest marker, so a job can fail at any point without exposing a partial write, can
read a table while overwriting it, and writes only the changes when it merges. Files are never
deleted. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit

from claimstrata.operators.bloom import KeyBloomFilter
from claimstrata.operators.joins import spark_will_broadcast, filter_by_keys
from claimstrata.sources.location import Location

Audit = Callable[[DataFrame], object]
Versions = Mapping[str, int]

KEY_BUCKETS = 16
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Parquet skips pages using min/max statistics, so small pages make lookups more selective.
SORTED_PAGE_ROWS = 1_000


def to_ddl(types: Mapping[str, str]) -> str:
    """Format column names and their SQL types as a DDL string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in types.items())


def parse_commit_number(folder: str) -> int:
    """Extract the commit number from a path such as ``_commit=7/service_year=2009``."""
    return int(folder.partition("/")[0].removeprefix("_commit="))


def parse_partition_value(folder: str) -> str | None:
    """Extract a commit folder's partition value as a string; ``None`` if null or unpartitioned."""
    value = folder.partition("/")[2].partition("=")[2]
    return None if value in ("", NULL_PARTITION) else value


class Partitioning(NamedTuple):
    """A low-cardinality partition column and, if it is derived, its SQL expression."""

    column: str
    value: str | None = None

    @classmethod
    def by_hash(cls, column: str) -> Partitioning:
        """Hash ``column`` into ``KEY_BUCKETS`` partitions, stored in the int column ``bucket``."""
        return cls("bucket", f"pmod(xxhash64({column}), {KEY_BUCKETS})")


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, storage layout and constraints.

    ``columns`` (business columns) and ``extra_columns`` (metadata columns) both map names to SQL
    types. ``stamps`` are timestamp columns populated on write unless the input already has them.
    ``partition_by`` and ``sort_by`` enable partition pruning and data skipping. The remaining
    fields are constraints: ``forbidden`` holds conditions that no row may meet, and ``references``
    maps each foreign key column to the table whose surrogate key it references.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    extra_columns: Mapping[str, str] = field(default_factory=dict)
    stamps: tuple[str, ...] = ()
    partition_by: Partitioning | None = None
    sort_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    key: tuple[str, ...] = ()
    surrogate: str | None = None
    required: tuple[str, ...] = ()
    forbidden: tuple[str, ...] = ()
    references: Mapping[str, TableSpec] = field(default_factory=dict)

    @property
    def full_name(self) -> str:
        """The layer-qualified table name, such as ``gold.fct_claims``."""
        return f"{self.layer}.{self.name}"

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of every stored column."""
        return {
            **self.columns,
            **self.extra_columns,
            **dict.fromkeys(self.stamps, "timestamp"),
        }

    @property
    def partition_columns(self) -> list[str]:
        """The partition column as a list, empty if the table is unpartitioned."""
        return [self.partition_by.column] if self.partition_by else []

    @property
    def removal_types(self) -> dict[str, str]:
        """The tombstone schema: the key and partition columns that identify a deleted row."""
        return {name: self.types[name] for name in (*self.key, *self.partition_columns)}

    @property
    def ddl(self) -> str:
        """The table schema as a DDL string."""
        return to_ddl(self.types)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select, order and cast the columns of ``rows`` to match the table schema."""
        derived_exprs = dict.fromkeys(set(self.stamps) - set(rows.columns), "now()")
        derived_exprs.update([self.partition_by] if self.partition_by else [])
        return rows.selectExpr(
            *(
                f"CAST({derived_exprs.get(name) or name} AS {sql_type}) AS {name}"
                for name, sql_type in self.types.items()
            )
        )

    def partitions_of(self, rows: DataFrame) -> set[str | None]:
        """Collect the distinct partition values of ``rows``, for :meth:`Table.read`."""
        partition_expr = self.partition_by.value or self.partition_by.column
        return {
            row[0]
            for row in rows.selectExpr(f"string({partition_expr})").distinct().collect()
        }


class Commit(NamedTuple):
    """A committed write."""

    number: int
    action: str
    label: str

    @property
    def marker(self) -> str:
        """The file name of the commit marker."""
        return ".".join(map(str, self))


class Snapshot(NamedTuple):
    """The contents of a commit marker: active folders and the source table versions processed."""

    rows: Sequence[str] = ()
    removed: Sequence[str] = ()
    sources: Versions = {}

    def split(self) -> tuple[list[str], list[str]]:
        """Split the ``rows`` folders into those readable as is and those with later tombstones."""
        last_delete = {
            parse_partition_value(folder): parse_commit_number(folder)
            for folder in self.removed
        }
        affected = {
            f
            for f in self.rows
            if parse_commit_number(f) < last_delete.get(parse_partition_value(f), 0)
        }
        return [folder for folder in self.rows if folder not in affected], sorted(
            affected
        )

    def within(self, partitions: Collection[str | None]) -> Snapshot:
        """Return this snapshot pruned to the given partitions."""
        rows, removed = (
            [f for f in folders if parse_partition_value(f) in partitions]
            for folders in self[:2]
        )
        return Snapshot(rows, removed, self.sources)


class Table:
    """A table defined by a :class:`TableSpec` and stored under a warehouse root.

    A write may have a ``label``. It is skipped if the table already has a commit with that label,
    which makes replayed jobs and micro-batches idempotent. Its ``audit`` callback receives the new
    rows plus existing rows with the same keys, and can raise to abort the commit. Its ``sources``
    record the upstream table versions processed as of that write.
    """

    def __init__(self, root: Location, spec: TableSpec):
        self.spark = root.spark
        self.spec = spec
        self.location = root / spec.layer / spec.name

    def create(self) -> Table:
        """Declare the table if it is missing, and refuse one that has other columns."""
        schema_file = self.location / "schema.ddl"
        if not schema_file.exists():
            schema_file.publish_text(self.spec.ddl)
        elif schema_file.read_text() != self.spec.ddl:
            raise ValueError(f"{self.location.path} was created with other columns")
        return self

    def commits(self) -> list[Commit]:
        """Return the commits that make up the current table: the last replace and all since."""
        history = self._history()
        return history[
            max([0, *(i for i, c in enumerate(history) if c.action == "replace")]) :
        ]

    def labels(self) -> list[str]:
        """Return the labels of :meth:`commits`, oldest first."""
        return [commit.label for commit in self.commits()]

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return max((commit.number for commit in self._history()), default=0)

    def snapshot(self, at: int | None = None) -> Snapshot:
        """Return the current snapshot, or the snapshot as of version ``at``."""
        history = [commit for commit in self._history() if at in (None, commit.number)]
        if not history:
            if at:
                raise FileNotFoundError(
                    f"version {at} of {self.location.path} has been cleared"
                )
            return Snapshot()
        return Snapshot(
            **json.loads((self.location / "commits" / history[-1].marker).read_text())
        )

    def read(
        self, at: int | None = None, partitions: Collection[str | None] | None = None
    ) -> DataFrame:
        """Read all columns as of version ``at`` (default: latest), isolated from later writes."""
        snapshot = self.snapshot(at)
        if not snapshot.rows and not self.location.exists():
            raise FileNotFoundError(f"table {self.location.path} has not been built")
        return self._rows_of(
            snapshot if partitions is None else snapshot.within(partitions)
        )

    def content(self) -> DataFrame:
        """Read the table without its metadata columns."""
        return self.read().selectExpr(*self.spec.columns)

    def written_rows(self) -> int:
        """Count the rows in active folders, including tombstoned ones, without reading columns."""
        return self._scan("rows", self.snapshot().rows).count()

    def added_since(self, version: int) -> DataFrame:
        """Return the current rows written after ``version``, without scanning older data."""
        snapshot = self.snapshot()
        return self._rows_of(
            snapshot._replace(
                rows=[f for f in snapshot.rows if parse_commit_number(f) > version]
            )
        )

    def changed_keys(self, since: int) -> DataFrame:
        """Return the distinct keys whose rows may have changed after version ``since``."""
        old, new = self.snapshot(since), self.snapshot()
        written = self._scan("rows", set(old.rows) ^ set(new.rows))
        removed = self._scan("removed", set(new.removed) - set(old.removed))
        return (
            written.select(*self.spec.key)
            .union(removed.select(*self.spec.key))
            .distinct()
        )

    def changed_rows(self, since: int) -> tuple[DataFrame, DataFrame]:
        """Return the before and after rows for :meth:`changed_keys`. Keys must be unique."""
        return filter_by_keys(
            self.read(since), self.changed_keys(since)
        ), self.added_since(since)

    def replace(
        self,
        rows: DataFrame,
        label: str = "",
        audit: Audit | None = None,
        sources: Versions = {},
    ) -> None:
        """Overwrite the table with ``rows``."""
        self._commit("replace", Snapshot(), rows, None, label, audit, sources)

    def append(
        self,
        rows: DataFrame,
        label: str = "",
        audit: Audit | None = None,
        sources: Versions = {},
    ) -> None:
        """Append ``rows`` to the table."""
        self._commit("append", self.snapshot(), rows, None, label, audit, sources)

    def merge(
        self,
        rows: DataFrame,
        removing: DataFrame,
        label: str = "",
        audit: Audit | None = None,
        sources: Versions = {},
    ) -> None:
        """Atomically delete the existing rows whose key is in ``removing`` and insert ``rows``.

        No existing rows are read. If ``removing`` includes the partition column, other partitions
        incur no merge-on-read overhead.
        """
        rows = self.spec.conform(rows).hint("rebalance", *self.spec.partition_columns)
        self._commit("merge", self.snapshot(), rows, removing, label, audit, sources)

    def confirm(self, label: str = "", sources: Versions = {}) -> None:
        """Record a label or newer source versions in a metadata-only commit."""
        self._commit("confirm", self.snapshot(), None, None, label, None, sources)

    def compact(self) -> None:
        """Rewrite each partition that spans multiple commits into a single folder."""
        snapshot = self.snapshot()
        commits_by_partition = {}
        for folder in (*snapshot.rows, *snapshot.removed):
            commits_by_partition.setdefault(parse_partition_value(folder), set()).add(
                parse_commit_number(folder)
            )
        if fragmented := {
            partition
            for partition, versions in commits_by_partition.items()
            if len(versions) > 1
        }:
            rows = self._rows_of(snapshot.within(fragmented))
            rows = rows.hint(
                "rebalance", *self.spec.partition_columns, *self.spec.sort_by
            )
            self._commit(
                "compact",
                snapshot.within(commits_by_partition.keys() - fragmented),
                rows,
                None,
                "",
                None,
                {},
            )

    def unused_paths(self, keeping: Iterable[int] = ()) -> list[str]:
        """List the folders not referenced by the current version or any version in ``keeping``."""
        latest_version = self.version()
        snapshots = [self.snapshot(version) for version in {latest_version, *keeping}]
        return [
            (self.location / subdir / folder).path
            for subdir in ("rows", "removed")
            for version in self._numbers(subdir)
            for folder in self._folders(subdir, version)
            if version < latest_version
            and not any(folder in getattr(s, subdir) for s in snapshots)
        ]

    def _history(self) -> list[Commit]:
        markers = (name.split(".", 2) for name in (self.location / "commits").names())
        return sorted(Commit(int(number), *rest) for number, *rest in markers if number)

    def _numbers(self, subdir: str) -> list[int]:
        numbers = (
            name.removeprefix("_commit=") for name in (self.location / subdir).names()
        )
        return [int(number) for number in numbers if number.isdigit()]

    def _folders(self, subdir: str, version: int) -> list[str]:
        commit_dir = f"_commit={version}"
        if not self.spec.partition_by:
            return [commit_dir]
        return [
            f"{commit_dir}/{name}"
            for name in (self.location / subdir / commit_dir).names()
            if "=" in name
        ]

    def _scan(self, subdir: str, folders: Collection[str]) -> DataFrame:
        types = self.spec.types if subdir == "rows" else self.spec.removal_types
        if not folders:
            nulls = (
                f"CAST(NULL AS {sql_type}) AS {name}"
                for name, sql_type in types.items()
            )
            return self.spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")
        return self.spark.read.load(
            [(self.location / subdir / folder).path for folder in sorted(folders)],
            format=self.spec.file_format,
            schema=f"{to_ddl(types)}, _commit bigint",
            basePath=(self.location / subdir).path,
        )

    def _rows_of(self, snapshot: Snapshot) -> DataFrame:
        unaffected_dirs, affected_dirs = snapshot.split()
        unaffected_rows = self._scan("rows", unaffected_dirs).selectExpr(
            *self.spec.types
        )
        if not affected_dirs:
            return unaffected_rows
        rows = self._scan("rows", affected_dirs)
        removed = self._scan("removed", snapshot.removed)
        key = self.spec.key
        tombstones = removed.selectExpr(
            *(f"{name} AS _gone_{name}" for name in key), "_commit AS _gone"
        )
        is_deleted = expr(
            " AND ".join([*(f"{n} = _gone_{n}" for n in key), "_commit < _gone"])
        )
        if spark_will_broadcast(tombstones):
            live_rows = rows.join(tombstones, is_deleted, "anti")
        else:
            # Use a Bloom filter so reads do not shuffle whole partitions for a few deleted rows.
            bloom = KeyBloomFilter(tombstones.drop("_gone"), probe=key)
            live_rows = bloom.others(rows).union(
                bloom.passing(rows).join(tombstones, is_deleted, "anti")
            )
        return unaffected_rows.union(live_rows.selectExpr(*self.spec.types))

    def _write(
        self, subdir: str, version: int, rows: DataFrame, sort_by: Sequence[str]
    ) -> list[str]:
        spec = self.spec
        path = (self.location / subdir / f"_commit={version}").path
        writer = rows.write
        if sort_by:
            writer = rows.sortWithinPartitions(*spec.partition_columns, *sort_by).write
            writer.option("parquet.page.row.count.limit", SORTED_PAGE_ROWS)
        writer.save(path, spec.file_format, partitionBy=spec.partition_columns)
        return self._folders(subdir, version)

    def _removals(self, keys: DataFrame, base: Snapshot) -> DataFrame:
        """Cast keys to the tombstone schema, copying them to every partition if none is given."""
        for column in set(self.spec.partition_columns) - set(keys.columns):
            partition_values = map(
                lit, {parse_partition_value(folder) for folder in base.rows}
            )
            keys = keys.withColumn(column, explode(array(*partition_values)))
        casts = (
            col(name).cast(sql_type)
            for name, sql_type in self.spec.removal_types.items()
        )
        return keys.select(*casts).hint("rebalance", *self.spec.partition_columns)

    def _commit(
        self,
        action: str,
        base: Snapshot,
        rows: DataFrame | None,
        removing: DataFrame | None,
        label: str,
        audit: Audit | None,
        sources: Versions,
    ) -> None:
        spec = self.create().spec
        if label and label in self.labels():
            return
        version = max([self.version(), *self._numbers("rows")]) + 1
        added = []
        removed = []
        if rows is not None:
            added = self._write("rows", version, spec.conform(rows), spec.sort_by)
        if removing is not None and base.rows:
            removed = self._write(
                "removed", version, self._removals(removing, base), ()
            )
        after_deletes = Snapshot(
            base.rows, [*base.removed, *removed], {**base.sources, **sources}
        )
        if audit:
            audit_rows = self._rows_of(Snapshot(added))
            if base.rows:
                matching_rows = filter_by_keys(
                    self._rows_of(after_deletes), audit_rows.select(*spec.key)
                )
                audit_rows = audit_rows.unionByName(matching_rows)
            audit(audit_rows)
        marker = (
            self.location
            / "commits"
            / Commit(version, action, label or "unlabelled").marker
        )
        marker.publish_text(
            json.dumps(after_deletes._replace(rows=[*base.rows, *added])._asdict())
        )
