"""Parquet tables with atomic commits.

Plain Parquet has no `MERGE`, and overwriting a folder while reading it loses data. So Spark always
writes to a new folder, and a small commit file then lists the folders that make up the table. A
job that fails before committing leaves the table unchanged. Upserts are merge-on-read: only the
changed rows are written, and readers take the latest row per key. Data files are never deleted,
and a table supports one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsloom.functions.columns import quoted
from opsloom.functions.times import to_naive_utc
from opsloom.operators.joins import null_safe_anti_join
from opsloom.operators.projection import conform_to_schema, union_by_name
from opsloom.operators.versions import last_per_key
from opsloom.session import new_shared_path
from opsloom.sinks.definition import TableDefinition
from opsloom.sinks.folder import Folder
from opsloom.sinks.layout import bloom_filter_options, cluster_for_lookups

_DELETED = "_deleted"
_MAX_NAME_LENGTH = 120


class LoadId(NamedTuple):
    """Idempotency key for a write.

    The batches of a stream share a name. Committing a `batch` marks all earlier ones as committed.
    """

    name: str
    batch: int = 0

    @classmethod
    def at(cls, run_at: date, name: str) -> LoadId:
        """Build the load ID for one run. Each run time is tracked as an independent load."""
        return cls(f"{name} at {to_naive_utc(run_at).isoformat()}")


@dataclass(frozen=True)
class _Commit:
    version: int
    definition: TableDefinition
    # Base data folders, and change folders holding upserts and tombstones.
    base: Sequence[str] = ()
    changes: Sequence[str] = ()
    # Maps each load name to its last batch and the table version that batch created.
    loads: Mapping[str, Sequence[int]] = field(default_factory=dict)

    def includes(self, load_id: LoadId | None) -> bool:
        return (
            load_id is not None
            and self.loads.get(load_id.name, [-1])[0] >= load_id.batch
        )

    @property
    def folders(self) -> list[str]:
        return [*self.base, *self.changes]

    def plus(self, folders: Sequence[str], *, are_changes: bool) -> _Commit:
        if are_changes:
            return replace(self, changes=[*self.changes, *folders])
        return replace(self, base=[*self.base, *folders])

    def on_days(self, predicate: Callable[[str], bool]) -> _Commit:
        base, changes = (
            [name for name in folders if predicate(_parse_partition_day(name))]
            for folders in (self.base, self.changes)
        )
        return replace(self, base=base, changes=changes)


class Table:
    """A table stored at `location`. Reads return snapshots that later writes do not affect."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.location

    def companion(self, suffix: str) -> Table:
        """Return the sibling table at `<location>_<suffix>`."""
        return Table(self.spark, f"{self.location}_{suffix}")

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._folder.last("commits/*.json") is not None

    def create(self, definition: TableDefinition) -> Table:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._commit(
                _Commit(-1, replace(definition, schema=definition.schema.toNullable()))
            )
        return self

    @property
    def definition(self) -> TableDefinition:
        """The table's schema, keys and limits."""
        return self._head().definition

    def add_columns(self, schema: StructType) -> Table:
        """Add any columns in `schema` that the table lacks. They are null for existing rows."""
        head = self._head()
        existing = {name.lower() for name in head.definition.schema.names}
        if added := [
            col for col in schema.toNullable() if col.name.lower() not in existing
        ]:
            evolved = replace(
                head.definition, schema=StructType([*head.definition.schema, *added])
            )
            self._commit(replace(head, definition=evolved))
        return self

    def has_data(self) -> bool:
        """Return whether any data has been loaded."""
        return self.exists() and bool(self._head().folders)

    def includes(self, load_id: LoadId) -> bool:
        """Return whether `load_id` has been committed."""
        return self.exists() and self._head().includes(load_id)

    def load_names(self) -> list[str]:
        """Return the names of all committed loads."""
        return list(self._head().loads)

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current snapshot. `prefilter` may filter by key or partition before merging."""
        return self._read(self._head(), prefilter)

    def read_before(self, load_id: LoadId) -> DataFrame:
        """Read the snapshot from just before `load_id` was committed."""
        return self._read(self._version(self._head().loads[load_id.name][1] - 1))

    def written_by(self, load_id: LoadId) -> DataFrame:
        """Return the rows appended by a committed load."""
        commit = self._version(self._head().loads[load_id.name][1])
        appended = [
            name
            for name in commit.base
            if name.startswith(_write_prefix(commit.version))
        ]
        return self._read(replace(commit, base=appended, changes=()))

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Append `df`, matching columns by name. Existing files are never modified."""
        head = self._head()
        if not head.includes(load_id):
            # After a merge, a new row may need to override a tombstone for its key.
            self._commit(
                head.plus(self._write(head, df), are_changes=bool(head.changes)),
                load_id,
            )

    def merge(
        self,
        df: DataFrame,
        load_id: LoadId | None = None,
        *,
        deleted: DataFrame | None = None,
    ) -> None:
        """Atomically delete the keys in `deleted` and upsert `df`, which has one row per key."""
        head = self._head()
        if not head.definition.keys:
            raise ValueError(f"The table at {self.location} has no key to merge by.")
        if not head.includes(load_id):
            new_folders = self._write(head, df, deleted if head.folders else None)
            self._commit(
                head.plus(new_folders, are_changes=bool(head.folders)), load_id
            )

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows."""
        head = self._head()
        self._commit(replace(head, base=self._write(head, df), changes=()))

    def replace_partitions(
        self,
        df: DataFrame,
        cleared: Collection[date | str] = (),
        load_id: LoadId | None = None,
        *,
        arranged: bool = False,
    ) -> None:
        """Overwrite the partitions present in `df`, plus those in `cleared` even if absent from it.

        Set `arranged` to skip the shuffle when `df` is already clustered by the partition column.
        """
        head = self._head()
        new_folders = self._write(head, df, arranged=arranged)
        replaced_days = {*map(_parse_partition_day, new_folders), *map(str, cleared)}
        retained = head.on_days(lambda day: day not in replaced_days)
        self._commit(retained.plus(new_folders, are_changes=False), load_id)

    def compact(self) -> None:
        """Compact the table, or just its partitions with multiple writes or unmerged changes."""
        head = self._head()
        if head.definition.partition:
            write_counts = Counter(
                map(_parse_partition_day, [*head.folders, *head.changes])
            )
            if days := {day for day, count in write_counts.items() if count > 1}:
                self.replace_partitions(
                    self._read(head.on_days(lambda day: day in days)), days
                )
        elif len(head.folders) > 1:
            self.overwrite(self._read(head).hint("rebalance"))

    def unused_files(self) -> list[str]:
        """List data paths left by old versions and failed jobs, for retention cleanup."""
        head = self._head()
        unused = set(self._folder.names(_data_pattern(head, "data/*"))) - set(
            head.folders
        )
        return [self._folder.path(name) for name in sorted(unused)]

    def _read(
        self,
        commit: _Commit,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        return _read_union([(self, commit)], commit.definition, self.spark, prefilter)

    def _write(
        self,
        head: _Commit,
        df: DataFrame,
        deleted: DataFrame | None = None,
        *,
        arranged: bool = False,
    ) -> list[str]:
        definition = head.definition
        write_path = _new_write_path(head)
        partition_cols = [definition.partition] if definition.partition else []
        df = conform_to_schema(df, definition.schema)
        options = {}
        if deleted is not None:
            tombstones = conform_to_schema(
                deleted.select(*map(quoted, definition.keys)), definition.schema
            )
            df = union_by_name(df, tombstones.withColumn(_DELETED, F.lit(True)))
        if definition.lookups:
            df = cluster_for_lookups(df, definition)
            options = bloom_filter_options(definition)
        elif partition_cols and not arranged:
            df = df.hint("rebalance", *partition_cols)
        df.write.options(**options).partitionBy(partition_cols).parquet(
            self._folder.path(write_path)
        )
        return self._folder.names(_data_pattern(head, write_path))

    def _commit(self, pending: _Commit, load_id: LoadId | None = None) -> None:
        """Publish `pending` as the next version. Raise if another writer committed it first."""
        version = pending.version + 1
        loads = {
            **pending.loads,
            **({load_id.name: [load_id.batch, version]} if load_id else {}),
        }
        values = {
            "version": version,
            "loads": loads,
            "definition": pending.definition.to_json(),
        }
        self._folder.publish_text(
            _commit_name(version), json.dumps(vars(pending) | values)
        )

    def _head(self) -> _Commit:
        name = self._folder.last("commits/*.json")
        if name is None:
            raise FileNotFoundError(f"There is no table at {self.location}.")
        return self._version(int(re.sub(r"\D", "", name)))

    def _version(self, version: int) -> _Commit:
        values = json.loads(self._folder.read_text(_commit_name(version)))
        return _Commit(
            **{**values, "definition": TableDefinition.from_json(values["definition"])}
        )


def _read_union(
    snapshots: Sequence[tuple[Table, _Commit]],
    definition: TableDefinition,
    spark: SparkSession,
    prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read the union of table snapshots that share a definition and have disjoint keys."""

    def scan(folders: list[str], schema: StructType, *exprs: str) -> DataFrame:
        if not folders:
            return (
                spark.range(0)
                .select(F.inline(F.array(F.lit(None).cast(schema))))
                .limit(0)
            )
        reader = spark.read.schema(schema)
        if definition.partition:
            reader = reader.option("basePath", f"{snapshots[0][0].location}/data")
        return prefilter(
            reader.parquet(*folders).selectExpr(*map(quoted, schema.names), *exprs)
        )

    base_paths, change_paths = (
        [
            table._folder.literal_path(name)
            for table, commit in snapshots
            for name in getattr(commit, attr)
        ]
        for attr in ("base", "changes")
    )
    base = scan(base_paths, definition.schema)
    if not change_paths:
        return base
    write_id = (
        "substring_index(substring_index(_metadata.file_path, '/write=', -1), '/', 1)"
    )
    change_schema = StructType(list(definition.schema)).add(_DELETED, "boolean")
    changes = scan(
        change_paths,
        change_schema,
        f"struct({write_id}, {_DELETED} IS NULL) AS _change",
    )
    latest = last_per_key(changes, definition.keys, ["_change"]).filter(
        F.isnull(_DELETED)
    )
    return null_safe_anti_join(base, changes, definition.keys).union(
        latest.drop(_DELETED, "_change")
    )


def _commit_name(version: int) -> str:
    return f"commits/{version:012d}.json"


def _write_prefix(version: int) -> str:
    return f"data/write=v{version:012d}"


def _new_write_path(head: _Commit) -> str:
    return f"{_write_prefix(head.version + 1)}-{uuid.uuid4().hex}"


def _data_pattern(head: _Commit, write_path: str) -> str:
    """Return the glob for what a commit tracks: the write folder, or its partition subfolders."""
    return f"{write_path}/*=*" if head.definition.partition else write_path


def _parse_partition_day(folder: str) -> str:
    return folder.rpartition("=")[2]


def table_name(prefix: str, label: str, safe_chars: str = "a-z") -> str:
    """Build a path-safe table name that is unique to `label`, even on case-insensitive storage.

    Characters other than digits and `safe_chars` are escaped as `_`-prefixed hexadecimal bytes.
    """
    escaped = re.sub(
        f"[^{safe_chars}0-9]", lambda m: "_" + m[0].encode().hex("_"), label
    ).lower()
    if len(escaped) > _MAX_NAME_LENGTH:
        escaped = f"{escaped[:40]}__{sha256(label.encode()).hexdigest()}"
    return f"{prefix}_{escaped}"


class Warehouse:
    """A folder of tables and models. `location` defaults to a new path in the shared folder."""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.location = (location or new_shared_path(spark, "warehouse")).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a warehouse entry."""
        return f"{self.location}/{name}"

    def table(self, name: str) -> Table:
        """Return the named table, which need not exist yet."""
        return Table(self.spark, self.path(name))

    def table_names(self) -> list[str]:
        """Return the names of all existing tables."""
        commit_folders = Folder(self.spark, self.location).names("*/commits")
        return [name.partition("/")[0] for name in commit_folders]

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite a table with `df` and return the stored rows."""
        table = (
            self.table(name).create(TableDefinition(df.schema)).add_columns(df.schema)
        )
        table.overwrite(df)
        return table.read()

    def save_by(
        self, partition_col: str, name: str, df: DataFrame, *, arranged: bool = False
    ) -> DataFrame:
        """Overwrite the date partitions present in `df` and return the whole table."""
        table = self.table(name).create(
            TableDefinition(df.schema, partition=partition_col)
        )
        table.add_columns(df.schema).replace_partitions(df, arranged=arranged)
        return table.read()

    def merge_apart(
        self,
        df: DataFrame,
        split_col: str,
        keys: Sequence[str],
        name_fn: Callable[[str], str],
    ) -> DataFrame:
        """Upsert `df` into one table per `split_col` value and return the union of those tables.

        A single Spark job writes all the data, and each table then commits its own partition.
        """
        definition = TableDefinition(df.schema, [split_col, *keys])
        folder = Folder(self.spark, self.location)
        staging_path = f"_drafts/{uuid.uuid4().hex}"
        partitioned = df.withColumn("_share", F.sha2(split_col, 256)).hint(
            "rebalance", "_share"
        )
        partitioned.write.partitionBy("_share").parquet(folder.path(staging_path))
        snapshots = []
        for (value,) in sorted(df.select(split_col).distinct().collect()):
            table = self.table(name_fn(value)).create(definition)
            head = table._head()
            value_hash = sha256(value.encode()).hexdigest()
            write_path = _new_write_path(head)
            folder.move(
                f"{staging_path}/_share={value_hash}", f"{name_fn(value)}/{write_path}"
            )
            table._commit(
                commit := head.plus([write_path], are_changes=bool(head.folders))
            )
            snapshots.append((table, commit))
        return _read_union(snapshots, definition, self.spark)
