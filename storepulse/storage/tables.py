"""Versioned Parquet tables that a single writer updates in atomic transactions.

Overwriting a partition in place loses data if the job fails mid-write. Instead, each transaction
(:meth:`TableStore.step`) writes to new ``<root>/<table>/version-<id>`` directories, then adds a
small commit file to ``<root>/commits`` that maps every partition to its current directory and
records the job's progress. Data written by a failed transaction is never referenced.
"""

import json
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storepulse.storage.files import HadoopFileSystem, OwnPath
from storepulse.storage.scratch import materialize

# A commit stays readable until this many newer commits exist.
COMMITS_KEPT = 10
PARTS_PER_LEVEL = 8

_VERSION_COLUMN = "version"
_PARTITION_COLUMN = "part"
_UNPARTITIONED = ""


class TableStore:
    """The tables under ``root``, as of the latest commit at the time the store is opened."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._files = HadoopFileSystem(spark, root)
        self._head = {"number": 0, "progress": {}, "tables": {}}
        if commits := self._children(f"{root}/commits"):
            self._head = json.loads(self._files.read_text(commits[-1]))
        self._draft: dict | None = None
        self._own_versions: dict[str, OwnPath] = {}
        self._own_commits: deque[tuple[OwnPath, set[str]]] = deque()

    @property
    def progress(self) -> dict:
        """The committed progress metadata, such as the last batch applied."""
        return self._head["progress"]

    def partitions(self, table: str) -> list[str]:
        """Return the table's committed partition values as strings."""
        return list(self._head["tables"].get(table, {}).get("versions", {}))

    def read(
        self, table: str, partitions: Iterable[str] | None = None
    ) -> DataFrame | None:
        """Read a committed table or selected partitions. Return None if the table is missing."""
        metadata = self._head["tables"].get(table)
        return metadata and self._read(table, metadata, partitions)

    def extended(
        self, table: str, rows: DataFrame, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Union ``rows`` with the committed rows returned by :meth:`read`, if any."""
        stored_df = self.read(table, partitions)
        return (
            rows
            if stored_df is None
            else rows.unionByName(stored_df.select(*rows.columns))
        )

    @contextmanager
    def step(self, **progress) -> Iterator[None]:
        """Open a transaction that commits its writes and ``progress`` if the block succeeds."""
        self._draft = deepcopy(self._head)
        self._draft["number"] += 1
        self.record(**progress)
        try:
            yield
            self._commit(self._draft)
        finally:
            self._draft = None

    def record(self, **progress) -> None:
        """Add JSON-serializable values to the current transaction's progress metadata."""
        self._draft["progress"].update(progress)

    def replace(
        self, table: str, rows: DataFrame, split_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table in the current transaction and return the written rows."""
        version = self._write(table, rows, split_by)
        metadata = {
            "schema": rows.schema.jsonValue(),
            "versions": {_UNPARTITIONED: version},
        }
        self._draft["tables"][table] = metadata
        return self._read(table, metadata)

    def replace_partitions(
        self, table: str, rows: DataFrame, partition: Column
    ) -> DataFrame:
        """Overwrite the partitions present in ``rows`` and return the written rows.

        Requires an open transaction. ``partition`` must evaluate to a number, date or simple
        path-safe string of moderate cardinality.
        """
        df = rows.withColumn(_PARTITION_COLUMN, partition).hint(
            "rebalance", _PARTITION_COLUMN
        )
        version = self._write(table, df, _PARTITION_COLUMN)
        partition_dirs = self._files.names(f"{self.root}/{table}/{version}")
        written_partitions = [
            name.removeprefix(f"{_PARTITION_COLUMN}=") for name in partition_dirs
        ]
        metadata = self._draft["tables"].setdefault(table, {"versions": {}})
        metadata["schema"] = rows.schema.jsonValue()
        metadata["versions"].update(dict.fromkeys(written_partitions, version))
        return self._read(table, metadata, written_partitions)

    def merge(
        self,
        table: str,
        changes_df: DataFrame,
        partition: Column,
        combine: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Upsert ``changes_df`` and return the new contents of the affected partitions.

        Requires an open transaction. ``combine`` receives the union of the changes and the existing
        rows of those partitions, and reduces it to one row per key. Other partitions are neither
        read nor written.
        """
        changes_df = materialize(changes_df, "changes")
        affected = changes_df.select(partition.cast("string")).distinct().collect()
        merged_df = combine(
            self.extended(table, changes_df, [value for (value,) in affected])
        )
        return self.replace_partitions(table, merged_df, partition)

    def accumulate(
        self,
        table: str,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        compact: bool = False,
    ) -> None:
        """Append ``rows`` to a merge-on-read table in the current transaction.

        Readers must ``combine`` each key's rows themselves. This suits changes spread across all
        keys, for which :meth:`merge` would rewrite the whole table. Compaction is tiered: once a
        level has ``PARTS_PER_LEVEL`` partitions, they are compacted into one at the next level.
        Both the partition count and write amplification therefore grow logarithmically with the
        number of appends. Set ``compact`` to force a full compaction.
        """
        partitions = self.partitions(table)
        to_compact = []
        for level in count():
            level_partitions = [
                name for name in partitions if name.startswith(f"{level}_")
            ]
            if len(level_partitions) < PARTS_PER_LEVEL - 1:
                break
            to_compact += level_partitions
        to_compact = partitions if compact else to_compact
        combined_df = combine(self.extended(table, rows, to_compact))
        self.replace_partitions(
            table, combined_df, F.lit(f"{level}_{self._draft['number']}")
        )
        self.drop_partitions(table, to_compact)

    def drop_partitions(self, table: str, partitions: Iterable[str]) -> None:
        """Drop partitions from a table in the current transaction."""
        for name in partitions:
            del self._draft["tables"][table]["versions"][name]

    def unused_paths(self) -> list[str]:
        """List commit files and directories not needed by the latest ``COMMITS_KEPT`` commits.

        Each run deletes only its own files, so these accumulate across runs. Delete them only
        while no job is writing to the store: the list includes the directories of any in-progress
        transaction.
        """
        if not (commits := self._children(f"{self.root}/commits")):
            raise ValueError(f"{self.root} holds no committed tables")
        referenced = {
            path
            for commit in commits[-COMMITS_KEPT:]
            for table, metadata in json.loads(self._files.read_text(commit))[
                "tables"
            ].items()
            for path in self._paths(table, metadata)
        }
        unused = commits[:-COMMITS_KEPT]
        for table in self._children(self.root):
            for version in (
                set(self._children(table, f"{_VERSION_COLUMN}-")) - referenced
            ):
                child_paths = set(self._children(version))
                unused += (
                    child_paths - referenced if child_paths & referenced else [version]
                )
        return sorted(unused)

    def _children(self, folder: str, prefix: str = "") -> list[str]:
        return [
            f"{folder}/{name}"
            for name in self._files.names(folder)
            if name.startswith(prefix)
        ]

    def _paths(
        self, table: str, metadata: dict, partitions: Iterable[str] | None = None
    ) -> list[str]:
        versions = metadata["versions"]
        return [
            f"{self.root}/{table}/{versions[value]}"
            + (f"/{_PARTITION_COLUMN}={value}" if value else "")
            for value in (versions if partitions is None else partitions)
            if value in versions
        ]

    def _read(
        self, table: str, metadata: dict, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        paths = self._paths(table, metadata, partitions)
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def _write(self, table: str, rows: DataFrame, split_by: str | None) -> str:
        if self._draft is None:
            raise RuntimeError("tables can only be changed within a step")
        folder = self._files.new_folder(f"{self.root}/{table}", _VERSION_COLUMN)
        version = folder.path.rpartition("/")[2]
        self._own_versions[version] = folder
        rows.write.parquet(folder.path, mode="append", partitionBy=split_by)
        return version

    def _commit(self, manifest: dict) -> None:
        path = f"{self.root}/commits/{manifest['number']:012d}.json"
        commit = self._files.write_text(path, json.dumps(manifest))
        self._head = manifest
        versions = {
            v
            for metadata in manifest["tables"].values()
            for v in metadata["versions"].values()
        }
        self._own_commits.append((commit, versions))
        self._remove_own_leftovers()

    def _remove_own_leftovers(self) -> None:
        """Delete this run's expired commits and unreferenced version directories."""
        while len(self._own_commits) > COMMITS_KEPT:
            self._own_commits.popleft()[0].remove()
        referenced = set().union(*(versions for _, versions in self._own_commits))
        for version in self._own_versions.keys() - referenced:
            self._own_versions.pop(version).remove()
