"""Output tables and file bundles with atomic, manifest-based commits.

Spark's overwrite mode deletes the old files before the new ones are complete, so a failed run
destroys the last good result. Here every write goes to a new folder, and a small versioned
manifest then lists the folders that make up the output. Nothing is ever deleted;
``unused_folders`` lists what a retention job can remove. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from creditclose.operators.conform import empty_dataframe
from creditclose.operators.joins import Join, salted_join
from creditclose.sources.folders import Folder

log = logging.getLogger(__name__)

# The folder name that Spark gives to a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Appends and upserts compact a partition's small folders once its folder count exceeds this.
MAX_FOLDERS = 8

# Partition values, in partition column order.
Partition = Sequence[Any]


@dataclass(frozen=True)
class Manifest:
    """A set of data folders, their schema, and job-defined commit metadata (``notes``)."""

    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    notes: dict[str, Any] = field(default_factory=dict)

    def without(self, column: str) -> Manifest:
        """Return a manifest for the same files with the column dropped from the schema."""
        fields = [item for item in self.schema["fields"] if item["name"] != column]
        return Manifest(self.folders, self.schema | {"fields": fields}, self.notes)


class ManifestStore:
    """Manifest log for one output. An instance sees the version it opened plus its own commits."""

    def __init__(self, root: Folder):
        self.root = root
        self._data = root / "data"
        self._manifests = root / "manifests"
        latest = self._manifests.last("[0-9]*.json")
        self.version = int(latest.removesuffix(".json")) if latest else 0
        manifest_dict = json.loads(self._manifests.read_text(latest)) if latest else {}
        self._current = Manifest(**manifest_dict)

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> dict[str, Any]:
        """Commit metadata, with the latest value of each key."""
        return self._current.notes

    def unused_folders(self) -> list[str]:
        """List folders from old versions and failed writes; safe to delete while no job runs."""
        used = {folder.partition("/")[0] for folder in self._current.folders}
        return [
            (self._data / name).path
            for name in self._data.glob("write=*")
            if name not in used
        ]

    def _commit(
        self, folders: list[str], schema: dict | None, notes: dict[str, Any]
    ) -> None:
        manifest = Manifest(folders, schema, {**self.notes, **notes})
        self._manifests.add_text(
            f"{self.version + 1:010d}.json", json.dumps(asdict(manifest))
        )
        self.version += 1
        self._current = manifest

    def _require(self) -> None:
        if not self.exists:
            raise FileNotFoundError(f"nothing has been stored in {self.root.path}")


class FileBundle(ManifestStore):
    """Arbitrary files that are published atomically, such as extracts, worklists or a model."""

    @property
    def folder(self) -> Folder:
        """The folder of the latest committed version."""
        self._require()
        return self._data / self._current.folders[0]

    @contextmanager
    def replacing(self, **notes: Any) -> Iterator[Folder]:
        """Yield a new folder and commit it as the current version if the block succeeds."""
        name = _new_write_folder_name()
        yield self._data / name
        self._commit([name], None, notes)
        log.info("delivered %s", self.folder.path)


class Table(ManifestStore):
    """A Parquet table. Partition columns must be low-cardinality and contain no empty strings."""

    def __init__(self, root: Folder, partition_by: Sequence[str] = ()):
        super().__init__(root)
        self.partition_by = tuple(partition_by)

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        self._require()
        folders = self._current.folders
        if partitions is not None:
            requested = set(map(_format_partition_values, partitions))
            folders = [
                folder
                for folder in folders
                if _parse_partition_values(folder) in requested
            ]
        return self.scan(Manifest(folders, self._current.schema))

    def replace(self, df: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the whole table and return a scan of the written data."""
        staged = self.write(df)
        self._commit(staged.folders, staged.schema, notes)
        return self.read()

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append rows to the table."""
        self.publish(self.write(df), replacing=(), **notes)
        self._compact()

    def replace_partitions(
        self, partitions: Iterable[Partition], df: DataFrame, **notes: Any
    ) -> None:
        """Atomically clear the given partitions and append ``df``. Other files are untouched."""
        self.publish(self.write(df), replacing=partitions, **notes)

    def upsert(self, keys_df: DataFrame, df: DataFrame, **notes: Any) -> None:
        """Atomically delete the rows that match ``keys_df`` and insert ``df``.

        Only partitions that contain a matching row are rewritten.
        """
        affected_partitions = self._partitions_holding(keys_df) if self.exists else []
        if affected_partitions:
            unmatched_df = salted_join(
                self.read(affected_partitions), Join(keys_df, keys_df.columns, "anti")
            )
            df = unmatched_df.unionByName(df)
        self.replace_partitions(affected_partitions, df, **notes)
        self._compact()

    def write(self, df: DataFrame) -> Manifest:
        """Stage data files and return their manifest. Readers do not see them until published."""
        name = _new_write_folder_name()
        target = self._data / name
        df.write.partitionBy(*self.partition_by).parquet(
            target.path, compression="zstd"
        )
        if not self.partition_by:
            return Manifest([name], df.schema.jsonValue())
        leaf_dirs = target.glob("/".join(f"{column}=*" for column in self.partition_by))
        return Manifest([f"{name}/{leaf}" for leaf in leaf_dirs], df.schema.jsonValue())

    def publish(
        self, staged: Manifest, replacing: Iterable[Partition], **notes: Any
    ) -> None:
        """Commit a staged write, replacing the given partitions."""
        replaced = set(map(_format_partition_values, replacing))
        retained = [
            folder
            for folder in self._current.folders
            if _parse_partition_values(folder) not in replaced
        ]
        if retained and _schema_string(staged.schema) != _schema_string(
            self._current.schema
        ):
            raise ValueError(
                f"{self.root.path} holds {_schema_string(self._current.schema)}, "
                f"so {_schema_string(staged.schema)} cannot be added"
            )
        self._commit(retained + staged.folders, staged.schema, notes)

    def scan(self, manifest: Manifest) -> DataFrame:
        """Read the data referenced by a staged or committed manifest."""
        spark = self.root.spark
        schema = StructType.fromJson(manifest.schema)
        if not manifest.folders:
            return empty_dataframe(spark, schema)
        reader = spark.read.schema(schema).option("basePath", self._data.path)
        paths = [(self._data / folder).path for folder in manifest.folders]
        return reader.parquet(*paths).select(*schema.names)

    def _compact(self) -> None:
        """Compact partitions that have more than ``MAX_FOLDERS`` folders.

        The largest folders are skipped as long as each exceeds all smaller ones combined. This
        bounds write amplification: a row is only rewritten into a folder at least twice the size
        of its previous one.
        """
        folders_by_partition = defaultdict(list)
        to_compact = []
        for folder in self._current.folders:
            folders_by_partition[_parse_partition_values(folder)].append(folder)
        for folders in folders_by_partition.values():
            if len(folders) > MAX_FOLDERS:
                by_size = sorted(
                    ((self._data / folder).size(), folder) for folder in folders
                )
                while by_size and 2 * by_size[-1][0] > sum(size for size, _ in by_size):
                    by_size.pop()
                to_compact += [folder for _, folder in by_size]
        if to_compact:
            staged = self.write(self.scan(Manifest(to_compact, self._current.schema)))
            retained = sorted(set(self._current.folders) - set(to_compact))
            self._commit(retained + staged.folders, self._current.schema, {})

    def _partitions_holding(self, keys_df: DataFrame) -> list[Partition]:
        def collect_partitions(df: DataFrame) -> list[Partition]:
            return df.select(*self.partition_by).distinct().collect()

        can_prune = set(self.partition_by) <= set(keys_df.columns)
        existing_df = self.read(collect_partitions(keys_df) if can_prune else None)
        existing_keys_df = existing_df.select(
            *dict.fromkeys([*self.partition_by, *keys_df.columns])
        )
        return collect_partitions(
            salted_join(existing_keys_df, Join(keys_df, keys_df.columns, "semi"))
        )


def _new_write_folder_name() -> str:
    """Return a unique partition-style name, so that Spark reads multiple writes as one table."""
    return f"write=w{uuid4().hex}"


def _parse_partition_values(folder: str) -> tuple[str, ...]:
    return tuple(
        unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:]
    )


def _format_partition_values(partition: Partition) -> tuple[str, ...]:
    return tuple(
        _NULL_PARTITION if value is None else str(value) for value in partition
    )


def _schema_string(schema: dict) -> str:
    return StructType.fromJson(schema).simpleString()
