"""Parquet tables with atomic commits, using the write-audit-publish pattern.

Spark writes each change to a separate folder. Its rows become part of the table only when a
small versioned manifest references that folder::

    <table>/data/load-<id>/part=<partition>/*.parquet
    <table>/_published/00000007.json

A job that stops before writing its manifest has no effect on readers, and a commit fails if the
next manifest already exists. (Where a rename can overwrite, as on local disks and object stores,
simultaneous commits may not detect the conflict; schedule one writer per table.) Published files
are never modified or deleted, so running readers always see a consistent snapshot.
"""

import json
import logging
from bisect import bisect
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.errors import ConcurrentPublish, SchemaMismatch, TillbookError
from tillbook.operators.joins import upsert
from tillbook.operators.rows import create_literal_df, union_by_name
from tillbook.sources.exposure import PERSISTENT_VIEWS, define_view, renew_views
from tillbook.sources.files import UniqueFolder, Location
from tillbook.sources.schemas import column_types, require_columns

log = logging.getLogger(__name__)

PARTITION = "part"
# Holds rows with a null partition value, and all rows of an unpartitioned table.
DEFAULT_PARTITION = "rest"
# Once a partition has this many folders, the next append compacts its newest ones.
MOST_FOLDERS = 16


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version of a table.

    `folders` lists each partition's folders, relative to the table root. `adopted` is an external
    Parquet dataset that backs `adopted_partitions`; its rows in `superseded` partitions have
    since been replaced. `rewrites` counts the versions that were not append-only.
    `batches` holds the last committed micro-batch ID of each stream, and `origins` holds the
    `contents` of the upstream table that this version was derived from.
    """

    schema: dict
    partition_by: str | None
    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    adopted: str | None = None
    adopted_partitions: list[str] = field(default_factory=list)
    superseded: list[str] = field(default_factory=list)
    rewrites: int = 0
    batches: dict[str, int] = field(default_factory=dict)
    origins: dict[str, list[str]] = field(default_factory=dict)

    @property
    def partitions(self) -> set[str]:
        return {*self.folders, *self.adopted_partitions}

    @property
    def contents(self) -> dict[str, list[str]]:
        """The data paths of each partition. Identical paths imply identical rows."""
        adopted = dict.fromkeys(self.adopted_partitions, [self.adopted])
        return {
            part: adopted.get(part, []) + self.folders.get(part, [])
            for part in self.partitions
        }

    def following(
        self, added: Mapping[str, str], dropped: set[str], compacted: Sequence[str] = ()
    ) -> "Manifest":
        """Return the next manifest, applying added folders, dropped partitions and compaction."""
        folders = {
            part: [path for path in paths if path not in compacted]
            for part, paths in self.folders.items()
            if part not in dropped
        }
        for part, path in added.items():
            folders.setdefault(part, []).append(path)
        return replace(
            self,
            version=self.version + 1,
            folders=folders,
            adopted_partitions=sorted(set(self.adopted_partitions) - dropped),
            superseded=sorted(
                {*self.superseded, *dropped.intersection(self.adopted_partitions)}
            ),
            rewrites=self.rewrites + bool(compacted or dropped & self.partitions),
        )


class StoredTable:
    """A versioned Parquet table, empty until its first version is published.

    A new table needs a `schema` and may be partitioned by a SQL expression that yields dates,
    numbers or simple strings. Readers may omit both. Writers must specify the table's existing
    partitioning, which prevents mistakes such as overwriting production as if it were staging.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, location)
        self._schema = schema
        self.partition_by = partition_by

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        """Return the writer for `rows`. The default does not repartition or sort them."""
        return rows.write

    def _manifest_file(self, version: int) -> Location:
        return self.root / "_published" / f"{version:08d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search; contiguous versions need no file listing."""
        upper = 1
        while self._manifest_file(upper).exists():
            upper *= 2
        candidates = range(upper // 2 + 1, upper)
        return upper // 2 + bisect(
            candidates, False, key=lambda n: not self._manifest_file(n).exists()
        )

    def exists(self) -> bool:
        return self._manifest_file(1).exists()

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of the latest published version, isolated from later changes."""
        version = self._latest_version()
        if not version:
            if self._schema is None:
                raise TillbookError(f"no table is published at {self.root.uri}")
            managed_names = {"data", "_published", PERSISTENT_VIEWS}
            if self.root.is_file() or set(self.root.names()) - managed_names:
                raise TillbookError(
                    f"{self.root.uri} holds other data; adopt it into a new table"
                )
            return Snapshot(self, Manifest(self._schema.jsonValue(), self.partition_by))
        snapshot = Snapshot(
            self, Manifest(**json.loads(self._manifest_file(version).read_text()))
        )
        if self._schema is not None:
            require_columns(snapshot.schema, self._schema, self.root.uri)
        return snapshot

    def publish(self, manifest: Manifest) -> None:
        if not self._manifest_file(manifest.version).create_text(
            json.dumps(asdict(manifest))
        ):
            raise ConcurrentPublish(
                f"{self.root.uri} already has a version {manifest.version}"
            )
        log.info("published version %d of %s", manifest.version, self.root.uri)
        Snapshot(self, manifest).renew_views()

    def expose(self, name: str, lasting: bool = False) -> None:
        """Register a view that tracks the latest published version.

        If `lasting` is true, the view is persisted in the catalog and reflects loads from every
        application using that catalog. A temporary view reflects only loads from this process.
        """
        define_view(self.root, name, self.snapshot().as_sql(), lasting)

    def read(self) -> DataFrame:
        return self.snapshot().read()

    def overwrite(self, rows: DataFrame) -> "Snapshot":
        """Publish a version that replaces the table's entire contents with `rows`."""
        snapshot = self.snapshot()
        return snapshot.draft(rows, replacing=snapshot.partitions).publish()

    def unused_folders(self) -> list[str]:
        """List folders from aborted runs or replaced data, for a retention job to delete when idle."""
        referenced = {path.split("/")[1] for path in self.snapshot().folders()}
        data_dir = self.root / "data"
        return [
            (data_dir / name).uri for name in data_dir.names() if name not in referenced
        ]


@dataclass(frozen=True)
class Snapshot:
    """An immutable table version, so a job applies its change to the same data it validated."""

    table: StoredTable
    manifest: Manifest

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.manifest.schema)

    @property
    def partitions(self) -> set[str]:
        return self.manifest.partitions

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """List the managed folders of `partitions` (default: all), relative to the table root."""
        by_partition = self.manifest.folders
        selected = by_partition if partitions is None else partitions
        return [
            path for part in sorted(selected) for path in by_partition.get(part, [])
        ]

    def _membership(self, partitions: Iterable[str]) -> str:
        partition_expr = self.manifest.partition_by or "NULL"
        selected = set(partitions)
        predicates = (
            [f"{partition_expr} IS NULL"] if DEFAULT_PARTITION in selected else []
        )
        if values := sorted(selected - {DEFAULT_PARTITION}):
            predicates.append(f"{partition_expr} IN ({', '.join(map(repr, values))})")
        return " OR ".join(predicates) or "false"

    def in_partitions(self, partitions: Iterable[str]) -> Column:
        """Return a predicate matching rows in any of the given partitions."""
        return F.expr(self._membership(partitions))

    def as_sql(self) -> str:
        """Return SQL that reads the whole snapshot by file path, so it works in any session."""

        def build_scan_sql(path: str) -> str:
            escaped_path = path.replace("`", "``")
            return (
                f"SELECT {', '.join(self.schema.names)} FROM parquet.`{escaped_path}`"
            )

        manifest, scans = self.manifest, []
        if folders := self.folders():
            scans.append(
                build_scan_sql(f"{self.table.root.qualified()}/{{{','.join(folders)}}}")
            )
        if manifest.adopted_partitions:
            partition_filter = self._membership(manifest.adopted_partitions)
            scans.append(f"{build_scan_sql(manifest.adopted)} WHERE {partition_filter}")
        nulls = (
            f"NULL::{data_type} AS {name}"
            for name, data_type in column_types(self.schema).items()
        )
        return " UNION ALL ".join(scans) or f"SELECT {', '.join(nulls)} WHERE false"

    def renew_views(self) -> None:
        """Point the table's views at this version."""
        renew_views(self.table.root, self.as_sql())

    def has_batch(self, batch: Mapping[str, int]) -> bool:
        """Return whether a micro-batch is already committed, e.g. when replayed after a restart."""
        return all(
            self.manifest.batches.get(stream_id, -1) >= batch_id
            for stream_id, batch_id in batch.items()
        )

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partitions that `rows` belong to."""
        if self.manifest.partition_by is None:
            return {DEFAULT_PARTITION}
        values_df = rows.selectExpr(f"{self.manifest.partition_by} AS value").distinct()
        return {
            value or DEFAULT_PARTITION
            for (value,) in values_df.selectExpr("string(value)").collect()
        }

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        uris = [(self.table.root / path).uri for path in folders]
        return self.table.spark.read.schema(self.schema).parquet(*uris)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read `partitions` (default: all), listing files only in their folders."""
        spark, manifest = self.table.spark, self.manifest
        selected = self.partitions if partitions is None else set(partitions)
        scans = []
        if folders := self.folders(selected):
            scans.append(self._scan(folders))
        if selected_adopted := selected.intersection(manifest.adopted_partitions):
            adopted_df = spark.read.schema(self.schema).parquet(manifest.adopted)
            is_full_scan = not manifest.superseded and len(selected_adopted) == len(
                manifest.adopted_partitions
            )
            adopted_df = (
                adopted_df
                if is_full_scan
                else adopted_df.filter(self.in_partitions(selected_adopted))
            )
            scans.append(adopted_df.selectExpr(*self.schema.names))
        return (
            union_by_name(scans) if scans else create_literal_df(spark, [], self.schema)
        )

    def adopt(self, location: str) -> "Snapshot":
        """Publish a Parquet dataset as the first version, without copying or modifying it."""
        spark = self.table.spark
        partitions = self.partitions_of(
            spark.read.schema(self.schema).parquet(location)
        )
        manifest = replace(
            self.manifest,
            version=1,
            adopted=Location(spark, location).qualified(),
            adopted_partitions=sorted(partitions),
        )
        self.table.publish(manifest)
        return Snapshot(self.table, manifest)

    def draft(
        self,
        rows: DataFrame,
        replacing: Iterable[str] = (),
        batch: Mapping[str, int] | None = None,
        origins: Mapping[str, list[str]] | None = None,
        merging: Sequence[str] = (),
    ) -> "Draft":
        """Write a draft that, once published, drops the `replacing` partitions and adds `rows`.

        The `merging` folders are compacted into the same write and removed from the manifest.
        """
        if self.table.partition_by != self.manifest.partition_by:
            raise SchemaMismatch(
                f"{self.table.root.uri} is another kind of table than this job's"
            )
        require_columns(rows.schema, self.schema, f"rows for {self.table.root.uri}")
        rows = rows.selectExpr(*self.schema.names)
        rows = rows.union(self._scan(merging)) if merging else rows
        folder = UniqueFolder(self.table.root / "data", "load")
        if self.manifest.partition_by is None:
            self.table.writer(rows).parquet(
                (folder / f"{PARTITION}={DEFAULT_PARTITION}").uri
            )
        else:
            partition_col = F.expr(
                f"coalesce(string({self.manifest.partition_by}), '{DEFAULT_PARTITION}')"
            )
            writer = self.table.writer(rows.withColumn(PARTITION, partition_col))
            writer.partitionBy(PARTITION).parquet(folder.uri)
        added = {
            name.partition("=")[2]: f"data/{folder.name}/{name}"
            for name in folder.names()
            if name.startswith(f"{PARTITION}=")
        }
        manifest = replace(
            self.manifest.following(added, set(replacing), merging),
            batches={**self.manifest.batches, **(batch or {})},
            origins=dict(origins or {}),
        )
        return Draft(Snapshot(self.table, manifest), folder)

    def _small_newest(self, folders: list[str]) -> list[str]:
        """Select the folders to compact.

        Starts with the two newest and adds older ones while each is no larger than the combined
        size of those already selected.
        """
        sizes = [(self.table.root / path).size() for path in folders]
        start = len(folders) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return folders[start:]

    def append(self, rows: DataFrame, batch: Mapping[str, int]) -> None:
        """Publish a micro-batch, limiting each partition to `MOST_FOLDERS` folders.

        Size-tiered compaction keeps write amplification low however long the stream runs.
        An empty batch leaves no new folder or version.
        """
        folders_at_limit = (
            paths
            for paths in self.manifest.folders.values()
            if len(paths) >= MOST_FOLDERS
        )
        to_compact = [
            path for paths in folders_at_limit for path in self._small_newest(paths)
        ]
        if to_compact and rows.isEmpty():
            return
        draft = self.draft(rows, batch=batch, merging=to_compact)
        new_folders = set(draft.after.folders()) - set(self.folders())
        if new_folders and not self._scan(new_folders).isEmpty():
            draft.publish()
        else:
            draft.discard()

    def draft_upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        batch: Mapping[str, int] | None = None,
    ) -> "Draft":
        """Draft an upsert of `rows` on `keys`, rewriting only the partitions they belong to."""
        affected_partitions = self.partitions_of(rows)
        return self.draft(
            upsert(self.read(affected_partitions), rows, keys),
            affected_partitions,
            batch,
        )


@dataclass(frozen=True)
class Draft:
    """An uncommitted write, invisible to readers. `after` is the snapshot it would publish.

    As a context manager, it yields `after` for validation, then publishes on success or discards
    the write on an exception.
    """

    after: Snapshot
    folder: UniqueFolder

    def publish(self) -> Snapshot:
        try:
            self.after.table.publish(self.after.manifest)
        except ConcurrentPublish:
            self.discard()
            raise
        return self.after

    def discard(self) -> None:
        self.folder.remove()

    def __enter__(self) -> Snapshot:
        return self.after

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None:
            self.publish()
        else:
            self.discard()
