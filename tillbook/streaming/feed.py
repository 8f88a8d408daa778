"""Streaming source for incoming sales."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.errors import TillbookError
from tillbook.sources.files import Location
from tillbook.sources.footers import require_file_columns
from tillbook.sources.schemas import SALE_SCHEMA, SALE_COLUMNS
from tillbook.sources.stored import Snapshot, StoredTable

# Identifies a micro-batch as {stream ID: batch ID}.
BatchMarker = Mapping[str, int]
# Approximate batch size per core, so a failure does not force reprocessing a whole backlog.
BATCH_BYTES_PER_CORE = 2**30
# Each full refresh of a stream starts its batch IDs at a higher multiple of this value.
BATCHES_PER_START = 2**32


def is_initial_batch(marker: BatchMarker) -> bool:
    """Return whether this is a stream's first batch, or its first since source rows were replaced."""
    return all(batch_id % BATCHES_PER_START == 0 for batch_id in marker.values())


def folder_pattern(table: StoredTable, folders: list[str]) -> str:
    """Build a glob for streaming the given table folders. An empty list matches nothing."""
    return f"{table.root.uri}/{{{','.join(folders) or 'data/none'}}}"


@dataclass
class SaleFeed:
    """A single job's streaming source over the Parquet sales files at `location`.

    Progress is stored in `checkpoint`; restarting with the same checkpoint resumes the job.
    With an `interval` such as "5 minutes", the job keeps running. Otherwise it processes the
    available data, in batches limited by size or by `files_per_batch`, and stops. A file that
    lacks the declared columns fails the job before its batch is written.

    The location may also be a stored table. Each run then reads the loads published since the
    previous run, and never reads unpublished data.
    """

    spark: SparkSession
    location: str
    checkpoint: str
    files_per_batch: int | None = None
    interval: str | None = None
    _checked: set[str] = field(default_factory=set, init=False, repr=False)
    _restarts: int = field(default=0, init=False, repr=False)

    def _files(self, pattern: str) -> DataFrame:
        # A very high maxFileAge keeps Spark from ignoring files with old timestamps.
        reader = self.spark.readStream.schema(SALE_SCHEMA).option(
            "maxFileAge", "36500d"
        )
        cores = self.spark.sparkContext.defaultParallelism
        rate_limit = {"maxBytesPerTrigger": cores * BATCH_BYTES_PER_CORE}
        if self.files_per_batch:
            rate_limit = {"maxFilesPerTrigger": self.files_per_batch}
        # Run a full refresh as a single batch so readers never see partial totals.
        reader = reader if self._restarts else reader.options(**rate_limit)
        return reader.parquet(pattern).selectExpr(*SALE_COLUMNS)

    def _check_new_files(self) -> None:
        if StoredTable(self.spark, self.location).exists():
            return
        input_files = (
            self.spark.read.schema(SALE_SCHEMA).parquet(self.location).inputFiles()
        )
        if new_files := sorted(set(map(unquote, input_files)) - self._checked):
            require_file_columns(self.spark, SALE_SCHEMA, *new_files)
            self._checked.update(new_files)

    def _dataset(self, location: str) -> DataFrame:
        # The file source requires a folder or glob, so express a single file as a glob.
        path = Location(self.spark, location)
        parent, _, name = path.qualified().rpartition("/")
        return self._files(f"{parent}/{{{name}}}" if path.is_file() else path.uri)

    def _published(self, snapshot: Snapshot, can_restart: bool) -> DataFrame:
        manifest = snapshot.manifest
        if self.interval:
            raise TillbookError(
                "a stored table is followed by running the job after each load"
            )
        self._restarts = manifest.rewrites - self.pin("rewrites", manifest.rewrites)
        if self._restarts and not can_restart:
            raise TillbookError(
                f"rows of {self.location} were replaced; start the job afresh"
            )
        managed_df = self._files(folder_pattern(snapshot.table, snapshot.folders()))
        if manifest.adopted is None:
            return managed_df
        partition_filter = snapshot.in_partitions(manifest.adopted_partitions)
        return managed_df.union(
            self._dataset(manifest.adopted).filter(partition_filter)
        )

    def rows(self, can_restart: bool = False) -> DataFrame:
        """Return a streaming DataFrame with the declared schema.

        Replacing rows in a stored table invalidates earlier reads. If `can_restart` is true, the
        job then does a full refresh, rereading all rows in a batch that satisfies `is_initial_batch`.
        """
        self._check_new_files()
        table = StoredTable(self.spark, self.location, SALE_SCHEMA)
        if table.exists():
            return self._published(table.snapshot(), can_restart)
        return self._dataset(self.location)

    def pin(self, name: str, value: Any) -> Any:
        """Return the JSON value checkpointed under `name`, storing `value` on the first run."""
        metadata_file = Location(self.spark, self.checkpoint) / f"{name}.json"
        return (
            value
            if metadata_file.create_text(json.dumps(value))
            else json.loads(metadata_file.read_text())
        )

    def _claim(self, output: StoredTable) -> str:
        """Check that the output and checkpoint are bound only to each other; return the stream ID."""
        stream_id = self.pin("stream", uuid4().hex)
        location = output.root.qualified()
        if set(output.snapshot().manifest.batches) - {stream_id}:
            raise TillbookError(
                f"{location} is kept under another checkpoint; name a new output"
            )
        if (pinned_location := self.pin("output", location)) != location:
            raise TillbookError(
                f"{self.checkpoint} feeds {pinned_location}; name a new checkpoint"
            )
        return stream_id

    def start(
        self,
        df: DataFrame,
        output: StoredTable,
        batch_writer: Callable[[DataFrame, BatchMarker], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of `df` and its marker to `batch_writer`."""
        stream_id = self._claim(output)
        restarts = self._restarts

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._check_new_files()
            batch_writer(batch_df, {stream_id: restarts * BATCHES_PER_START + batch_id})

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.outputMode(output_mode)
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{self.checkpoint}/progress{restarts or ''}")
            .trigger(**trigger)
            .start()
        )
