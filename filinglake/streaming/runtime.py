"""Read raw tables as streams and run streaming queries over them.

A query processes all available data, stops, and resumes from its checkpoint on the next run. No query uses
a watermark, because late records must never be dropped; state is therefore kept on disk in RocksDB.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from filinglake import files
from filinglake.layout import is_range_partitioned
from filinglake.session import session_settings
from filinglake.sinks.store import Store
from filinglake.sources.archive import SCHEMAS, Archive

# Process a backlog in bounded micro-batches, and never skip a file for being older than those already processed.
SOURCE_OPTIONS = {"maxBytesPerTrigger": str(64 * 2**30), "maxFileAge": "36500d"}

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """A single run of a streaming job, with its checkpoint and output in ``store``.

    It reads the archive's tables in place and processes the files added since the last run. ``state_partitions``
    cannot change after the first run, so size it for the job's expected state growth. It defaults to the
    session's shuffle partition count.
    """

    archive: Archive
    store: Store
    state_partitions: int | None = None

    def read(self, table: str) -> DataFrame:
        """Read a raw table as a stream, using its declared schema."""
        reader = self.archive.spark.readStream.schema(SCHEMAS[table]).options(
            **SOURCE_OPTIONS
        )
        range_partitioned = is_range_partitioned(
            files.list_directory(self.archive.spark, self.archive.path(table))
        )
        # Use a glob pattern so that the path can be either a single file or a directory.
        return reader.parquet(
            f"{self.archive.folder}/{{{table}}}.parquet",
            recursiveFileLookup=range_partitioned,
        )

    def for_each_batch(
        self, df: DataFrame, handler: Callable[[DataFrame], None]
    ) -> None:
        """Pass each micro-batch of new or updated rows to ``handler``. A batch may be replayed after a failure."""
        self._run(
            df.writeStream.outputMode("update").foreachBatch(
                lambda batch_df, _: handler(batch_df)
            )
        )

    def append(self, df: DataFrame, dataset: str) -> DataFrame:
        """Append each row to a Parquet dataset exactly once, and return that dataset."""
        path = f"{self.store.folder}/{dataset}"
        self._run(df.writeStream.format("parquet").option("path", path))
        return self.archive.spark.read.schema(df.schema).parquet(path)

    def _run(self, writer: DataStreamWriter) -> None:
        spark = self.archive.spark
        num_partitions = self.state_partitions or spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
        writer = writer.option(
            "checkpointLocation", f"{self.store.folder}/checkpoint"
        ).trigger(availableNow=True)
        with session_settings(
            spark,
            {**STATE_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)},
        ):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
