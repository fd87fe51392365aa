"""Write streams to a table store with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerscope.session import is_local
from ledgerscope.sources.files import find_last_glob_match
from ledgerscope.sources.scratch import short_lived_scratch
from ledgerscope.sources.store import Commit, TableStore, create_empty_df

# State is never evicted and would outgrow the heap, so store it in RocksDB.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the callback that writes its micro-batches to a store.

    Attributes:
        table: the job's main output table.
        stream: the rows to write. Aggregations emit only the groups that changed.
        write: writes one micro-batch to an open commit. Its scratch space is released afterwards.
        name: the checkpoint name, needed when several jobs write to the same table.
    """

    table: str
    stream: DataFrame
    write: Callable[[Commit, DataFrame], object]
    name: str | None = None

    def start(self, store: TableStore, interval: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or poll every `interval` (e.g. "30 seconds").

        The checkpoint is kept in the store, so a restart resumes where the job left off.
        """
        checkpoint = f"{store.location}/checkpoints/{self.name or self.table}"
        has_run = self._progress in store.snapshot().notes
        if has_run and not find_last_glob_match(store.spark, f"{checkpoint}/*"):
            raise RuntimeError(
                f"{checkpoint} is missing, so the job cannot tell what it has read"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .foreachBatch(
                lambda batch_df, micro_batch_id: self._commit(
                    store, batch_df, micro_batch_id
                )
            )
        )
        with _apply_stream_defaults(self.stream.sparkSession):
            return writer.start()

    def run(self, store: TableStore) -> DataFrame:
        """Process the available data and return the output table."""
        self.start(store).awaitTermination()
        if self.table not in store.snapshot():
            with store.commit() as commit:
                self.write(commit, create_empty_df(store.spark, self.stream.schema))
        return store.read(self.table)

    @property
    def _progress(self) -> str:
        return f"micro_batch/{self.name or self.table}"

    def _commit(
        self, store: TableStore, batch_df: DataFrame, micro_batch_id: int
    ) -> None:
        """Commit a micro-batch together with its id, so that replays are idempotent."""
        with store.commit() as commit, short_lived_scratch(store.spark):
            if micro_batch_id > commit.notes.get(self._progress, -1):
                self.write(commit, batch_df)
                commit.notes[self._progress] = micro_batch_id
            else:
                # Spark saves a micro-batch's state only when its rows are consumed.
                batch_df.write.format("noop").mode("append").save()


def build_append_job(table: str, stream: DataFrame) -> StreamJob:
    """Build a job that appends a stream's rows to a table."""
    return StreamJob(
        table, stream, lambda commit, batch_df: commit.append(table, batch_df)
    )


def build_upsert_job(table: str, stream: DataFrame, keys: list[str]) -> StreamJob:
    """Build a job that upserts a stream into a table, keeping the latest row per key."""
    return StreamJob(
        table, stream, lambda commit, batch_df: commit.upsert(table, batch_df, keys)
    )


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies on start."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
