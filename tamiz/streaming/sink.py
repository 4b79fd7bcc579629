"""Exactly-once delivery of micro-batches into stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tamiz.sources.stored_table import StoredTable

# Keep state off-heap in RocksDB and checkpoint only its changelog, unless the session overrides these settings.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MAINTENANCE_INTERVAL_SECONDS = 3600


@dataclass(frozen=True)
class LiveTable:
    """A stream that updates stored tables, with a `view` that is applied when reading the first table.

    `changes` transforms a micro-batch into one DataFrame per table. Each table records its last committed
    batch id, so a batch that Spark replays after a restart is not written twice. The stream's checkpoint
    is stored in the first table's folder. The `upkeep` maintenance hook runs before each start and then hourly.
    """

    stream: DataFrame
    tables: Sequence[StoredTable]
    changes: Callable[[DataFrame], Sequence[DataFrame]]
    view: Callable[[DataFrame], DataFrame] = lambda df: df
    upkeep: Callable[[], None] = lambda: None

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with the given trigger, then restore the session configuration."""
        self.upkeep()
        conf = self.stream.sparkSession.conf
        unset_keys = [key for key in STATE_STORE_CONFIG if conf.get(key, None) is None]
        for key in unset_keys:
            conf.set(key, STATE_STORE_CONFIG[key])
        try:
            writer = self.stream.writeStream.foreachBatch(self._take_in).trigger(
                **trigger
            )
            return writer.start(
                checkpointLocation=f"{self.tables[0].folder.path}/_progress"
            )
        finally:
            for key in unset_keys:
                conf.unset(key)

    def catch_up(self) -> LiveTable:
        """Process all data available since the last checkpoint, then stop."""
        self.start(availableNow=True).awaitTermination()
        return self

    def follow(self, interval: str) -> None:
        """Process new data at a trigger interval such as '1 minute', blocking until the query stops."""
        query = self.start(processingTime=interval)
        while not query.awaitTermination(MAINTENANCE_INTERVAL_SECONDS):
            self.upkeep()

    def exists(self) -> bool:
        """Return whether any micro-batch has been committed, so that there is a result to read."""
        return self.tables[0].exists()

    def read(self) -> DataFrame:
        """Read the first table and apply `view`."""
        return self.view(self.tables[0].read())

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        pending = [
            all(metadata["batch_id"] < batch_id for metadata in table.notes(1))
            for table in self.tables
        ]
        if not any(pending):
            # Stateful operators commit their state only if their output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        for table, is_pending, changes_df in zip(
            self.tables, pending, self.changes(batch_df)
        ):
            if is_pending:
                table.add(changes_df, batch_id=batch_id)
