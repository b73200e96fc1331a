"""File stream sources and exactly-once table sinks.

No job here sets a watermark. The exports have no bound on lateness, and dropping late rows would
make a streaming table differ from its batch equivalent. State grows with the number of keys
instead, so use the RocksDB state store, as ``searchtrail.session`` does.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from searchtrail.operators.rows import create_empty_df
from searchtrail.schemas import RAW_SCHEMAS
from searchtrail.sources.raw import RawTables
from searchtrail.storage.files import Files
from searchtrail.storage.scratch import scratch_scope
from searchtrail.storage.table import Table

LAYER = "live"
STATE_LAYER = "live_state"
DEFAULT_FILES_PER_BATCH = 1000


def create_stream_reader(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataStreamReader:
    """Return a recursive file stream reader for ``folder``, creating the folder if needed."""
    Files(spark, folder).make_folder()
    return spark.readStream.options(
        path=folder, maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )


def read_raw_streams(
    spark: SparkSession, folder: str, files_per_batch: int = DEFAULT_FILES_PER_BATCH
) -> RawTables:
    """Read each raw table as a stream of the Parquet files in ``folder/<table>``."""

    def read_stream(table_name: str) -> DataFrame:
        reader = create_stream_reader(spark, f"{folder}/{table_name}", files_per_batch)
        return reader.load(format="parquet", schema=RAW_SCHEMAS[table_name])

    return RawTables(read_stream)


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and a reader for the result it maintains."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the result."""
        self.query.awaitTermination()
        return self.read()


def start_foreach_batch(
    stream_df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, checkpointed inside ``table`` to keep their batch IDs in sync.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped.
    Otherwise it processes the available files and terminates. Either way, a restart resumes from
    the checkpoint. A new query first writes an empty batch so its tables exist before any file
    arrives.
    """
    write_batch = scratch_scope()(write_batch)
    if not table.includes(0):
        write_batch(create_empty_df(table.spark, stream_df.schema), -1)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.path}/_checkpoint")
        .trigger(**trigger)
        .foreachBatch(write_batch)
        .start()
    )


def stream_to_table(
    stream_df: DataFrame,
    table: Table,
    key_columns: Sequence[str] | None,
    every: str | None,
    after_write: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into ``table`` on ``key_columns``, or append it if there is no key.

    ``after_write`` receives each batch's stored rows and batch ID, to update downstream tables.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.includes(batch_id):
            # A replayed batch is in the table already, but must still run to rebuild its state.
            batch_df.write.format("noop").mode("overwrite").save()
        elif key_columns:
            table.upsert(batch_df, key_columns, batch_id)
        else:
            table.append(batch_df, batch_id)
        if after_write:
            after_write(table.last_written(), batch_id)

    return start_foreach_batch(stream_df, table, write_batch, every)
