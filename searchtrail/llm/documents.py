"""Shared helpers for reading documents, building document keys and running Arrow tasks."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from tempfile import SpooledTemporaryFile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searchtrail.llm import ragged
from searchtrail.operators.joins import lookup_join

# Bytes of text that a task processes at a time, sized so that its arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_SHUFFLE_CLEANUP_CONFIG = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Buffered input spills to the executor's disk once it exceeds this compressed size.
_SPOOL_BYTES = 64 << 20

_MAX_DOC_ID = 2**63 - 1

Batches = Iterator[pa.RecordBatch]


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), sanitized_text().alias("text"), *extra_cols
    )


def position() -> Column:
    """Return a document's sort position in the corpus: by ``doc_id``, with nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))


def document_key() -> Column:
    """Return a sortable document key. A text hash distinguishes rows with the same id."""
    return struct(
        position().alias("position"), xxhash64(sanitized_text()).alias("digest")
    )


def pack_row_struct(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return docs.select(struct("*").alias("row"), *extra_cols)


def join_group_summary(df: DataFrame, summary: DataFrame, join_key: str) -> DataFrame:
    """Inner join the materialized ``df`` with its per-group ``summary`` on ``join_key``.

    Heavily skewed keys are salted. The summary is also rebalanced in its own shuffle, which
    adaptive query execution needs in order to split moderately skewed groups.
    """
    return lookup_join(df, summary.hint("rebalance"), join_key, "inner")


@contextmanager
def early_shuffle_cleanup() -> Iterator[None]:
    """Delete shuffle files once a step is materialized, instead of waiting for the next GC."""
    conf = SparkSession.active().conf
    original_value = conf.get(_SHUFFLE_CLEANUP_CONFIG)
    conf.set(_SHUFFLE_CLEANUP_CONFIG, True)
    try:
        yield
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONFIG, original_value)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` while keeping the executors' off-heap memory usage low.

    Sets a byte limit on batches unless the session already has one. Python workers are reused
    across tasks, so Arrow shares NumPy's allocator and each task returns freed memory to the OS.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def run_and_release_memory(batches: Batches) -> Batches:
        pa.set_memory_pool(pa.system_memory_pool())
        yield from func(batches)
        release_memory()

    return df.mapInArrow(run_and_release_memory, schema)


def spool_batches(batches: Batches, max_memory_bytes: int = _SPOOL_BYTES) -> Batches:
    """Buffer all input batches before yielding any. Intended for tasks with large output.

    Spark keeps sending input while the worker's socket accepts it, and a worker can't read while
    blocked on a write. Consuming the input first prevents the socket from deadlocking.
    """
    if (batch := next(batches, None)) is None:
        return
    write_options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with SpooledTemporaryFile(max_memory_bytes) as spool:
        with pa.ipc.new_stream(spool, batch.schema, options=write_options) as writer:
            writer.write_batch(batch)
            for batch in batches:
                writer.write_batch(batch)
        spool.seek(0)
        yield from pa.ipc.open_stream(
            spool, options=pa.ipc.IpcReadOptions(use_threads=False)
        )


def release_memory() -> None:
    pa.system_memory_pool().release_unused()


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        offsets = ragged.lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        for start, end in ragged.iter_chunk_ranges(offsets, SLICE_BYTES):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame, func: Callable[[pa.Array], Iterable], new_fields: StructType | str
) -> DataFrame:
    """Replace the ``text`` column with the columns in ``new_fields``, without a shuffle.

    ``func`` takes a slice of texts and returns one array or list per new column.
    """
    passthrough = df.drop("text").schema
    schema = StructType(
        [
            *passthrough,
            *(
                StructType.fromDDL(new_fields)
                if isinstance(new_fields, str)
                else new_fields
            ),
        ]
    )
    arrow_schema = to_arrow_schema(schema)
    passthrough_cols = passthrough.names

    def process_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            columns = [*batch.select(passthrough_cols).columns, *func(batch["text"])]
            yield pa.record_batch(columns, schema=arrow_schema)

    return map_batches(df, process_batches, schema)
