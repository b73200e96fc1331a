"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from searchtrail.storage.files import Files, escape_glob

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), required outside local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="searchtrail-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories when it exits, rather than on application exit.

    Intended for recurring work that writes its results to tables, such as a micro-batch.
    """
    with ExitStack() as cleanup:
        token = _scope.set(cleanup)
        try:
            yield
        finally:
            _scope.reset(token)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory, deleted when the scratch scope or application exits."""
    return Files(spark, shared_folder(spark)).temporary_folder(
        f"searchtrail-{label}", _scope.get()
    )


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to scratch space and read them back.

    This truncates the lineage, so losing an executor recomputes one stage rather than the full DAG.
    Downstream steps also get column pruning and accurate file sizes for join planning.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, 'step')}/rows"
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))
