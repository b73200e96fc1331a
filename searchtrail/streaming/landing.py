"""Streaming ingestion and staging of CSV exports from a landing directory."""

from pyspark.sql import DataFrame

from searchtrail.models.staging import StagingModel, stage_clicks
from searchtrail.parallel import run_in_parallel
from searchtrail.sources.declared import validate_records
from searchtrail.sources.records import assemble_records, with_file_metadata
from searchtrail.storage.warehouse import Warehouse
from searchtrail.streaming.runner import (
    DEFAULT_FILES_PER_BATCH,
    LAYER,
    LiveTable,
    create_stream_reader,
    start_foreach_batch,
)


def stream_staged_exports(
    landing_dir: str,
    warehouse: Warehouse,
    every: str | None = None,
    staging_model: StagingModel = stage_clicks,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> LiveTable:
    """Stage each valid record in ``landing_dir`` and append it to ``live/stg_<table>`` exactly once.

    Each file must start with the declared header; a mismatch fails the stream. Invalid records go
    to ``quarantine/streamed_<table>``, and unparseable integers become null.
    """
    staging_table = warehouse.table(LAYER, f"stg_{staging_model.table}")
    quarantine_table = warehouse.table("quarantine", f"streamed_{staging_model.table}")

    def write_batch(lines_df: DataFrame, batch_id: int) -> None:
        validated = validate_records(
            assemble_records(lines_df), staging_model.table, strict_integers=False
        )
        dfs_by_table = {
            staging_table: staging_model(validated.accepted),
            quarantine_table: validated.rejected,
        }
        run_in_parallel(
            lambda table: table.append(dfs_by_table[table], batch_id), dfs_by_table
        )

    reader = create_stream_reader(warehouse.spark, landing_dir, files_per_batch)
    text_df = reader.load(format="text", lineSep="\n")
    return LiveTable(
        start_foreach_batch(
            with_file_metadata(text_df), staging_table, write_batch, every
        ),
        staging_table.read,
    )
