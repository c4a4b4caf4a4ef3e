"""Streaming file ingestion. Each batch overwrites its own partition, so retries are idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from stationflow.sources import ground, satellite
from stationflow.sources.storage import cached, scratch_scope
from stationflow.sources.tables import Workspace
from stationflow.streaming.sinks import create_checkpointed_writer

GROUND_LINES = "ground_lines"
SATELLITE_LINES = "satellite_lines"


def load_ground_files(
    files_df: DataFrame,
    manifest_df: DataFrame,
    stations_df: DataFrame,
    workspace: Workspace,
) -> DataStreamWriter:
    """Append parsed lines from incoming ground files to a table and report rejected files."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition = f"batch={batch_id}"
        with cached(ground.parse(batch_df, manifest_df, stations_df)) as parsed_df:
            workspace.write(
                f"{GROUND_LINES}/{partition}",
                ground.readings(parsed_df).drop("arrived_at"),
            )
            rejected_files_df = ground.file_status(parsed_df).filter(
                "status != 'loaded'"
            )
            workspace.report_problems(
                f"rejected_ground_arrivals/{partition}", rejected_files_df
            )

    return create_checkpointed_writer(files_df, workspace, GROUND_LINES).foreachBatch(
        process_batch
    )


def load_satellite_files(
    files_df: DataFrame, sites_df: DataFrame, workspace: Workspace
) -> DataStreamWriter:
    """Append parsed satellite lines to a table and report rejected files and lines."""

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition = f"batch={batch_id}"
        with cached(satellite.parse(batch_df, sites_df)) as parsed_df:
            lines_df = satellite.readings(parsed_df).drop("arrived_at")
            workspace.write(f"{SATELLITE_LINES}/{partition}", lines_df)
            rejected_files_df = satellite.file_status(parsed_df).filter(
                "status != 'loaded'"
            )
            workspace.report_problems(
                f"rejected_satellite_arrivals/{partition}", rejected_files_df
            )
            rejected_lines_df = satellite.rejected_lines(parsed_df)
            workspace.report_problems(
                f"untimed_satellite_arrivals/{partition}", rejected_lines_df
            )

    return create_checkpointed_writer(
        files_df, workspace, SATELLITE_LINES
    ).foreachBatch(process_batch)
