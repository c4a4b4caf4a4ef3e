"""Replay an archive through a streaming job to backfill its table or test a change."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from stationflow.functions.clock import ticks
from stationflow.sources.tables import Workspace

REPLAY_ROUNDS = 3
BYTES_PER_BATCH = 1 << 30


def replay(
    workspace: Workspace,
    archives: Mapping[str, DataFrame],
    arrival_column: str,
    sink: Callable[..., DataStreamWriter],
    n_rounds: int = REPLAY_ROUNDS,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> None:
    """Replay all archived rows, unchanged, through ``sink`` in rounds ordered by arrival time.

    ``sink`` receives one stream per archive, reading from ``inbox/<name>``. Like a scheduled job,
    it resumes from its checkpoint each round and stops once it has caught up. A rerun writes only
    the missing rounds and picks up any Parquet files added to the inbox since the last run.
    """
    inboxes = {f"inbox/{name}": df for name, df in archives.items()}
    slices = {
        inbox: _split_by_arrival_time(df, arrival_column, n_rounds)
        for inbox, df in inboxes.items()
    }
    for round_index in range(n_rounds):
        streams = []
        for inbox, df in inboxes.items():
            if not workspace.has(f"{inbox}/wave-{round_index}"):
                workspace.write(
                    f"{inbox}/wave-{round_index}", slices[inbox][round_index]
                )
            streams.append(
                read_parquet_stream(workspace, inbox, df.schema, bytes_per_batch)
            )
        run_available_now(sink(*streams))


def read_parquet_stream(
    workspace: Workspace,
    inbox: str,
    schema: StructType | str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory, splitting any backlog into size-limited batches."""
    reader = workspace.spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(workspace.path(inbox), recursiveFileLookup=True)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop the query."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _split_by_arrival_time(
    df: DataFrame, arrival_column: str, n_slices: int
) -> list[DataFrame]:
    """Split ``df`` into equal-width arrival time intervals, earliest first."""
    arrival_tick = ticks(F.col(arrival_column))
    min_tick, max_tick = df.agg(
        F.zeroifnull(F.min(arrival_tick)), F.zeroifnull(F.max(arrival_tick))
    ).first()
    slice_index = F.least(
        F.floor((arrival_tick - min_tick) / (max_tick - min_tick + 1) * n_slices),
        F.lit(n_slices - 1),
    )
    return [df.filter(slice_index == i) for i in range(n_slices)]
