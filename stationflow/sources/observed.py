"""Collect metrics while a DataFrame is written, avoiding a separate pass over the data."""

import logging
import uuid
from collections.abc import Sequence
from contextlib import suppress
from threading import Thread

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation

from stationflow.session import clone_session
from stationflow.sources.storage import WorkingTable
from stationflow.sources.tables import create_local_dataframe

# Spark delivers observed metrics as a listener event, which an overloaded driver may drop.
OBSERVATION_TIMEOUT_SECONDS = 60

log = logging.getLogger(__name__)


def materialize_with_metrics(
    df: DataFrame, label: str, aggregates: Sequence[Column]
) -> tuple[DataFrame, DataFrame]:
    """:func:`materialize` a DataFrame and return it with a single row of its named ``aggregates``.

    The write tasks compute the metrics, and each task counts once even if retried. The table is
    re-read only if Spark does not deliver them, for example for a plan it determines to be empty.
    """
    observation, metrics = Observation(), {}
    observed_df = _in_isolated_session(df).observe(observation, *aggregates)
    materialized_df = WorkingTable(observed_df, label, df.sparkSession).rows
    metrics_df = materialized_df.agg(*aggregates)

    def fetch_metrics() -> None:
        with suppress(Py4JError):
            metrics.update(observation.get)

    fetch_thread = Thread(target=fetch_metrics, daemon=True)
    fetch_thread.start()
    fetch_thread.join(OBSERVATION_TIMEOUT_SECONDS)
    if not metrics:
        log.info("No figures came with the table '%s', so it is read again", label)
        return materialized_df, metrics_df
    row = tuple(metrics[name] for name in metrics_df.columns)
    return materialized_df, create_local_dataframe(
        df.sparkSession, [row], metrics_df.schema.toDDL()
    )


def _in_isolated_session(df: DataFrame) -> DataFrame:
    """Rebind the DataFrame's plan to a new session with the same configuration.

    In Spark 4.1, a session is no longer serializable once it has registered an observation. MLlib
    models with a training summary reference their session, so observing in the caller's session
    would break scoring with those models.
    """
    spark = df.sparkSession
    view = f"observed_{uuid.uuid4().hex}"
    session = clone_session(spark)
    df.createGlobalTempView(view)
    try:
        return session.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)
