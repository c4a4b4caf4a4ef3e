"""Streaming inference on incoming feature rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from stationflow.models.ensembles import unpivot_predictions, predict
from stationflow.models.tree_model import TreeModel
from stationflow.sources.tables import Workspace
from stationflow.streaming.sinks import create_checkpointed_writer

LIVE_PREDICTIONS = "live_predictions"


def score_stream(
    features_df: DataFrame, model: TreeModel, workspace: Workspace
) -> DataStreamWriter:
    """Append model predictions to a table. Spark's file sink guarantees exactly-once output."""
    writer = create_checkpointed_writer(
        unpivot_predictions(predict(model, features_df)), workspace, LIVE_PREDICTIONS
    )
    return writer.format("parquet").option("path", workspace.path(LIVE_PREDICTIONS))
