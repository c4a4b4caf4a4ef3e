"""Jobs that replay a data directory through the streaming sinks in arrival order.

They backfill the tables that :mod:`stationflow.streaming` then updates incrementally.
"""

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators.reshape import union_all
from stationflow.operators.splits import filter_splits
from stationflow.plans.preparation import load_splits
from stationflow.plans.training import stored_or_trial
from stationflow.schemas import KEY, SENSORS
from stationflow.sources import inputs
from stationflow.sources.tables import Workspace
from stationflow.streaming import features, ingest, readings, scoring
from stationflow.streaming.replay import replay
from stationflow.streaming.sinks import estimate_bucket_count


def stream_ingest_ground(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each ground file in the manifest exactly once, as it arrives."""
    workspace = Workspace.at(spark, output_dir)
    manifest = inputs.ground_manifest(spark, data_dir)
    stations = inputs.read_stations(spark, data_dir)
    replay(
        workspace,
        {"ground_files": inputs.read_listed_ground_files(spark, data_dir)},
        "arrived_at",
        lambda files: ingest.load_ground_files(files, manifest, stations, workspace),
    )
    return workspace.read(ingest.GROUND_LINES).drop("batch")


def stream_ingest_satellite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each satellite file from a known site exactly once, as it arrives."""
    workspace = Workspace.at(spark, output_dir)
    sites = inputs.satellite_sites(spark, data_dir)
    replay(
        workspace,
        {"satellite_files": inputs.read_known_site_satellite_files(spark, data_dir)},
        "arrived_at",
        lambda files: ingest.load_satellite_files(files, sites, workspace),
    )
    return workspace.read(ingest.SATELLITE_LINES).drop("batch")


def stream_null_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each station's daily sensor null rate as readings arrive."""
    workspace = Workspace.at(spark, output_dir)
    archive = inputs.ground_readings(spark, data_dir)
    num_buckets = estimate_bucket_count(archive, row_time=archive["ts"].cast("date"))
    replay(
        workspace,
        {"ground_readings": archive},
        "loaded_at",
        lambda ground: readings.monitor_nulls(ground, workspace, num_buckets),
    )
    return workspace.monthly(readings.DAILY_NULLS).read()


def stream_anomaly_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each site's incoming anomalies into episodes, split on gaps of over an hour."""
    workspace = Workspace.at(spark, output_dir)
    archive = inputs.satellite_readings(spark, data_dir)
    num_buckets = estimate_bucket_count(archive)
    replay(
        workspace,
        {"satellite_readings": archive},
        "loaded_at",
        lambda satellite: readings.track_episodes(satellite, workspace, num_buckets),
    )
    return workspace.monthly(readings.ANOMALY_EPISODES).read()


def stream_impute(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert hourly station readings from both streams, imputing null sensors from satellite data.

    A late-arriving ground value overwrites the imputed satellite value.
    """
    workspace = Workspace.at(spark, output_dir)
    archives = inputs.readings(spark, data_dir)
    num_buckets = estimate_bucket_count(union_all(archives))
    replay(
        workspace,
        dict(zip(("ground_readings", "satellite_readings"), archives, strict=True)),
        "loaded_at",
        lambda ground, satellite: readings.impute_hours(
            ground, satellite, workspace, num_buckets
        ),
    )
    hourly_readings = (
        workspace.monthly(readings.IMPUTED_HOURS).read().filter("has_ground")
    )
    return hourly_readings.select(*KEY, *SENSORS, "n_imputed")


def stream_lag_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each station's weather lag and rolling features, handling late-arriving readings."""
    workspace = Workspace.at(spark, output_dir)
    archive = inputs.ground_readings(spark, data_dir)
    num_buckets = estimate_bucket_count(archive)
    replay(
        workspace,
        {"ground_readings": archive},
        "loaded_at",
        lambda ground: features.maintain_weather_features(
            ground, workspace, num_buckets
        ),
    )
    weather_features = workspace.monthly(features.WEATHER_FEATURES).read()
    return weather_features.select(
        *KEY, *features.WEATHER, *features.WEATHER_HISTORY.names
    )


def stream_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored test split as a stream and score it with the saved random forest.

    If no ``output_dir`` is given, build the splits and train a lightweight forest for a trial run.
    """
    workspace, models = stored_or_trial(spark, output_dir, data_dir, ["forest"])
    dataset = load_splits(workspace)
    model = models["forest"]
    replay(
        workspace,
        {"feature_rows": filter_splits(dataset, "test")},
        "ts",
        lambda feature_stream: scoring.score_stream(feature_stream, model, workspace),
    )
    return workspace.read(scoring.LIVE_PREDICTIONS)
