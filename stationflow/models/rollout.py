"""Recursive multi-step forecasting, where each prediction becomes an input for later hours."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.clock import at_hour, in_hours
from stationflow.models.ensembles import predict
from stationflow.models.tree_model import TreeModel
from stationflow.operators.features import HISTORY, MODEL_FEATURES, History
from stationflow.schemas import IRRADIANCE
from stationflow.sources.storage import materialize

# Features that can reference hours after the forecast origin. A 24-row lag never does within a day.
_FED_BACK = History(dict.fromkeys(IRRADIANCE, (1,)), IRRADIANCE, HISTORY.window)


def roll_out(
    model: PipelineModel | TreeModel,
    df: DataFrame,
    origin_hour: int = 6,
    horizons: int = 6,
) -> DataFrame:
    """Recursively forecast the hours after each day's ``origin_hour``.

    Irradiance observed after the origin is never used as input, so ``model`` must predict all three
    irradiance columns. A station-day is included only if it has every hour from the origin to the
    last horizon. Those few rows are collected into one array, so the steps need no further shuffle.
    The result has ``station``, ``origin_ts``, ``horizon``, and each observed irradiance column
    alongside its ``<name>_predicted``.
    """
    if not 0 <= origin_hour < origin_hour + horizons <= 23:
        raise ValueError("The origin and its horizons must lie within one day")
    ts = F.col("ts")
    day = ts.cast("date")
    hour_struct = F.expr(f"struct({', '.join(['ts', *IRRADIANCE, *MODEL_FEATURES])})")
    daily_df = (
        df.filter(in_hours(ts, origin_hour, origin_hour + horizons))
        .filter(ts == at_hour(day, F.hour(ts)))
        .groupBy("station", at_hour(day, F.lit(origin_hour)).alias("origin_ts"))
        .agg(F.sort_array(F.collect_list(hour_struct)).alias("hours"))
        .filter(F.size("hours") == horizons + 1)
    )
    horizon_structs = []
    for horizon in range(1, horizons + 1):
        daily_df = _step(model, daily_df, horizon)
        if isinstance(model, TreeModel):
            # Stop the optimizer from inlining this step's UDFs into every feature of later steps.
            daily_df = materialize(daily_df, "rolled")
        fields_sql = ", ".join(
            f"hours[{horizon}].{name} AS {name}, {name}_at{horizon} AS {name}_predicted"
            for name in IRRADIANCE
        )
        horizon_structs.append(f"struct({horizon} AS horizon, {fields_sql})")
    return daily_df.selectExpr(
        "station", "origin_ts", f"inline(array({', '.join(horizon_structs)}))"
    )


def _step(
    model: PipelineModel | TreeModel, daily_df: DataFrame, horizon: int
) -> DataFrame:
    """Add the predictions for one horizon as ``<name>_at<horizon>`` columns."""

    def lag_sql(name: str, lag: int) -> str:
        hour = horizon - lag
        if hour > 0:
            return f"{name}_at{hour}"
        return f"hours[0].{name}" if hour == 0 else f"hours[0].{name}_lag{-hour}"

    features = {name: f"hours[{horizon}].{name}" for name in MODEL_FEATURES}
    if horizon > 1:
        features |= _FED_BACK.expressions(lag_sql)
    features_df = daily_df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in features.items())
    )
    prediction_exprs = [
        f"{name}_predicted AS {name}_at{horizon}" for name in IRRADIANCE
    ]
    return predict(model, features_df).selectExpr(*daily_df.columns, *prediction_exprs)
