"""Build feature tables and training sets from ground and satellite readings."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.operators.anomalies import DAYTIME_DROPOUT, FixedHoursRule
from stationflow.operators.features import (
    HISTORY,
    History,
    add_clock_history,
    add_features,
)
from stationflow.operators.fusion import fuse
from stationflow.operators.reshape import average_in_spans, union_all
from stationflow.operators.splits import (
    SPLIT_DATES,
    SplitDates,
    label_splits,
    filter_splits,
    split_by_time,
    filter_through_split,
)
from stationflow.schemas import IRRADIANCE, KEY, POOLED


@dataclass(frozen=True)
class Recipe:
    """User-configurable settings for building a training set."""

    split: SplitDates = SPLIT_DATES
    anomaly: FixedHoursRule = DAYTIME_DROPOUT
    history: History = HISTORY

    def to_json(self) -> str:
        """Serialize the settings to the JSON that is stored with a table."""
        return json.dumps(asdict(self), default=date.isoformat)

    @classmethod
    def from_json(cls, text: str) -> "Recipe":
        """Deserialize settings written by :meth:`to_json`."""
        config = json.loads(text)
        dates = {
            name: date.fromisoformat(value) for name, value in config["split"].items()
        }
        return cls(
            SplitDates(**dates),
            FixedHoursRule(**config["anomaly"]),
            History(**config["history"]),
        )


DEFAULT_PREPARATION_CONFIG = Recipe()


def build_feature_table(
    ground: DataFrame,
    satellite: DataFrame,
    pool: Sequence[str] = POOLED,
    config: Recipe = DEFAULT_PREPARATION_CONFIG,
    last_split: str | None = None,
) -> DataFrame:
    """Return the repaired and fused station-hours with all feature columns.

    Set ``last_split`` to drop the rows after that split. The remaining rows are unaffected,
    because all readings are still fused and features only use earlier rows.
    """
    fused = fuse(ground, satellite, pool, config.anomaly)
    return add_features(
        filter_through_split(fused, last_split, config.split), config.history
    )


def build_training_set(
    ground: DataFrame,
    satellite: DataFrame,
    pool: Sequence[str] = POOLED,
    config: Recipe = DEFAULT_PREPARATION_CONFIG,
    last_split: str = "test",
) -> DataFrame:
    """Run :func:`build_feature_table` through ``last_split`` and split the result by time.

    Rows after the cutoff are still used as interpolation anchors.
    """
    return split_by_time(
        build_feature_table(ground, satellite, pool, config, last_split), config.split
    )


def build_split_by_station(
    fused: DataFrame, split: str, config: Recipe = DEFAULT_PREPARATION_CONFIG
) -> DataFrame:
    """Build one split of the training set from the ``fused`` table, partitioned by station.

    Rows are shuffled before the features triple their width, and per-station operations need no
    further shuffle. From earlier splits, only the lookback rows for the first lags are included.
    """
    labelled = label_splits(
        filter_through_split(fused, split, config.split), config.split
    )
    recency_rank = F.row_number().over(
        Window.partitionBy("station").orderBy(F.desc("ts"))
    )
    earlier_splits = labelled.filter(F.col("split") != split).withColumn(
        "from_end", recency_rank
    )
    lookback_rows = earlier_splits.filter(
        F.col("from_end") <= config.history.reach
    ).drop("from_end")
    partitioned = (
        filter_splits(labelled, split).unionByName(lookback_rows).repartition("station")
    )
    return filter_splits(add_features(partitioned, config.history, span=None), split)


def build_raw_history(ground: DataFrame, satellite: DataFrame) -> DataFrame:
    """Return each ground station-hour's own raw irradiance with time-based history features.

    Values are not repaired or filled, so features cannot leak data from the row's time or later.
    """
    combined = union_all([ground.withColumn("is_ground", F.lit(True)), satellite])
    means = average_in_spans(
        combined, HISTORY.columns, F.bool_or("is_ground").alias("is_ground")
    )
    features = add_clock_history(means, HISTORY).filter("is_ground")
    return features.selectExpr(*KEY, *IRRADIANCE, *HISTORY.names)
