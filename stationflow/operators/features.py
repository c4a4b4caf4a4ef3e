"""Model features: cyclic time encodings, lags and rolling statistics.

Lags are computed within time buckets (spans), unless a job already needs each station's full series
in one task. Each span is padded with copies of its lookback rows, which are dropped afterwards.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.clock import (
    HOUR,
    BUCKET_DURATION,
    cyclic_encode,
    time_bucket_index,
    ticks,
    duration_to_ticks,
)
from stationflow.schemas import COORDINATES, SENSORS

CYCLIC_FEATURES = ("hour_sin", "hour_cos", "doy_sin", "doy_cos")


@dataclass(frozen=True)
class History:
    """Configuration of lag and rolling-window features.

    ``lags`` produces ``<column>_lag<n>``. Each column in ``rolling`` produces
    ``<column>_mean<window>`` and ``<column>_std<window>`` over the preceding ``window`` steps.
    Both are null if any value in the window is missing.
    """

    lags: Mapping[str, Sequence[int]]
    rolling: Sequence[str] = ()
    window: int = 3

    def __post_init__(self) -> None:
        if self.window < 2 or any(step < 1 for _, step in self.lookups):
            raise ValueError(
                "Lags must be at least 1 and the rolling window at least 2"
            )

    @property
    def names(self) -> list[str]:
        """The feature column names, in output order."""
        lags = [
            f"{name}_lag{step}" for name, steps in self.lags.items() for step in steps
        ]
        return lags + [
            f"{c}_{stat}{self.window}" for c in self.rolling for stat in ("mean", "std")
        ]

    @property
    def lookups(self) -> list[tuple[str, int]]:
        """The distinct ``(column, lag)`` pairs required by the features."""
        lags = {(name, step) for name, steps in self.lags.items() for step in steps}
        return sorted(
            lags | {(c, n + 1) for c in self.rolling for n in range(self.window)}
        )

    @property
    def columns(self) -> list[str]:
        """The input columns that the features are derived from."""
        return sorted({name for name, _ in self.lookups})

    @property
    def reach(self) -> int:
        """The maximum lookback, in steps."""
        return max(step for _, step in self.lookups)

    def only(self, columns: Iterable[str]) -> "History":
        """Return a copy restricted to the given input columns."""
        selected = set(columns)
        lags = {name: steps for name, steps in self.lags.items() if name in selected}
        return History(
            lags, [name for name in self.rolling if name in selected], self.window
        )

    def expressions(self, lag_sql: Callable[[str, int], str]) -> dict[str, str]:
        """Map each feature name to its SQL, using ``lag_sql(column, step)`` for lagged values."""
        exprs = [
            lag_sql(name, step) for name, steps in self.lags.items() for step in steps
        ]
        for name in self.rolling:
            exprs += _mean_and_stddev_sql(
                [lag_sql(name, n + 1) for n in range(self.window)]
            )
        return dict(zip(self.names, exprs, strict=True))


# The lags and rolling statistics that the irradiance models are trained on.
HISTORY = History(
    lags={
        "air_temp": (1, 24),
        "humidity": (3,),
        "pressure": (4,),
        "dhi": (1, 24),
        "dni": (1, 24),
        "ghi": (1, 24),
    },
    rolling=("air_temp", "humidity", "pressure", "dhi", "dni", "ghi"),
)

# Model inputs: all columns except the key and the current row's irradiance.
MODEL_FEATURES = (
    *COORDINATES,
    *SENSORS,
    "cloud_type",
    *CYCLIC_FEATURES,
    *HISTORY.names,
)


def add_features(
    fused: DataFrame,
    history: History = HISTORY,
    span: timedelta | None = BUCKET_DURATION,
) -> DataFrame:
    """Add all features, and drop each station's first rows, whose history is incomplete."""
    features = add_cyclic_features(
        add_row_history(fused, history, complete_only=True, span=span)
    )
    return features.selectExpr(*fused.columns, *CYCLIC_FEATURES, *history.names)


def add_cyclic_features(df: DataFrame) -> DataFrame:
    """Add sine and cosine encodings of the hour of day and the day of year."""
    encodings = (
        *cyclic_encode(F.hour("ts"), 24),
        *cyclic_encode(F.dayofyear("ts"), 365.25),
    )
    return df.withColumns(dict(zip(CYCLIC_FEATURES, encodings, strict=True)))


def add_row_history(
    series: DataFrame,
    history: History,
    complete_only: bool = False,
    span: timedelta | None = BUCKET_DURATION,
) -> DataFrame:
    """Add ``history`` features using row-based lags per station, which skip missing hours.

    ``series`` must have one row per station and timestamp. It is shuffled once, by station and
    span, or by station alone if ``span`` is None. Input already partitioned by station and a
    ``span`` column is not reshuffled. With ``complete_only``, rows with fewer than
    ``history.reach`` preceding rows are dropped.
    """
    if span is None:
        df = series.withColumn("is_own", F.lit(True))
        partition_by = "station"
    else:
        df = _add_lookback_rows(series, history.reach, span)
        partition_by = "station, span"
    window_sql = f"OVER (PARTITION BY {partition_by} ORDER BY ts)"
    filter_sql = (
        f"is_own AND row_number() {window_sql} > {history.reach}"
        if complete_only
        else "is_own"
    )
    return _add_history_features(
        df,
        series.columns,
        history,
        lambda c, n: f"lag({c}, {n}) {window_sql}",
        filter_sql,
    )


def add_clock_history(
    series: DataFrame, history: History, span: timedelta = BUCKET_DURATION
) -> DataFrame:
    """Add ``history`` features using time-based lags in hours, which are null for missing hours.

    ``series`` must have one row per station and timestamp.
    """
    hour_ticks = duration_to_ticks(HOUR)
    tick = F.col("tick")
    source_span = time_bucket_index(tick, span)
    target_spans = F.sequence(
        source_span, time_bucket_index(tick + history.reach * hour_ticks, span)
    )
    df = (
        series.withColumn("tick", ticks(F.col("ts")))
        .withColumn("span", F.explode(target_spans))
        .withColumn("is_own", F.col("span") == source_span)
    )

    def build_lag_sql(name: str, hours: int) -> str:
        frame = f"RANGE BETWEEN {hours * hour_ticks} PRECEDING AND {hours * hour_ticks} PRECEDING"
        return f"first({name}) OVER (PARTITION BY station, span ORDER BY tick {frame})"

    return _add_history_features(df, series.columns, history, build_lag_sql, "is_own")


def _add_lookback_rows(series: DataFrame, max_lag: int, span: timedelta) -> DataFrame:
    """Pad each station and span with the preceding ``max_lag`` rows, marked ``is_own = false``."""
    partition_cols = ["station", "span"]
    if "span" not in series.columns:
        series = series.withColumn("span", time_bucket_index(ticks(F.col("ts")), span))
    partitioned = series.repartition(*partition_cols)
    span_window = Window.partitionBy(*partition_cols)

    # Only a span's last rows are replicated. In a sparse series, several later spans may need them.
    ranked = partitioned.withColumn(
        "from_end", F.row_number().over(span_window.orderBy(F.desc("ts")))
    )
    lookahead = Window.partitionBy("station").orderBy("ts").rowsBetween(1, max_lag)
    lookback_rows = (
        ranked.filter(F.col("from_end") <= max_lag)
        .withColumn(
            "borrowers",
            F.array_remove(F.collect_set("span").over(lookahead), F.col("span")),
        )
        .selectExpr(*series.drop("span").columns, "explode(borrowers) AS span")
    )
    return partitioned.withColumn("is_own", F.lit(True)).unionByName(
        lookback_rows.repartition(*partition_cols).withColumn("is_own", F.lit(False))
    )


def _add_history_features(
    df: DataFrame,
    columns: Sequence[str],
    history: History,
    lag_sql: Callable[[str, int], str],
    filter_sql: str,
) -> DataFrame:
    """Compute each lagged value once, then derive features for the rows matching ``filter_sql``."""
    lag_exprs = [
        f"{lag_sql(name, step)} AS {name}_{step}_back" for name, step in history.lookups
    ]
    feature_exprs = history.expressions(lambda name, step: f"{name}_{step}_back")
    return (
        df.selectExpr(*columns, *lag_exprs, f"{filter_sql} AS is_kept")
        .filter("is_kept")
        .selectExpr(
            *columns, *(f"{expr} AS {name}" for name, expr in feature_exprs.items())
        )
    )


def _mean_and_stddev_sql(values: Sequence[str]) -> list[str]:
    """Build SQL for the mean and sample standard deviation.

    Values are shifted by the first one, so constant input has a standard deviation of exactly 0.
    """
    count, (origin, *others) = len(values), values
    offsets = [f"({value} - {origin})" for value in others]
    total = f"({' + '.join(offsets)})"
    sum_of_squares = " + ".join(f"{offset} * {offset}" for offset in offsets)
    return [
        f"{origin} + {total} / {count}",
        f"sqrt(({sum_of_squares} - {total} * {total} / {count}) / {count - 1})",
    ]
