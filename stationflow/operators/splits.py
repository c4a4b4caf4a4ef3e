"""Date-based train, validation and test splits of the feature table."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.clock import timestamp_literal
from stationflow.functions.metrics import percent
from stationflow.operators.reshape import unpivot_groups
from stationflow.schemas import IRRADIANCE, KEY, TARGETS

SPLITS = ("train", "validation", "test")


@dataclass(frozen=True)
class SplitDates:
    """The validation and test start dates, and the first date without observed targets."""

    validation_from: date = date(2023, 1, 1)
    test_from: date = date(2024, 1, 1)
    cutoff: date = date(2025, 1, 1)

    def __post_init__(self) -> None:
        if not self.validation_from <= self.test_from <= self.cutoff:
            raise ValueError("Validation, test and cutoff dates must follow each other")

    def end_of(self, split: str) -> date:
        """Return the exclusive end date of a split."""
        return (self.validation_from, self.test_from, self.cutoff)[SPLITS.index(split)]


SPLIT_DATES = SplitDates()


def label_splits(features: DataFrame, dates: SplitDates = SPLIT_DATES) -> DataFrame:
    """Add a ``split`` column. Rows on or after the cutoff are labelled ``after_cutoff``."""
    ts = F.col("ts")
    split = (
        F.when(ts < timestamp_literal(dates.validation_from), "train")
        .when(ts < timestamp_literal(dates.test_from), "validation")
        .when(ts < timestamp_literal(dates.cutoff), "test")
        .otherwise("after_cutoff")
    )
    return features.withColumn("split", split)


def split_by_time(features: DataFrame, dates: SplitDates = SPLIT_DATES) -> DataFrame:
    """Add ``split`` and drop rows on or after the cutoff, whose targets are only forward-filled."""
    return filter_splits(label_splits(features, dates), *SPLITS)


def filter_through_split(
    df: DataFrame, last_split: str | None, dates: SplitDates = SPLIT_DATES
) -> DataFrame:
    """Keep rows timestamped before the end of ``last_split``, or all rows if it is None."""
    return (
        df.filter(F.col("ts") < timestamp_literal(dates.end_of(last_split)))
        if last_split
        else df
    )


def filter_splits(dataset: DataFrame, *splits: str) -> DataFrame:
    """Filter to the given splits. On a stored dataset, this uses partition pruning."""
    return dataset.filter(F.col("split").isin(*splits))


def feature_columns(dataset: DataFrame) -> list[str]:
    """Return the model input columns: all except the key, split and irradiance columns."""
    return dataset.drop(*KEY, "split", *IRRADIANCE).columns


def features_and_targets(dataset: DataFrame, split: str) -> tuple[DataFrame, DataFrame]:
    """Return a split's feature and target DataFrames, both keyed by station and timestamp."""
    split_df = filter_splits(dataset, split)
    return split_df.select(*KEY, *feature_columns(dataset)), split_df.select(
        *KEY, *TARGETS
    )


def summarize_splits(dataset: DataFrame) -> DataFrame:
    """Summarize the size, row share, time range and shape of each split, including empty ones."""
    per_station = dataset.groupBy("split", "station").agg(
        F.count("*").alias("n_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    per_split = per_station.groupBy("split").agg(
        F.struct(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_stations"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        ).alias("figures")
    )
    pivoted_df = per_split.agg(
        F.sum("figures.n_rows").alias("total"),
        *(
            F.max(F.when(F.col("split") == name, F.col("figures"))).alias(name)
            for name in SPLITS
        ),
    )
    return unpivot_groups(
        pivoted_df,
        "split",
        SPLITS,
        keep=(),
        n_rows=lambda name: F.zeroifnull(f"{name}.n_rows"),
        n_stations=lambda name: F.zeroifnull(f"{name}.n_stations"),
        share_pct=lambda name: percent(F.col(f"{name}.n_rows"), F.col("total")),
        first_ts=lambda name: F.col(f"{name}.first_ts"),
        last_ts=lambda name: F.col(f"{name}.last_ts"),
    ).withColumns(
        {
            "n_features": F.lit(len(feature_columns(dataset))),
            "n_targets": F.lit(len(TARGETS)),
        }
    )
