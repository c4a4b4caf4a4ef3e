"""Measure distribution drift between the train split and later splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.operators.splits import SPLITS
from stationflow.sources.storage import materialize

_NUM_QUANTILES = 1000
_QUANTILE_ACCURACY = 2000


def measure_drift(dataset: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row count, mean, stddev, min, max and ``drift`` per non-empty split and column.

    ``drift`` is the Kolmogorov-Smirnov distance to the train split, on values rounded to four
    decimals, and is null if the train split is empty. Each distribution is approximated by 1,000
    quantiles in a single pass, which keeps the result within 0.003 of the exact distance.
    """
    probabilities = ", ".join(
        f"{(n + 1) / _NUM_QUANTILES}D" for n in range(_NUM_QUANTILES)
    )
    agg_funcs = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    summary = materialize(
        dataset.unpivot("split", list(columns), "column_name", "value")
        .groupBy("split", "column_name")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                agg_func("value").alias(f"{name}_value")
                for name, agg_func in agg_funcs.items()
            ),
            F.expr(
                f"percentile_approx(round(value, 4), array({probabilities}), {_QUANTILE_ACCURACY}) AS sketch"
            ),
        ),
        "summary",
    )

    quantiles = summary.selectExpr("split", "column_name", "explode(sketch) AS value")
    cdf_window = Window.partitionBy("column_name").orderBy("value")
    cum_counts = {
        name: F.count_if(F.col("split") == name).over(cdf_window) for name in SPLITS
    }
    has_train = F.bool_or(F.col("split") == "train").over(
        Window.partitionBy("column_name")
    )
    diffs = [
        F.when(has_train, F.abs(cum_counts[s] - cum_counts["train"])).alias(s)
        for s in SPLITS
    ]
    distances = (
        quantiles.select("column_name", *diffs)
        .unpivot("column_name", list(SPLITS), "split", "gap")
        .groupBy("split", "column_name")
        .agg((F.max("gap") / _NUM_QUANTILES).alias("drift"))
    )
    return summary.drop("sketch").join(distances, ["split", "column_name"])
