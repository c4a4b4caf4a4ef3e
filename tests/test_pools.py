"""Test partitioning pools into time spans for fusion, with shorter spans for dense pools."""

from stationflow.operators import interpolation, pools
from tests.builders import at, make_dataframe
from tests.comparison import assert_same_rows

SCHEMA = "pool string, station string, ts timestamp_ntz, v double"


def test_only_dense_pools_get_shorter_spans(spark, monkeypatch):
    monkeypatch.setattr(pools, "MAX_ROWS_PER_SPAN", 100)
    station_keys = [("lone", "L"), *(("crowd", f"C{n}") for n in range(10))]
    df = make_dataframe(
        spark,
        [(*key, at(24 * day), 0) for key in station_keys for day in range(360)],
        SCHEMA,
    )
    span_counts = (
        pools.PoolPartitioner(df, ["pool"])
        .deal(df)
        .toPandas()
        .groupby("pool")
        .span.nunique()
    )
    assert span_counts["lone"] <= 5 and span_counts["crowd"] >= 27


def test_rows_with_null_pool_or_timestamp_are_not_interpolated(uncoalesced):
    rows = [
        (pool, "A", at(n), v)
        for pool in ("P", None)
        for n, v in enumerate([1, None, 3])
    ]
    series_df = make_dataframe(uncoalesced, [*rows, ("P", "A", None, None)], SCHEMA)
    rows[1] = "P", "A", at(1), 2
    expected_df = make_dataframe(uncoalesced, [*rows, ("P", "A", None, None)], SCHEMA)
    assert_same_rows(
        interpolation.interpolate_pooled(series_df, ["v"], ["pool"]), expected_df
    )
