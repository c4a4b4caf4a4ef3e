"""Test that merges and refreshes are idempotent and resumable, and that refreshes are incremental."""

import random
import re
from datetime import datetime, timedelta

import pytest
from stationflow.schemas import GROUND_READINGS, MEASURES, SATELLITE_READINGS, SENSORS
from tests.builders import (
    START,
    at,
    make_dataframe,
    make_reading,
    make_complete_network,
    write_tables,
)

LATE_ARRIVAL_TIME = datetime(2024, 6, 1)


def network_with_late_rows():
    """Build tables with late rows that land in gaps, extend a series and invalidate a station's only ``ghi``."""
    rng = random.Random(4)
    tables = make_complete_network(
        ["A", "B", "C", "D", "QUIET", "DOOMED"], datetime(2022, 3, 26), 260
    )
    for rows, columns in zip(tables.values(), (SENSORS, MEASURES), strict=True):
        for row in rows:
            row.update({name: None for name in columns if rng.random() < 0.08})
            is_sampled_late = row["ts"] > datetime(2022, 4, 3) and rng.random() < 0.3
            if row["station"] in "ABCD" and (
                is_sampled_late or row["ts"] > datetime(2022, 4, 5)
            ):
                row["loaded_at"] = LATE_ARRIVAL_TIME + timedelta(days=rng.randrange(2))
            if row["station"] == "DOOMED" and row["ts"] != datetime(2022, 4, 2, 12):
                row["ghi"] = None
        rows[:] = [r for r in rows if r["station"] != "DOOMED" or r["ts"].month == 4]
    tables["satellite_readings"] += [
        make_reading("DOOMED", datetime(2022, 4, 2, 12), ghi=ghi, loaded_at=loaded_at)
        for ghi, loaded_at in [(500.0, START), (0.0, LATE_ARRIVAL_TIME)]
    ]
    return tables


def test_read_since_prunes_partitions_by_station_bucket_and_month(spark, workspace):
    table = workspace.monthly("table", buckets=16)
    rows = [
        (station, datetime(2022, month, 9))
        for station in "ABCDEF"
        for month in (1, 2, 3)
    ]
    table.replace(make_dataframe(spark, rows, "station string, ts timestamp_ntz"))
    start_times = [("A", None), ("B", datetime(2022, 3, 20))]
    result_df = table.read_since(
        make_dataframe(spark, start_times, "station string, since timestamp_ntz")
    )
    assert {*rows[:3], rows[5]} <= set(result_df.collect()) and len(
        result_df.inputFiles()
    ) == 4
