"""Builders for small test tables and files. All stations, readings and bad lines are synthetic."""

import math
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationflow import schemas

SCHEMAS = {
    "stations": schemas.STATIONS,
    "satellite_sites": schemas.SATELLITE_SITES,
    "ground_manifest": schemas.GROUND_MANIFEST,
    "ground_files": schemas.GROUND_FILES,
    "satellite_files": schemas.SATELLITE_FILES,
    "ground_readings": schemas.GROUND_READINGS,
    "satellite_readings": schemas.SATELLITE_READINGS,
}

# DST starts on this day in the test session's time zone, so 02:00 is skipped.
START = datetime(2022, 3, 13)


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after ``START``."""
    return START + timedelta(hours=hours)


def make_reading(station: str, ts: datetime | None, **values) -> dict:
    """Build a ground or satellite reading. Unspecified measurements are null."""
    return {"station": station, "ts": ts, "latitude": -6.0, "longitude": -36.0} | {
        "loaded_at": ts or START,
        **values,
    }


def make_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str | StructType
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_complete_network(
    stations: Iterable[str], start_ts: datetime, hours: int
) -> dict[str, list[dict]]:
    """Build gap-free archives where irradiance depends on the hour of day and cloud cover."""
    rng = random.Random(1)
    ground, satellite = [], []
    for station in stations:
        for ts in (start_ts + timedelta(hours=n) for n in range(hours)):
            cloud_type = rng.randrange(8)
            ghi = max(0.0, math.sin((ts.hour - 6) * math.pi / 12)) * (
                1000 - 90 * cloud_type
            )
            weather = {name: round(rng.uniform(10, 30), 1) for name in schemas.SENSORS}
            weather["pressure"] += 980
            satellite_weather = {
                column: weather[sensor] + 1
                for sensor, column in schemas.SENSOR_TO_SATELLITE_COLUMN.items()
            }
            solar_values = {
                "ghi": ghi,
                "dni": 0.8 * ghi,
                "dhi": 0.3 * ghi,
                "cloud_type": cloud_type,
            }
            ground.append(make_reading(station, ts, **weather))
            satellite.append(
                make_reading(station, ts, **solar_values, **satellite_weather)
            )
    return {"ground_readings": ground, "satellite_readings": satellite}


def _make_edge_case_readings() -> dict[str, list[dict]]:
    """Build readings with gaps, duplicates and late arrivals.

    The time ranges are widely separated and cross every split boundary.
    """
    rng = random.Random(7)
    starts = [datetime(2019, 7, 1), START]
    starts += [datetime(year, 12, 31, 9) for year in (2022, 2023, 2024)]

    def sample_value(low: float, high: float) -> float | None:
        valid_value = round(rng.uniform(low, high), 1)
        return rng.choices([valid_value, None, math.nan, math.inf], [70, 28, 1, 1])[0]

    def generate_readings(
        station: str, minute_offsets: list[int], values
    ) -> list[dict]:
        hours = [
            s + timedelta(hours=h)
            for s in starts
            for h in range(30)
            if rng.random() < 0.85
        ]
        rows = []
        for hour in hours:
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                ts = hour + timedelta(minutes=rng.choice(minute_offsets))
                delay = timedelta(days=rng.choices([1, 40, 1500], [92, 6, 2])[0])
                row = make_reading(station, ts, loaded_at=ts + delay, **values(ts))
                rows += [row] * rng.randint(1, 2)
        return rows

    def sample_ground(_: datetime) -> dict:
        values = {name: sample_value(0, 40) for name in schemas.SENSORS}
        return values | ({"air_temp": -9999.0} if rng.random() < 0.02 else {})

    def sample_satellite(_: datetime) -> dict:
        values = {name: sample_value(10, 900) for name in schemas.MEASURES}
        return values | (
            {"ghi": rng.choice([-1, 0, 9.9, 10])} if rng.random() < 0.06 else {}
        )

    ground = [
        r
        for s in ("A1", "B2", "C3", "D4", "E5", "a1")
        for r in generate_readings(s, [0], sample_ground)
    ]
    ground += generate_readings(
        "F6", [0], lambda ts: sample_ground(ts) | {"precip": None}
    )
    ground += generate_readings("LONE", [0], sample_ground)[:9]
    ground += [
        make_reading("A1", None, air_temp=1.0),
        make_reading("TIMELESS", None, precip=2.0),
    ]
    sites = ("A1", "B2", "D4", "F6", "LONE", "SKY")
    satellite = [
        row
        for site in sites
        for row in generate_readings(site, [0, 0, 0, 30, 59], sample_satellite)
    ]
    satellite += generate_readings(
        "C3", [0], lambda ts: sample_satellite(ts) if ts.year == 2022 else {}
    )
    rng.shuffle(ground)
    rng.shuffle(satellite)
    for year, n_days in {2020: 4, 2021: 1, 2022: 3, 2024: 4}.items():
        timestamps = [
            datetime(year, 2, 26) + timedelta(hours=n) for n in range(24 * n_days)
        ]
        satellite += [
            make_reading("WHOLE DAYS", ts, **sample_satellite(ts)) for ts in timestamps
        ]
    return {"ground_readings": ground, "satellite_readings": satellite}
