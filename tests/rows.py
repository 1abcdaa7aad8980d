"""Builders for synthetic test rows. Times are offsets in seconds from `T0`."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vehiclepaths.schemas import INPUT_SCHEMAS

DAY = date(2020, 8, 17)
T0 = int(datetime(2020, 8, 17, 20, tzinfo=UTC).timestamp())
UTC_MIDNIGHT = 4 * 3600
PACIFIC_MIDNIGHT = 11 * 3600

KEY = {"agency_id": "bus", "vehicle_id": "42", "route_id": "801", "run_id": "A"}


def at(seconds: float) -> datetime:
    return datetime.fromtimestamp(T0 + seconds, UTC)


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input schema. A missing leading ID defaults to the 1-based row number."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    if schema[0].type == pa.int64():
        rows = [
            {schema[0].name: row_number, **row}
            for row_number, row in enumerate(rows, 1)
        ]
    return pa.Table.from_pylist(rows, schema)


def create_input_df(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, list(rows)))


def ping(seconds: int, age: int = 0, **fields) -> dict:
    times = {
        "event_ts": at(seconds),
        "fetched_ts": at(seconds + age),
        "local_date": at(seconds + age).date(),
    }
    return {
        **KEY,
        "lng": -118.25,
        "lat": 34.05,
        "seconds_since_report": age,
        **times,
        **fields,
    }


def point(seconds: int, lng: float = -118.25, lat: float = 34.05) -> dict:
    return {"lng": lng, "lat": lat, "alt": 0.0, "ts": T0 + seconds}


def path(*points: int | dict, **fields) -> dict:
    coordinates = [point(p) if isinstance(p, int) else p for p in points]
    latest_ts = max(p["ts"] for p in coordinates)
    return {
        **KEY,
        "local_date": DAY,
        "latest_ts": latest_ts,
        "coordinates": coordinates,
        **fields,
    }


def message(
    seconds: float,
    sent: float | None = None,
    lng: float = -118.25,
    lat: float = 34.05,
    **attributes,
) -> dict:
    attributes = {**KEY, "local_iso_date": str(DAY), **attributes}
    return {
        "sent_ts": at(seconds if sent is None else sent),
        "group_id": attributes["agency_id"],
        "dedup_id": f"{attributes['agency_id']}:{attributes['vehicle_id']}:{int(T0 + seconds) // 60}",
        "message_attributes": attributes,
        "body": json.dumps([lng, lat, T0 + seconds]),
    }


def feed_item(age: float = 0, **fields) -> dict:
    position = {"longitude": -118.25, "latitude": 34.05}
    return {
        "id": "42",
        "route_id": "801",
        **position,
        "seconds_since_report": age,
        **fields,
    }


def response(seconds: float, *items, **fields) -> dict:
    header = f"{at(seconds):%a, %d %b %Y %H:%M:%S} GMT"
    body = json.dumps({"items": items})
    return {
        "agency_id": "bus",
        "fetched_ts": at(seconds),
        "date_header": header,
        "body": body,
        **fields,
    }


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is None, v) for v in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def point_times(paths: DataFrame) -> list[list[int]]:
    """Return each path's point offsets from `T0` in stored order, with the paths sorted."""
    return [
        [ts - T0 for ts in timestamps] for timestamps in values(paths, "coordinates.ts")
    ]


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def reference_track(path_row: dict) -> list[dict]:
    """Return a path's valid points in time order, keeping the first point for each timestamp."""
    points_by_ts: dict[int, dict] = {}
    for p in path_row["coordinates"]:
        if 0 < abs(p["lng"]) <= 180 and 0 < abs(p["lat"]) <= 90:
            points_by_ts.setdefault(p["ts"], p)
    return [points_by_ts[ts] for ts in sorted(points_by_ts)]
