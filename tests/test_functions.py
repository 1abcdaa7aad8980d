from __future__ import annotations

import math
from datetime import date, datetime
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.rows import path, point, create_input_df, point_times
from vehiclepaths.functions import arrays, bitsets, clock, geo, json_values, points


def evaluate_function(spark, function, data_type: str, *inputs) -> list:
    column = F.explode(
        F.array(*[F.lit(value).cast(data_type) for value in inputs])
    ).alias("value")
    return [
        row[0]
        for row in spark.range(1)
        .select(column)
        .select(function(F.col("value")))
        .collect()
    ]


def epoch(text: str) -> int:
    return int(datetime.fromisoformat(f"{text}+00:00").timestamp())


def place(lng: float, lat: float):
    return F.struct(F.lit(lng).alias("lng"), F.lit(lat).alias("lat"))


@pytest.mark.parametrize(
    "session_zone", ["UTC", "America/Los_Angeles", "Europe/Berlin"]
)
def test_wall_clock_time_across_dst_transitions(spark, session_zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", session_zone)
    expected = {
        "2020-03-08 09:59:59": "2020-03-08 01:59:59",
        "2020-03-08 10:00:00": "2020-03-08 03:00:00",
        "2020-11-01 08:59:59": "2020-11-01 01:59:59",
        "2020-11-01 09:00:00": "2020-11-01 01:00:00",
        "2020-03-29 09:30:00": "2020-03-29 02:30:00",
        "2040-01-01 07:59:59": "2039-12-31 23:59:59",
    }
    actual = evaluate_function(
        session,
        lambda s: clock.format_wall_clock(clock.wall_clock_seconds(s)),
        "bigint",
        *map(epoch, expected),
    )
    assert actual == list(expected.values())


def test_local_date_changes_at_local_midnight(spark):
    timestamps = epoch("2020-08-17 06:59:59"), epoch("2020-08-17 07:00:00")
    assert evaluate_function(spark, clock.local_date, "bigint", *timestamps) == [
        date(2020, 8, 16),
        date(2020, 8, 17),
    ]


def test_parse_http_date(spark):
    valid_dates = [
        "Mon, 04 Nov 2024 07:54:12 GMT",
        "Mon, 4 Nov 2024 07:54:12 GMT",
        "Sun, 3 Nov 2024 23:54:12 -0800",
    ]
    invalid_dates = [
        None,
        "",
        "0",
        "Sun, 31 Nov 2024 07:54:12 GMT",
        "Mon, 04 Nov 2024 25:54:12 GMT",
        f"{valid_dates[0]}\n",
    ]
    actual = evaluate_function(
        spark, clock.parse_http_date, "string", *valid_dates, *invalid_dates
    )
    assert actual == [epoch("2024-11-04 07:54:12")] * len(valid_dates) + [None] * len(
        invalid_dates
    )


def test_parse_iso_date_requires_valid_date_and_exact_format(spark):
    actual = evaluate_function(
        spark,
        clock.parse_iso_date,
        "string",
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 ",
    )
    assert actual == [date(2024, 2, 29), None, None, None]


def test_as_number_accepts_only_finite_json_numbers(spark):
    json_strings = [
        "7",
        "-118.25",
        "1e2",
        '"7"',
        "true",
        "null",
        "[7]",
        '"NaN"',
        "1e999",
    ]
    actual = evaluate_function(
        spark,
        lambda text: json_values.as_number(F.parse_json(text)),
        "string",
        *json_strings,
    )
    assert actual == [7, -118.25, 100] + [None] * 6


def test_running_totals_for_varying_array_lengths(spark):
    inputs = [[float(n * n) for n in range(size)] for size in range(19)]
    assert evaluate_function(
        spark, arrays.running_totals, "array<double>", *inputs
    ) == [list(accumulate(numbers)) for numbers in inputs]


def test_split_runs(spark):
    inputs = [], [1], [1, 2, 4, 6, 7]
    actual = evaluate_function(
        spark,
        lambda items: arrays.split_runs(items, lambda a, b: b == a + 1),
        "array<int>",
        *inputs,
    )
    assert actual == [[], [[1]], [[1, 2], [4], [6, 7]]]


def test_bitset_round_trip(spark):
    numbers = 0, 1, 63, 64, 127, 1000
    actual = evaluate_function(
        spark,
        lambda n: bitsets.decode_word(bitsets.word_index(n), bitsets.bit_mask(n)),
        "bigint",
        *numbers,
    )
    assert actual == [[number] for number in numbers]


def test_clean_track_filters_deduplicates_and_sorts_points(spark):
    raw_path = path(
        point(60, lng=0.0),
        point(120),
        point(60, lng=1.0),
        point(60, lng=2.0),
        point(0, lat=91.0),
        point(30),
    )
    cleaned_df = create_input_df(spark, "open_paths", raw_path).withColumn(
        "coordinates", points.clean_track(F.col("coordinates"))
    )
    assert point_times(cleaned_df) == [[30, 60, 120]]
    assert cleaned_df.first().coordinates[1].lng == 1.0


def test_distance_handles_antimeridian_and_antipodal_points(spark):
    antimeridian_m, antipodal_m = (
        spark.range(1)
        .select(
            geo.distance_m(place(179.5, 0.0), place(-179.5, 0.0)),
            geo.distance_m(place(10.0, 12.0), place(-170.0, -12.0)),
        )
        .first()
    )
    assert antimeridian_m == pytest.approx(geo.METERS_PER_DEGREE, abs=0.1)
    assert antipodal_m == pytest.approx(math.pi * geo.EARTH_RADIUS_M)


def test_grid_cell_and_tile_coordinates(spark):
    result_df = spark.range(1).select(
        *geo.unpack_cell(geo.cell_id(place(-0.001, -45.0), geo.STREET_GRID)),
        geo.tile(place(180.0, 85.0), 8),
    )
    assert result_df.first() == (-1, -9000, (255, 0))
