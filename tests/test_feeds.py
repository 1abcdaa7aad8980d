"""Tests for feed parsing, landing and queueing. Malformed bodies and items are synthetic test data."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.rows import (
    DAY,
    T0,
    UTC_MIDNIGHT,
    feed_item,
    message,
    read_rows,
    response,
    create_input_df,
    values,
)
from vehiclepaths.analytics import feed_health
from vehiclepaths.jobs import ingest, routes
from vehiclepaths.plans.ingest import land_vehicle_feed
from vehiclepaths.sources import feeds, filesystem, messages
from vehiclepaths.sources.quarantine import Quarantine


@pytest.fixture
def agencies(spark):
    return create_input_df(
        spark, "agencies", {"agency_id": "bus"}, {"agency_id": "rail"}
    )


def test_rejected_records_include_reason_and_raw_text(spark, agencies):
    items = [
        feed_item(),
        None,
        feed_item(age="12"),
        feed_item(id=None),
        feed_item(route_id=None),
        feed_item(latitude="34"),
        feed_item(age=1e300),
    ]
    snapshots_df = create_input_df(
        spark,
        "vehicle_snapshots",
        response(0, *items),
        response(0, feed_item(), agency_id="BUS"),
        response(0, body="<html>"),
        response(0, body='{"items": []} and more'),
        response(0, body="{}"),
        response(0, feed_item(), date_header="soon"),
        response(0),
    )
    parsed_df = feeds.parse_vehicle_items(snapshots_df, agencies, needs_header=True)
    item_errors = [
        None,
        "not_an_object",
        "bad_age",
        "no_vehicle",
        "no_route",
        "bad_position",
        "bad_age",
    ]
    response_errors = [
        "unknown_agency",
        "bad_body",
        "bad_body",
        "no_items",
        "bad_header",
    ]
    rows = values(parsed_df, "snapshot_id", "seq", "problem", "raw")
    assert [row[1:3] for row in rows] == [
        *enumerate(item_errors),
        *[(None, error) for error in response_errors],
    ]
    assert [json.loads(row[3]) for row in rows[1:7]] == items[1:]
    assert (rows[0][3], rows[8][3]) == (None, "<html>")


def test_duplicate_json_key_keeps_last_value(spark):
    body = json.dumps({"items": [feed_item()]}).replace(
        '"id": "42"', '"id": "41", "id": 42'
    )
    parsed_df = feeds.parse_vehicle_items(
        create_input_df(spark, "vehicle_snapshots", response(0, body=body))
    )
    assert values(parsed_df, "vehicle_id") == ["42"]


def test_parses_duplicate_keys_in_nested_json_without_changing_session_conf(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    first_items_json = json.dumps(
        [feed_item(id="first", extra={"a": [1, {"b": '"]},'}]})]
    )
    body = f'{{"items": {first_items_json}, "page": {{"n": 1, "n": 2, "n": 3}}, "items": {json.dumps([feed_item()])}}}'
    parsed_df = feeds.parse_vehicle_items(
        create_input_df(session, "vehicle_snapshots", response(0, body=body))
    )
    assert values(parsed_df, "vehicle_id") == ["42"]
    assert session.conf.getAll == original_conf


def test_rejects_json_envelope_injection(spark, tmp_path):
    bodies = [
        '{"error":"busy"},"status":503',
        '{"items":[]},"x":1',
        '{},"whole":true}',
        '{},"x"]',
        "{},{}",
        "{}]",
    ]
    responses = [response(0, body=body) for body in bodies]
    assert set(
        values(
            feeds.parse_vehicle_responses(
                create_input_df(spark, "vehicle_snapshots", *responses)
            ),
            "problem",
        )
    ) == {"bad_body"}
    routes.import_catalog(
        create_input_df(spark, "routes", {"agency_id": "bus", "route_id": "801"}),
        str(tmp_path),
    )
    assert values(
        routes.refresh_catalog(
            create_input_df(spark, "route_snapshots", *responses), str(tmp_path)
        ),
        "route_id",
    ) == ["801"]


def test_numeric_ids_preserve_original_text(spark, agencies, tmp_path):
    ids = sorted(["12.50", "700.0", "1e2", "-0", "7", "1" * 30])
    items = [
        json.dumps(feed_item(id="?", note='{"id": 1.0}')).replace('"?"', raw_id)
        for raw_id in ids
    ]
    snapshots_df = create_input_df(
        spark,
        "vehicle_snapshots",
        response(0, body='{"items": [%s]}' % ",".join(items)),
    )
    assert values(feeds.parse_vehicle_items(snapshots_df), "vehicle_id") == ids
    landed_rows = values(
        ingest.land_feed(snapshots_df, agencies, str(tmp_path)).lines(),
        "vehicle_id",
        "line",
    )
    assert [
        (vehicle_id, json.loads(line)["note"]) for vehicle_id, line in landed_rows
    ] == [(raw_id, '{"id": 1.0}') for raw_id in ids]


def test_millisecond_timestamps_are_interpreted_as_seconds(spark, agencies, tmp_path):
    decoded_df = messages.decode(
        create_input_df(
            spark,
            "ping_messages",
            {**message(0), "body": "[-118.2,34.0,1730529000123]"},
        )
    )
    assert decoded_df.select("problem", F.unix_micros("event_ts")).first() == (
        None,
        1730529000123 * 10**6,
    )

    snapshots_df = create_input_df(
        spark,
        "vehicle_snapshots",
        response(0, feed_item(age=2e12), feed_item(age=1e15), feed_item(age=1e300)),
    )
    assert values(
        feed_health.validate_responses(snapshots_df, agencies), "valid_items"
    ) == [3]
    landing = ingest.land_feed(snapshots_df, agencies, str(tmp_path))
    assert values(landing.lines(), "event_ts") == [T0 - 10**15, T0 - 2 * 10**12]
    assert values(
        landing.pings().select(F.unix_seconds("event_ts").alias("s")), "s"
    ) == [T0 - 2 * 10**12, None]
    assert values(
        ingest.enqueue_feed(snapshots_df, agencies, str(tmp_path)), "seq"
    ) == [0]


def test_event_time_truncates_age_and_prefers_date_header(spark):
    header = response(50)["date_header"]
    snapshots_df = create_input_df(
        spark,
        "vehicle_snapshots",
        response(100.7, feed_item(age=12.9), feed_item(age=-2.9), date_header=header),
        response(100.7, feed_item(age=12.9), date_header=None),
    )
    events_df = feeds.with_event_time(feeds.parse_vehicle_items(snapshots_df))
    assert values(events_df.withColumn("s", F.unix_seconds("event_ts") - T0), "s") == [
        38,
        52,
        88,
    ]


def test_landed_line_contains_full_item_and_event_time(spark, awkward_dir):
    bodies = {
        row["snapshot_id"]: row["body"]
        for row in read_rows(awkward_dir, "vehicle_snapshots")
    }
    landed_rows = land_vehicle_feed(spark, awkward_dir).collect()
    assert landed_rows
    for row in landed_rows:
        record = json.loads(row.line)
        del record["_origin"]
        assert record == {
            **json.loads(bodies[row.snapshot_id])["items"][row.seq],
            "event_ts": row.event_ts,
        }
        assert isinstance(record["event_ts"], int)


def test_landing_partitions_by_response_date_and_is_idempotent(
    spark, agencies, tmp_path
):
    valid_response = response(UTC_MIDNIGHT + 5, feed_item(age=60), feed_item(age=60))
    malformed_response = response(0, body="<html>")
    ingest.land_feed(
        create_input_df(spark, "vehicle_snapshots", valid_response, malformed_response),
        agencies,
        str(tmp_path),
    )
    assert list(
        tmp_path.glob(f"pings/agency_id=bus/local_date={DAY + timedelta(1)}/part-*")
    )

    rerun_df = create_input_df(
        spark,
        "vehicle_snapshots",
        valid_response,
        malformed_response,
        response(UTC_MIDNIGHT + 65, feed_item()),
    )
    landing = ingest.land_feed(rerun_df, agencies, str(tmp_path))
    assert values(landing.lines(), "snapshot_id", "seq") == [(1, 0), (1, 1), (3, 0)]
    assert values(
        Quarantine(spark, f"{tmp_path}/quarantine").read(), "source_id", "problem"
    ) == [("2", "bad_body")]


@pytest.mark.parametrize("job", [ingest.land_feed, ingest.enqueue_feed])
def test_strict_ingestion_fails_before_writing(spark, agencies, tmp_path, job):
    snapshots_df = create_input_df(
        spark,
        "vehicle_snapshots",
        response(0, feed_item()),
        response(0, feed_item(), agency_id="ferry"),
    )
    with pytest.raises(ValueError, match="'ferry': unknown_agency"):
        job(snapshots_df, agencies, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_message_encode_decode_round_trip(spark):
    items = feed_item(age=12.9, id='é"', run_id=""), feed_item(
        age=0.0000004, longitude=1e-7, latitude=0
    )
    encoded_df = messages.encode(
        feeds.parse_vehicle_items(
            create_input_df(spark, "vehicle_snapshots", response(100, *items))
        )
    )
    decoded_df = messages.decode(encoded_df.drop("event_ts")).withColumn(
        "micros", F.unix_micros("event_ts") - T0 * 10**6
    )
    assert values(
        decoded_df, "seq", "vehicle_id", "run_id", "lng", "lat", "micros", "local_date"
    ) == [
        (0, 'é"', "", -118.25, 34.05, 87_100_000, DAY),
        (1, "42", None, 1e-7, 0.0, 100_000_000, DAY),
    ]


def test_decode_reports_first_validation_error(spark):
    messages_df = create_input_df(
        spark,
        "ping_messages",
        {**message(0), "body": " [ 1 , -2.5E0,\n3 ] "},
        {**message(0, run_id=None), "body": "[1, 2, 1e300]"},
        {**message(0), "body": "[01, 2, 3]"},
        message(0, run_id=None, local_iso_date="never"),
        message(0, local_iso_date="2020-02-30"),
    )
    errors = [
        error
        for _, error in values(messages.decode(messages_df), "message_id", "problem")
    ]
    assert errors == [None, "bad_body", "bad_body", "missing_attribute", "bad_date"]


def test_enqueueing_one_agency_then_all_sends_each_message_once(
    spark, agencies, tmp_path
):
    responses = [
        response(0, feed_item(), agency_id=agency_id)
        for agency_id in ("bus", "rail", "ferry")
    ]
    snapshots_df = create_input_df(spark, "vehicle_snapshots", *responses)
    queue = messages.MessageTable(spark, f"{tmp_path}/messages")
    ingest.enqueue_feed(snapshots_df, agencies, str(tmp_path), agency_id="rail")
    assert values(queue.read(), "group_id") == ["rail"]
    ingest.enqueue_feed(snapshots_df, agencies, str(tmp_path))
    assert values(queue.read(), "group_id") == ["bus", "rail"]
    rejected_df = Quarantine(spark, f"{tmp_path}/quarantine").read()
    assert values(rejected_df, "agency_id", "problem") == [("ferry", "unknown_agency")]


def test_catalog_refresh_overwrites_routes_per_agency(spark, tmp_path, monkeypatch):
    store_dir = str(tmp_path)
    old_routes = [
        {"agency_id": agency_id, "route_id": "old"}
        for agency_id in ("bus", "emptied", "failing")
    ]
    routes.import_catalog(create_input_df(spark, "routes", *old_routes), store_dir)
    stale_response = response(0, {"id": "stale"})
    snapshots_df = create_input_df(
        spark,
        "route_snapshots",
        stale_response,
        response(
            60,
            {"id": 801, "display_name": "X"},
            {"id": "801", "display_name": "Y"},
            {"display_name": "Z"},
        ),
        response(120, body='{"items": null}'),
        response(0, agency_id="emptied", body="{}"),
        response(0, agency_id="failing", body="<html>"),
    )

    def simulate_failure(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "create_marker", simulate_failure)
        routes.refresh_catalog(snapshots_df, store_dir)
    assert (
        values(routes.stored_catalog(spark, store_dir).read(), "route_id")
        == ["old"] * 3
    )

    assert values(
        routes.refresh_catalog(snapshots_df, store_dir, "emptied"), "agency_id"
    ) == ["bus", "failing"]
    expected = [("bus", "801", "Y", 2), ("failing", "old", None, None)]
    for responses_df in (
        snapshots_df,
        create_input_df(spark, "route_snapshots", stale_response),
    ):
        catalog_df = routes.refresh_catalog(responses_df, store_dir)
        assert values(catalog_df, *catalog_df.columns) == expected
    assert values(Quarantine(spark, f"{store_dir}/quarantine").read(), "problem") == [
        "bad_body",
        "bad_items",
    ]
