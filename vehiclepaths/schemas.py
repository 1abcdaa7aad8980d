"""Keys and explicit schemas of the tables shared between jobs. Schemas are never inferred from JSON."""

VEHICLE_KEY = ("agency_id", "vehicle_id")
ROUTE_KEY = ("agency_id", "route_id")
RUN_KEY = ("agency_id", "route_id", "run_id")
PATH_KEY = ("agency_id", "vehicle_id", "route_id", "run_id")
AGENCY_DATE_KEY = ("agency_id", "local_date")

PING_ARRIVAL_ORDER = ("fetched_ts", "ping_id")
RESPONSE_ARRIVAL_ORDER = ("fetched_ts", "snapshot_id")
MESSAGE_ARRIVAL_ORDER = ("sent_ts", "message_id")

POINTS_TYPE = "array<struct<lng:double,lat:double,alt:double,ts:bigint>>"

PATH_COLUMNS = (*PATH_KEY, "local_date", "latest_ts", "coordinates")
PATH_SCHEMA = (
    "agency_id string, vehicle_id string, route_id string, run_id string, "
    f"local_date date, latest_ts bigint, coordinates {POINTS_TYPE}"
)
ARCHIVED_PATH_SCHEMA = f"path_id bigint, {PATH_SCHEMA}"

PING_SCHEMA = (
    "ping_id bigint, agency_id string, vehicle_id string, route_id string, run_id string, "
    "lng double, lat double, seconds_since_report double, event_ts timestamp, "
    "fetched_ts timestamp, local_date date"
)

MESSAGE_ATTRIBUTES = ("agency_id", "route_id", "vehicle_id", "run_id", "local_iso_date")
MESSAGE_CONTENT_SCHEMA = (
    "sent_ts timestamp, group_id string, dedup_id string, "
    f"message_attributes struct<{','.join(f'{name}:string' for name in MESSAGE_ATTRIBUTES)}>, "
    "body string"
)

INPUT_SCHEMAS = {
    "agencies": "agency_id string",
    "vehicle_snapshots": (
        "snapshot_id bigint, agency_id string, fetched_ts timestamp, date_header string, body string"
    ),
    "route_snapshots": "snapshot_id bigint, agency_id string, fetched_ts timestamp, body string",
    "pings": PING_SCHEMA,
    "ping_messages": f"message_id bigint, {MESSAGE_CONTENT_SCHEMA}",
    "open_paths": PATH_SCHEMA,
    "archived_paths": ARCHIVED_PATH_SCHEMA,
    "routes": "agency_id string, route_id string, route_name string",
    "read_requests": "request_id bigint, agency_id string, iso_date string, route_id string",
    "export_requests": (
        "export_id bigint, agency_id string, local_date date, vehicle_id string, route_id string"
    ),
    "viewport_requests": (
        "viewport_id bigint, agency_id string, min_lng double, min_lat double, max_lng double, max_lat double, "
        "from_ts timestamp, to_ts timestamp"
    ),
}
