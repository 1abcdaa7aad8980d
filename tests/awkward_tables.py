"""Generate small input tables that consist mostly of edge cases.

All data is synthetic, including the malformed responses and messages. Timestamps fall on rule
boundaries, ids contain characters that need escaping, and two of the agencies are located at the
antimeridian and near the pole.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.rows import arrow_table
from vehiclepaths.schemas import INPUT_SCHEMAS

# Half an hour before midnight Pacific time, on the night daylight saving time ends.
START_S = int(datetime(2024, 11, 3, 6, 30, tzinfo=UTC).timestamp())

AGENCY_CENTERS = {
    "bus": (-118.25, 34.05),
    "Bus ": (179.99, -16.8),
    "0042": (15.6, 84.99),
    "": (-0.01, 0.01),
    "é/x=1": (2.1, 41.4),
}
ALLOWED_AGENCIES = ["bus", "0042", "", "é/x=1", "idle"]
VEHICLES = ["0000", "0000", "0", "7", "7 ", "a_b", 'q"\\', "ALL", ""]
ROUTES = ["700", "700", "10/40", "Línea 7", "línea 7", "ｚ", "😀", ""]
RUNS = ["a", "a", "a", "b", None, None, "", "NONE"]
GAPS_S = [
    0,
    1,
    30,
    59,
    60,
    60,
    60,
    60,
    60,
    61,
    120,
    121,
    300,
    599,
    600,
    601,
    1800,
    3600,
]
AGES_S = [0, 0, 3, 12, 12, 40, 59, 540, 599, 600, 1799, 1800, 9000, -7, -1800]
MALFORMED_MESSAGES = [
    "",
    "[1, 2",
    "[1, 2]",
    "[1, 2, 3, 4]",
    '["1", 2, 3]',
    "[null, 2, 3]",
    "[true, 2, 3]",
    "{}",
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    '{"items": [{"id": "7"',
    "[]",
    "7",
    "null",
    "{}",
    '{"items": null}',
    '{"items": "[]"}',
    '{"items": {}}',
    '{"items": []}',
    '{"items": []} trailing',
]


def _to_datetime(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, UTC)


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def numbered(self, rows: list[dict], id_column: str) -> list[dict]:
        """Shuffle rows and assign sequential ids, so that id order is independent of time."""
        self.random.shuffle(rows)
        return [{id_column: row_id, **row} for row_id, row in enumerate(rows, -3)]

    def place(self, agency: str, route: str, stop_index: int) -> tuple[float, float]:
        """Return a (lng, lat) point on a route. Routes extend from the agency center in three directions."""
        lng, lat = AGENCY_CENTERS[agency]
        east, north = [(1, 0), (1, 1), (0, 1)][ROUTES.index(route) % 3]
        lng = round(
            (lng + 0.004 * stop_index * east + self.pick([0, 0, 1e-4, 2e-4]) + 180)
            % 360
            - 180,
            5,
        )
        lat = round(lat + 0.004 * stop_index * north + self.pick([0, 0, 1e-4, 2e-3]), 5)
        if self.chance(0.08):
            return self.pick(
                [
                    (0, 0),
                    (0, lat),
                    (lng, 0),
                    (lat, lng),
                    (lng, lat + 1),
                    (181, lat),
                    (180, lat),
                ]
            )
        return lng, lat

    def drive(self, agency: str, ts: int, n_reports: int):
        """Yield (ts, route, run, lng, lat) for a vehicle that stops often and is sometimes reassigned."""
        route = self.pick(ROUTES)
        run = self.pick(RUNS)
        stop_index = 0
        for _ in range(n_reports):
            yield ts, route, self.pick(RUNS) if self.chance(0.05) else run, *self.place(
                agency, route, stop_index
            )
            ts += self.pick(GAPS_S) if self.chance(0.4) else 60
            stop_index += self.chance(0.6)
            if self.chance(0.04):
                route = self.pick(ROUTES)
                run = self.pick(RUNS)
                stop_index = 0

    def fleet(self, n_reports: int, start_times=(START_S,)):
        for agency in AGENCY_CENTERS:
            for vehicle in VEHICLES:
                for start_ts in start_times:
                    for report in self.drive(agency, start_ts, n_reports):
                        yield agency, vehicle, *report

    def pings(self) -> list[dict]:
        rows = []
        for agency, vehicle, ts, route, run, lng, lat in self.fleet(
            20, (START_S, START_S + 62400)
        ):
            for _ in range(self.pick([1, 1, 1, 2, 3])):
                age = self.pick(AGES_S)
                row = dict(
                    agency_id=agency,
                    vehicle_id=vehicle,
                    route_id=route,
                    run_id=run,
                    lng=lng,
                    lat=lat,
                )
                if self.chance(0.1):
                    row.update(
                        [
                            self.pick(
                                [
                                    ("vehicle_id", None),
                                    ("route_id", None),
                                    ("lng", None),
                                    ("lat", 0.0),
                                ]
                            )
                        ]
                    )
                fetched_ts = _to_datetime(ts + age)
                row.update(
                    seconds_since_report=age + 0.5,
                    event_ts=_to_datetime(ts),
                    fetched_ts=fetched_ts,
                )
                rows.append({**row, "local_date": fetched_ts.date()})
        return self.numbered(rows, "ping_id")

    def path(
        self, agency: str, vehicle: str, route: str, run: str | None, ts: int
    ) -> dict:
        points, stop_index = [], 0
        driven_route = self.pick(ROUTES) if self.chance(0.03) else route
        for _ in range(self.pick([1, 2, 3, 12, 20, 30])):
            lng, lat = self.place(agency, driven_route, stop_index)
            points.append(dict(lng=lng, lat=lat, alt=0.0, ts=ts))
            ts += self.pick([*GAPS_S, -90]) if self.chance(0.2) else 60
            stop_index += self.chance(0.7)
        latest_ts = max(point["ts"] for point in points) + self.pick(
            [0, 0, 0, 0, 60, -60]
        )
        local_date = _to_datetime(points[0]["ts"] - self.pick([0, 7 * 3600])).date()
        key = dict(agency_id=agency, vehicle_id=vehicle, route_id=route, run_id=run)
        return dict(key, local_date=local_date, latest_ts=latest_ts, coordinates=points)

    def open_paths(self, pings: list[dict]) -> list[dict]:
        assigned_pings = [
            ping for ping in pings if None not in (ping["vehicle_id"], ping["route_id"])
        ]
        first_runs = {
            (ping["agency_id"], ping["vehicle_id"]): (ping["route_id"], ping["run_id"])
            for ping in sorted(
                assigned_pings, key=lambda ping: ping["event_ts"], reverse=True
            )
        }
        first_runs["bus", "parked"] = ("700", None)
        start_times = [
            START_S - lookback_s for lookback_s in (-120, 0, 60, 540, 600, 1200, 5000)
        ]
        return [
            self.path(*key, *value, self.pick(start_times))
            for key, value in first_runs.items()
            if self.chance(0.9)
        ]

    def archived_paths(self) -> list[dict]:
        rows = []
        for _ in range(250):
            key = (
                self.pick(["bus", "bus", *AGENCY_CENTERS]),
                self.pick(VEHICLES),
                self.pick(ROUTES),
                self.pick(RUNS),
            )
            ts = (
                START_S
                - self.random.randrange(7) * 86400
                + self.random.randrange(90) * 60
            )
            for _ in range(self.pick([1, 1, 2, 3])):
                rows.append(self.path(*key, ts))
                ts = max(point["ts"] for point in rows[-1]["coordinates"]) + self.pick(
                    [-120, 0, 1, 600, 601, 3600]
                )
                if self.chance(0.15):
                    rows.append(
                        {
                            **rows[-1],
                            "local_date": rows[-1]["local_date"]
                            - timedelta(self.pick([0, 0, 1])),
                        }
                    )
        return self.numbered(rows, "path_id")

    def ping_messages(self, open_paths: list[dict]) -> list[dict]:
        paths_by_key = {
            (path["agency_id"], path["vehicle_id"]): path for path in open_paths
        }
        backlog_s = {"bus": 9000, "Bus ": 480, "0042": 60, "": 1500, "é/x=1": -9000}
        rows = []
        for agency, vehicle, ts, route, run, lng, lat in self.fleet(25):
            sent_ts = ts + self.pick(AGES_S) + self.pick([0, 0.25])
            if sent_ts > START_S + backlog_s[agency] or vehicle == "0":
                continue
            if (agency, vehicle) in paths_by_key and self.chance(0.8):
                route = paths_by_key[agency, vehicle]["route_id"]
                run = paths_by_key[agency, vehicle]["run_id"]
            attributes = dict(agency_id=agency, route_id=route, vehicle_id=vehicle)
            attributes.update(
                run_id="NONE" if run is None else run,
                local_iso_date=str(_to_datetime(ts).date()),
            )
            body = json.dumps([lng, lat, ts + self.pick([0, 0.5, 0.999999])])
            if self.chance(0.08):
                body = self.pick(MALFORMED_MESSAGES)
            if self.chance(0.08):
                attributes["local_iso_date"] = self.pick(
                    [None, "2024-11-31", "2024-11-3", "2024-11-03 ", "today"]
                )
            rows.append(
                dict(
                    sent_ts=_to_datetime(sent_ts),
                    group_id=agency,
                    dedup_id=f"{agency}:{vehicle}:{ts // 60}",
                    message_attributes=None if self.chance(0.02) else attributes,
                    body=body,
                )
            )
        rows = self.numbered(rows, "message_id")
        return rows + self.random.choices(rows, k=40)

    def vehicle_snapshots(self) -> list[dict]:
        items_by_poll: dict[tuple, list] = {}
        for agency, vehicle, ts, route, run, lng, lat in self.fleet(14):
            if ts > START_S + (900 if agency == "bus" else 9000):
                continue
            age = self.pick(AGES_S) + self.pick([0, 0, 0.9]) if self.chance(0.3) else 12
            item = dict(
                id=vehicle,
                route_id=route,
                run_id=run,
                longitude=lng,
                latitude=lat,
                seconds_since_report=age,
            )
            if self.chance(0.2):
                field = self.pick([*item, "Id", "event_ts", "agency_id", "a.b"])
                item[field] = self.pick(
                    [None, 7, "34.5", "n/a", True, {"riders": [1, None]}, []]
                )
            if self.chance(0.05):
                del item[self.pick(list(item))]
            if self.chance(0.04):
                item = self.pick([None, 7, [item], json.dumps(item)])
            items_by_poll.setdefault((agency, ts), []).append(item)
        rows = []
        for (agency, ts), items in items_by_poll.items():
            for _ in range(self.pick([1, 1, 1, 2])):
                header = f"{_to_datetime(ts):%a, %d %b %Y %H:%M:%S} GMT".replace(
                    ", 0", self.pick([", 0", ", "])
                )
                if self.chance(0.1):
                    header = self.pick(
                        [
                            None,
                            "",
                            "0",
                            "Sun, 31 Nov 2024 07:00:00 GMT",
                            f"{header} ",
                            "2024-11-03",
                        ]
                    )
                body = (
                    self.pick(MALFORMED_BODIES)
                    if self.chance(0.2)
                    else json.dumps({"items": items, "page": 1})
                )
                fetched_ts = _to_datetime(ts + self.pick([0, 0, 0.75]))
                rows.append(
                    dict(
                        agency_id=agency,
                        fetched_ts=fetched_ts,
                        date_header=header,
                        body=body,
                    )
                )
        return self.numbered(rows, "snapshot_id")

    def route_snapshots(self) -> list[dict]:
        rows = [
            dict(agency_id="é/x=1", fetched_ts=_to_datetime(START_S), body="<html>")
        ]
        for _ in range(90):
            items = [
                {
                    "id": self.pick([*ROUTES, 700, None]),
                    "display_name": self.pick(["Main", "Main", " Höhe ", None]),
                }
                for _ in range(self.random.randrange(12))
            ] + self.pick([[], [None], [7], [{}], [{"id": "700"}]])
            body = (
                self.pick(MALFORMED_BODIES)
                if self.chance(0.25)
                else json.dumps({"items": items})
            )
            fetched_ts = _to_datetime(
                START_S
                - self.random.randrange(10) * 43200
                + self.pick([0, 0, 0.5, 1200])
            )
            rows.append(
                dict(
                    agency_id=self.pick(["bus", "0042", ""]),
                    fetched_ts=fetched_ts,
                    body=body,
                )
            )
        return self.numbered(rows, "snapshot_id")

    def viewport_requests(self, paths: list[dict]) -> list[dict]:
        """Generate viewports around stored points, with exact, narrow, wide, inverted or missing bounds."""
        rows = []
        for path in self.random.choices(paths, k=200):
            point = self.pick(path["coordinates"])
            row = {"agency_id": self.pick([path["agency_id"]] * 9 + ["BUS"])}
            for axis in ("lng", "lat"):
                lower_margin, upper_margin = self.random.choices(
                    [0, 0, 0.001, 0.01, 0.05, 400, math.inf, -1e-4], k=2
                )
                row.update(
                    {
                        f"min_{axis}": point[axis] - lower_margin,
                        f"max_{axis}": point[axis] + upper_margin,
                    }
                )
            before_s, after_s = self.random.choices(
                [0, 0.5, 1, 300, 4000, 90_000, 1e9, -0.5], k=2
            )
            row.update(
                from_ts=_to_datetime(point["ts"] - before_s),
                to_ts=_to_datetime(point["ts"] + after_s),
            )
            if self.chance(0.1):
                row.update(
                    [
                        self.pick(
                            [
                                (self.pick(list(row)), None),
                                ("max_lat", math.nan),
                                ("min_lng", math.nan),
                            ]
                        )
                    ]
                )
            rows.append(row)
        return self.numbered(rows, "viewport_id")

    def tables(self) -> dict[str, list[dict]]:
        pings = self.pings()
        open_paths = self.open_paths(pings)
        dates = [date(2024, 11, 4) - timedelta(days_ago) for days_ago in range(9)]
        agencies = ["bus", "BUS", *AGENCY_CENTERS]
        read_requests = [
            dict(
                agency_id=self.pick([None, *agencies]),
                iso_date=self.pick(
                    [None, "", "2024-11-1", "2024-11-01 ", *map(str, dates)]
                ),
                route_id=self.pick([None, None, "999", *ROUTES]),
            )
            for _ in range(300)
        ]
        export_requests = [
            dict(
                agency_id=self.pick(agencies),
                local_date=self.pick(dates),
                vehicle_id=self.pick([None] * 9 + VEHICLES),
                route_id=self.pick([None] * 8 + ROUTES),
            )
            for _ in range(120)
        ]
        tables = {
            "agencies": [{"agency_id": agency} for agency in ALLOWED_AGENCIES],
            "pings": pings,
            "open_paths": open_paths,
            "archived_paths": self.archived_paths(),
            "ping_messages": self.ping_messages(open_paths),
            "vehicle_snapshots": self.vehicle_snapshots(),
            "route_snapshots": self.route_snapshots(),
            "routes": [
                dict(
                    agency_id=agency,
                    route_id=route,
                    route_name=self.pick([None, f' "{route}" ']),
                )
                for agency in ["idle", *AGENCY_CENTERS]
                for route in dict.fromkeys(["999", *ROUTES])
                if self.chance(0.6)
            ],
            "read_requests": self.numbered(read_requests, "request_id"),
            "export_requests": self.numbered(export_requests, "export_id"),
        }
        return {
            **tables,
            "viewport_requests": self.viewport_requests(tables["archived_paths"]),
        }


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Any table missing from `tables` is written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    return write_tables(data_dir, _EdgeCaseGenerator(seed).tables())
