"""Two end-to-end pipelines from raw feed responses to maps, each run as one job.

Every stage persists its output and is idempotent, so an interrupted pipeline can simply be rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from vehiclepaths.defaults import PATH_TIMEOUT_S
from vehiclepaths.jobs import history, ingest, maps, tracking
from vehiclepaths.operators import features
from vehiclepaths.sources.landing import ORIGIN
from vehiclepaths.sources.path_store import PathStore


def feed_to_day_maps(
    snapshots: DataFrame,
    agencies: DataFrame,
    output_dir: str,
    timeout_s: int = PATH_TIMEOUT_S,
) -> DataFrame:
    """Land responses, sessionize pings into paths by inactivity gap, and export a file per agency and day.

    Writes `quarantine`, `pings`, `paths` and `geojson` under `output_dir`. Returns a row per file.
    """
    landing = ingest.land_feed(snapshots, agencies, output_dir, needs_ping=True)
    paths = history.backfill(
        landing.pings(), f"{output_dir}/paths", timeout_s, arrival=[ORIGIN]
    )
    return maps.export_days(paths, f"{output_dir}/geojson")


def feed_to_live_maps(
    snapshots: DataFrame,
    agencies: DataFrame,
    output_dir: str,
    timeout_s: int = PATH_TIMEOUT_S,
) -> DataFrame:
    """Enqueue responses as messages, track vehicles, and write a map of each agency's open paths.

    Writes `quarantine`, `messages`, `archive`, `open_paths` and `live` under `output_dir`.
    Returns the paths included in the maps.
    """
    store = PathStore(snapshots.sparkSession, output_dir)
    tracking.track(
        ingest.enqueue_and_receive(snapshots, agencies, output_dir),
        store,
        timeout_s,
        dedup=True,
    )

    open_paths = store.open_paths.read()
    maps.write_live_maps(store.open_paths.index(), open_paths, f"{output_dir}/live")
    return features.filter_drawable_paths(open_paths)
