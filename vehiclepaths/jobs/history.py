"""Build and extend the path history from landed pings using gap-based sessionization."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vehiclepaths.defaults import PATH_TIMEOUT_S
from vehiclepaths.operators import paths
from vehiclepaths.operators.joins import null_safe_join
from vehiclepaths.schemas import PATH_KEY, PING_ARRIVAL_ORDER
from vehiclepaths.session import run_in_parallel
from vehiclepaths.sources import folders
from vehiclepaths.sources.agency_tables import InputOrder
from vehiclepaths.sources.path_store import ROUTE_SORT_COLUMNS, PathStore
from vehiclepaths.workspace import materialize


def backfill(
    pings: DataFrame,
    output_dir: str,
    timeout_s: int = PATH_TIMEOUT_S,
    arrival: Sequence[str] = PING_ARRIVAL_ORDER,
) -> DataFrame:
    """Rebuild paths from all `pings`, overwrite the table at `output_dir`, and return the paths."""
    return folders.overwrite_table(
        paths.gap_paths(pings, timeout_s, arrival),
        output_dir,
        cluster_by=ROUTE_SORT_COLUMNS,
    )


def _merge_pending_load(
    pings: DataFrame,
    store: PathStore,
    order: InputOrder,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """Merge pings for agencies where this load is not yet applied. Returns the paths and those agencies."""
    pending = store.open_paths.unapplied(pings, order)
    return run_in_parallel(
        pings.sparkSession,
        lambda: materialize(merge_fn(pending)),
        lambda: materialize(order.reached(pending)),
    )


def add_load(
    pings: DataFrame, store: PathStore, load_no: int, timeout_s: int = PATH_TIMEOUT_S
) -> DataFrame:
    """Apply an incremental load of pings to the store's open paths, without reading its history.

    Finished paths are archived and each key's last path stays open. Load numbers must increase,
    and reapplying a load is a no-op. Returns all stored and new paths.
    """
    merge_fn = partial(
        paths.carry_forward, store.open_paths.read(), timeout_s=timeout_s
    )
    merged, agencies = _merge_pending_load(
        pings, store, InputOrder("loads", None, F.lit(load_no)), merge_fn
    )
    store.commit(merged, agencies)
    return merged


def insert_late_pings(
    pings: DataFrame, store: PathStore, load_no: int, timeout_s: int = PATH_TIMEOUT_S
) -> DataFrame:
    """Merge a load of late pings into their matching open paths and upsert the changed paths.

    `load_no` works as in `add_load` but uses a separate sequence. Returns every open path with its
    number of `added` points.
    """
    open_paths = store.open_paths.read()
    merge_fn = partial(paths.insert_in_order, open_paths, timeout_s=timeout_s)
    merged, agencies = _merge_pending_load(
        pings, store, InputOrder("late loads", None, F.lit(load_no)), merge_fn
    )
    changed = merged.filter(F.col("added") > 0).select(open_paths.columns)
    unchanged = null_safe_join(open_paths, changed, PATH_KEY, "left_anti")
    store.open_paths.replace(changed.unionByName(unchanged), agencies)
    return merged
