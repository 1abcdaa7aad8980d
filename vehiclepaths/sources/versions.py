"""Atomically replace a stored result using versioned directories.

Each write goes to a new directory under `<root>/_versions` and becomes current once its commit marker
is written. A failed run leaves an uncommitted directory that readers ignore. Nothing is deleted,
so readers of an older version can finish; expiring old versions is left to a retention policy.
Each root supports only one writer at a time.

Just before the commit marker is written, a pointer file is updated with the new and previous version
names. This lets readers resolve the current version without listing all versions.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain

from pyspark.sql import SparkSession

from vehiclepaths.sources import filesystem

COMMIT_MARKER_FILE = "_PUBLISHED"
LATEST_POINTER_FILE = "_NEWEST"


def folder(root: str, name: str) -> str:
    return f"{root}/_versions/{name}"


def _newest_first(spark: SparkSession, root: str) -> Iterator[str]:
    yield from map(
        posixpath.basename, filesystem.glob_paths(spark, folder(root, "[0-9]*"))
    )


def get_current_version(spark: SparkSession, root: str) -> str | None:
    """Return the name of the latest committed version, or None if there is none."""
    names = chain(
        filesystem.read_text(spark, folder(root, LATEST_POINTER_FILE)).split(),
        _newest_first(spark, root),
    )
    return next(
        (
            name
            for name in names
            if filesystem.exists(spark, f"{folder(root, name)}/{COMMIT_MARKER_FILE}")
        ),
        None,
    )


def list_older_versions(spark: SparkSession, root: str) -> list[str]:
    """List the names of versions older than the current one. In-progress writes are never included."""
    current_version = get_current_version(spark, root)
    return [
        name
        for name in _newest_first(spark, root)
        if _parse_version_number(name) < _parse_version_number(current_version)
    ]


def _parse_version_number(name: str | None) -> int:
    return int(name.split("-")[0]) if name else 0


@contextmanager
def publishing(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield the name of the next version, and commit it if the block exits without an error."""
    previous_version = get_current_version(spark, root)
    name = f"{_parse_version_number(previous_version) + 1:010d}-{uuid.uuid4().hex[:12]}"
    yield name
    if get_current_version(spark, root) != previous_version:
        raise RuntimeError(f"Another job changed {root} during this write; run again")
    filesystem.write_text(
        spark, folder(root, LATEST_POINTER_FILE), f"{name} {previous_version or ''}"
    )
    filesystem.create_marker(spark, f"{folder(root, name)}/{COMMIT_MARKER_FILE}")
