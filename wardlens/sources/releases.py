"""Atomic publication of job output.

Each run writes to a new folder under its target, then commits by adding a numbered log entry to
``<target>/_releases``. Readers use the latest entry, so a rerun switches the visible output
atomically, partial output is never visible, and nothing is overwritten or deleted.
Each target supports one writer at a time.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import islice
from typing import Any

from pyspark.sql import SparkSession

from wardlens.sources.folders import (
    Location,
    join_path,
    create_text,
    exists,
    list_names,
    read_text,
)

_FOLDER_NAME = re.compile(r"v(?P<number>\d+)-[0-9a-f]{8}")


@dataclass(frozen=True)
class Release:
    """The output of one run. ``notes`` holds a small amount of JSON metadata committed with it.

    A release that depends on earlier ones lists them in ``notes``, or sets ``appends`` there if it needs them all.
    """

    target: str
    number: int
    name: str
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def folder(self) -> str:
        return join_path(self.target, self.name)


@contextmanager
def publish(spark: SparkSession, target: Location, **notes: Any) -> Iterator[Release]:
    """Yield a new release to write to, and commit it as current if the block exits without an error."""
    version = _count_releases(spark, target) + 1
    release = Release(
        str(target), version, f"v{version:06d}-{uuid.uuid4().hex[:8]}", notes
    )
    yield release
    create_text(
        spark,
        _log_entry_path(target, version),
        json.dumps({"name": release.name, "notes": release.notes}),
    )


def publish_once(
    spark: SparkSession,
    target: Location,
    write: Callable[[Release], None],
    **notes: Any,
) -> Release:
    """Publish idempotently: call ``write`` on a new release unless the current one already matches ``notes``."""
    release = get_current_release(spark, target)
    if release is None or any(
        release.notes.get(key) != value for key, value in notes.items()
    ):
        with publish(spark, target, **notes) as release:
            write(release)
    return release


def iter_releases(spark: SparkSession, target: Location) -> Iterator[Release]:
    """Yield the published releases, newest first."""
    for version in range(_count_releases(spark, target), 0, -1):
        yield Release(
            str(target),
            version,
            **json.loads(read_text(spark, _log_entry_path(target, version))),
        )


def get_current_release(spark: SparkSession, target: Location) -> Release | None:
    """Return the latest published release, or ``None`` if nothing has been published."""
    return next(iter_releases(spark, target), None)


def require_current_release(spark: SparkSession, target: Location) -> Release:
    """Return the latest published release, or raise ``FileNotFoundError`` if there is none."""
    release = get_current_release(spark, target)
    if release is None:
        raise FileNotFoundError(f"nothing has been published at {target}")
    return release


def resolve_current_folder(spark: SparkSession, location: Location) -> str:
    """Return the current release's folder, or ``location`` itself if it has no releases."""
    release = get_current_release(spark, location)
    return release.folder if release else str(location)


def list_superseded_folders(
    spark: SparkSession, target: Location, *, keep: int = 2
) -> list[str]:
    """List older folders that the latest ``keep`` releases do not depend on, including those of aborted runs.

    A retention job can delete these folders. A stream needs two releases in order to resume.
    """
    retained_releases = list(islice(iter_releases(spark, target), keep))
    if not retained_releases or retained_releases[0].notes.get("appends"):
        return []
    notes_json = json.dumps([release.notes for release in retained_releases])
    folder_matches = filter(
        None, map(_FOLDER_NAME.fullmatch, list_names(spark, target))
    )
    older_names = (
        match.string
        for match in folder_matches
        if int(match["number"]) < retained_releases[-1].number
    )
    return [join_path(target, name) for name in older_names if name not in notes_json]


def _log_entry_path(target: Location, version: int) -> str:
    return join_path(target, "_releases", f"{version:06d}.json")


def _count_releases(spark: SparkSession, target: Location) -> int:
    """Count releases by exponential search to avoid listing a stream's long log. Relies on gapless numbering."""

    def is_unused(version: int) -> bool:
        return not exists(spark, _log_entry_path(target, version))

    upper_bound = 1
    while not is_unused(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, lo=upper_bound // 2, key=is_unused)
