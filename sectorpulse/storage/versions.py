"""Numbered table versions that allow updates without overwriting files.

Each version is a new folder that becomes visible once its commit marker is written. Writes are therefore
atomic for readers, even on object stores. Numbering versions by batch or load makes retries idempotent:
a retry starts from the state before its version number and supersedes the earlier attempt.
"""

import re
import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from typing import NamedTuple

from sectorpulse.storage.files import Folder, OwnFolder

_COMMIT_MARKER = "_COMMITTED"
# Version folders of legacy tables have a `-from-<n>` suffix.
_VERSION_NAME_PATTERN = re.compile(r"(?P<number>\d+)-\d+(-from-\d+)?")


class Version(NamedTuple):
    """A version number and the folder that holds its data."""

    number: int
    folder: Folder


class VersionStore:
    """Manages the version folders under one root. Supports one writer at a time."""

    def __init__(self, root: Folder):
        self.root = root
        self._own: list[tuple[int, float, OwnFolder]] = []

    def newest_first(self, before: int | None = None) -> Iterator[Version]:
        """Yield each version's last committed attempt, newest first, optionally only for numbers below `before`."""
        for match in filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, reversed(self.root.names()))
        ):
            version = Version(int(match["number"]), self.root / match[0])
            if (before is None or version.number < before) and version.folder.is_marked(
                _COMMIT_MARKER
            ):
                before = version.number
                yield version

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def next_number(self) -> int:
        latest = self.latest()
        return latest.number + 1 if latest else 0

    @contextmanager
    def writing(self, number: int) -> Iterator[OwnFolder]:
        """Yield an empty folder and commit it as a version on success. Only the latest version can be rewritten."""
        if number < self.next_number() - 1:
            raise ValueError(
                f"{self.root.path} is already past version {number}. Was a checkpoint reset?"
            )
        folder = self.root.new_child(f"{number:012d}-{time.time_ns()}")
        yield folder
        folder.mark(_COMMIT_MARKER)
        self._own.append((number, time.monotonic(), folder))

    def all_except(self, retained_versions: Iterable[Version]) -> list[Folder]:
        """Return the version folders not in `retained_versions`, including superseded and uncommitted attempts."""
        retained_paths = {version.folder.path for version in retained_versions}
        folders = (
            self.root / name
            for name in self.root.names()
            if _VERSION_NAME_PATTERN.fullmatch(name)
        )
        return [folder for folder in folders if folder.path not in retained_paths]

    def remove_own(
        self,
        get_required_versions: Callable[[int], Iterable[Version]],
        retention: timedelta,
    ) -> None:
        """Delete this run's versions once obsolete for `retention`, when no query should still be reading them."""
        cutoff_time = time.monotonic() - retention.total_seconds()
        cutoff_version = max(
            (
                number
                for number, written_at, _ in self._own
                if written_at <= cutoff_time
            ),
            default=0,
        )
        required_paths = {
            version.folder.path for version in get_required_versions(cutoff_version)
        }
        for number, written_at, folder in list(self._own):
            if number < cutoff_version and folder.path not in required_paths:
                folder.remove()
                self._own.remove((number, written_at, folder))
