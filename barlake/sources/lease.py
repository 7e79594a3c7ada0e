"""Single-writer lease on a directory, for any storage with list-after-write consistency.

A writer creates its own marker file before checking for others, so at most one of two concurrent writers proceeds.
A heartbeat renews the marker. A crashed writer's marker expires after `LEASE_SECONDS`.

A writer that stalls for that long may have been replaced by another, so it verifies its lease before each change.
A change that is already in progress is not aborted.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from barlake.sources.folders import Folders

LEASE_SECONDS = 180


class Busy(RuntimeError):
    """Another job holds the lease. This job has made no changes."""


class LeaseLost(RuntimeError):
    """The lease expired while this job was stalled, so the data it read may be stale. Rerun the job."""


class Lease:
    """A lease backed by a marker file. It is permanently lost after `LEASE_SECONDS` (storage clock) without renewal."""

    def __init__(self, folders: Folders, marker_path: str) -> None:
        self._folders, self._marker = folders, marker_path
        self._lock = threading.Lock()
        self._is_lost = False
        folders.touch(marker_path)

    def renewed_at(self) -> float:
        """Return the marker's modification time in epoch seconds."""
        (mtime,) = self._folders.modification_times(self._marker)
        return mtime

    def renew(self) -> bool:
        """Renew the lease and return whether it has been held continuously."""
        with self._lock:
            if not self._is_lost:
                previous_mtime = self.renewed_at()
                self._folders.touch(self._marker)
                self._is_lost = self.renewed_at() - previous_mtime >= LEASE_SECONDS
            return not self._is_lost

    def confirm(self) -> None:
        """Renew the lease, raising `LeaseLost` if it has expired."""
        if not self.renew():
            raise LeaseLost(
                f"{self._marker} was not renewed for {LEASE_SECONDS} seconds; run the job again"
            )


@contextmanager
def sole_writer(folders: Folders, root: str) -> Iterator[Lease]:
    """Hold an exclusive write lease on `root` until exit. Raise `Busy` if another writer holds it."""
    with folders.temporary(f"{root}/_writers", "writer") as writer_dir:
        lease = Lease(folders, f"{writer_dir}/alive")
        stop_event = threading.Event()
        now = lease.renewed_at()
        if (
            sum(
                now - mtime < LEASE_SECONDS
                for mtime in folders.modification_times(f"{root}/_writers/*/alive")
            )
            > 1
        ):
            raise Busy(
                f"another job is writing to {root}, or died less than {LEASE_SECONDS} seconds ago"
            )

        def send_heartbeats() -> None:
            while not stop_event.wait(LEASE_SECONDS / 6):
                lease.renew()

        heartbeat_thread = threading.Thread(target=send_heartbeats, daemon=True)
        heartbeat_thread.start()
        try:
            yield lease
        finally:
            stop_event.set()
            heartbeat_thread.join()
