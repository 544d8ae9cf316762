"""File-based leases that enforce a single writer per directory across processes.

Each writer periodically renews a heartbeat marker next to the directory. A new writer polls the
other markers: a renewal indicates an active writer, and a marker unchanged for ``EXPIRY_SECONDS``
is stale. Only file system timestamps are compared, and writers never delete each other's markers.
"""

import atexit
import threading
import time
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from basketlake.sources import filesystem

RENEWAL_SECONDS = 2.0
EXPIRY_SECONDS = 60.0

_POLL_SECONDS = 0.1

_held_leases: ContextVar[frozenset[str]] = ContextVar(
    "held_leases", default=frozenset()
)


class ConcurrentWriterError(RuntimeError):
    """Raised when another job or stream is writing to the same directory."""


class Lease:
    """Exclusive write lease on ``location`` until ``close``; raises if another writer is active."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = filesystem.qualify_path(spark, location)
        parent, _, name = self._location.rpartition("/")
        self._markers = f"{parent}/_{name}.writers"
        self._marker = filesystem.HeartbeatMarker(spark, self._markers)
        self._closed = threading.Event()
        self._renewing = threading.Thread(target=self._renew, daemon=True)
        self._renewing.start()
        atexit.register(self.close)
        if self._has_live_rival():
            self.close()
            raise ConcurrentWriterError(f"{location} already has a writer")

    def _renew(self) -> None:
        while not self._closed.wait(RENEWAL_SECONDS):
            self._marker.renew()

    def _has_live_rival(self) -> bool:
        initial_mtimes: dict[str, float] = {}
        while True:
            mtimes = filesystem.get_modification_times(self._spark, self._markers)
            now = mtimes.pop(self._marker.name)
            unexpired = {
                name: mtime
                for name, mtime in mtimes.items()
                if now - mtime < EXPIRY_SECONDS
            }
            if not unexpired:
                return False
            if any(
                mtime > initial_mtimes.setdefault(name, mtime)
                for name, mtime in unexpired.items()
            ):
                return True
            time.sleep(_POLL_SECONDS)

    @contextmanager
    def acting(self) -> Iterator[None]:
        """Mark the lease as held in the current context, so a block on any thread can write."""
        token = _held_leases.set(_held_leases.get() | {self._location})
        try:
            yield
        finally:
            _held_leases.reset(token)

    def close(self) -> None:
        """Release the lease."""
        self._closed.set()
        self._renewing.join()
        self._marker.remove()
        atexit.unregister(self.close)


@contextmanager
def sole_writer(spark: SparkSession, location: str) -> Iterator[None]:
    """Acquire the lease on ``location`` for a block, unless this context already holds it."""
    if filesystem.qualify_path(spark, location) in _held_leases.get():
        yield
        return
    with closing(Lease(spark, location)) as lease, lease.acting():
        yield
