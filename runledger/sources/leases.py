"""Lease-based locking, so that only one run at a time modifies a table or state folder.

The jobs read the stored data and then append what is missing, which is only correct without
concurrent writers. A run therefore acquires a lease first: it creates a uniquely named claim file
and holds the lease if it then finds no other unexpired claim. When two runs overlap, at least one
sees the other, withdraws its claim and retries with backoff. This needs neither a lock server nor
an atomic rename, so it also works on object stores.

The holder renews its claim while running and deletes it on exit. The claim of a killed run expires
after ``LEASE_SECONDS``, measured by the storage system's clock.
"""

import random
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from runledger.sources.storage import Table, hadoop_path

# Lease acquisition timeout in seconds. Set to 0 to fail immediately on contention.
WAIT_SETTING = "spark.runledger.lease.waitSeconds"
DEFAULT_WAIT_SECONDS = 3_600

LEASE_SECONDS = 300
_RENEWALS_PER_LEASE = 5
_MAX_BACKOFF_SECONDS = 5


class LeaseTimeoutError(TimeoutError):
    """Timed out waiting for a lease held by another run."""


class LeaseLostError(RuntimeError):
    """The lease expired before it could be renewed, so another run may have acquired it."""


class _LeaseClaim:
    """A run's claim on one location, stored as a file in a claims folder next to that location."""

    def __init__(self, spark: SparkSession, folder: str):
        name = f"{spark.sparkContext.applicationId}-{uuid.uuid4().hex}"
        self.folder = folder
        self._file_system, self._file = hadoop_path(spark, f"{folder}/{name}")
        self._written_at = 0.0

    def write(self) -> None:
        started_at = time.time()
        self._file_system.create(self._file, True).close()
        self._written_at = started_at

    def withdraw(self) -> None:
        self._file_system.delete(self._file, False)

    def has_expired(self) -> bool:
        return time.time() - self._written_at >= LEASE_SECONDS

    def is_contested(self) -> bool:
        statuses = self._file_system.listStatus(self._file.getParent())
        mtimes = {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in statuses
        }
        now = mtimes.pop(self._file.getName())
        return any(now - mtime < LEASE_SECONDS for mtime in mtimes.values())


_held_leases: ContextVar[tuple[_LeaseClaim, ...]] = ContextVar(
    "held_leases", default=()
)


@contextmanager
def exclusive(spark: SparkSession, *locations: str) -> Iterator[None]:
    """Hold leases on the given folders or ``Table``s for the duration of the ``with`` block.

    Acquisition is all-or-nothing to prevent deadlocks, and raises ``LeaseTimeoutError`` on timeout.
    Leases are reentrant: one already held by an enclosing block is not acquired again.
    """
    folders = {_claims_folder(spark, location) for location in locations}
    claims = [
        _LeaseClaim(spark, folder)
        for folder in folders - {claim.folder for claim in _held_leases.get()}
    ]
    stop_event = threading.Event()

    def renew_leases() -> None:
        while not stop_event.wait(LEASE_SECONDS / _RENEWALS_PER_LEASE):
            for claim in claims:
                if not claim.has_expired():
                    with suppress(Py4JError):
                        claim.write()

    renewal_thread = threading.Thread(
        target=renew_leases, name="lease-renewal", daemon=True
    )
    token = _held_leases.set((*_held_leases.get(), *claims))
    try:
        _acquire_leases(
            claims, float(spark.conf.get(WAIT_SETTING, str(DEFAULT_WAIT_SECONDS)))
        )
        renewal_thread.start()
        yield
    finally:
        _held_leases.reset(token)
        stop_event.set()
        if renewal_thread.is_alive():
            renewal_thread.join()
        for claim in claims:
            claim.withdraw()


def ensure_leases_held() -> None:
    """Raise ``LeaseLostError`` if an enclosing block's lease has expired. Call before writing."""
    for claim in _held_leases.get():
        if claim.has_expired():
            raise LeaseLostError(f"The lease in {claim.folder} has expired.")


def _acquire_leases(claims: list[_LeaseClaim], wait_seconds: float) -> None:
    deadline = time.monotonic() + wait_seconds
    backoff = 0.25
    while True:
        for claim in claims:
            claim.write()
        contested = [claim.folder for claim in claims if claim.is_contested()]
        if not contested:
            return
        for claim in claims:
            claim.withdraw()
        if time.monotonic() >= deadline:
            raise LeaseTimeoutError(
                f"Another run has a claim in {', '.join(contested)}."
            )
        backoff = min(2 * backoff, _MAX_BACKOFF_SECONDS)
        time.sleep(random.SystemRandom().uniform(0, backoff))


def _claims_folder(spark: SparkSession, location: str) -> str:
    """Return the hidden claims folder next to a path.

    A table may not exist yet, so its claims are stored under its database location.
    """
    if isinstance(location, Table):
        database, _, name = location.replace("`", "").lower().rpartition(".")
        parent = spark.catalog.getDatabase(
            database or spark.catalog.currentDatabase()
        ).locationUri
        location = f"{parent}/{name}"
    file_system, path = hadoop_path(spark, location)
    parent, _, name = file_system.makeQualified(path).toString().rpartition("/")
    return f"{parent}/_leases/{name}"
