"""File-based leases that enforce a single writer across machines."""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from touchline.errors import AlreadyRunningError
from touchline.sources.files import Location

LEASE_SECONDS = 300.0


@contextmanager
def lease(folder: Location, seconds: float = LEASE_SECONDS) -> Iterator[None]:
    """Acquire and hold the lease on ``folder``, or raise ``AlreadyRunningError``.

    Each writer creates its own lease file before checking for others, so two concurrent writers
    may both fail but can never both succeed. A heartbeat renews the lease while it is held; a
    lease left by a killed process expires after ``seconds``.
    """
    writer_id = uuid.uuid4().hex
    lease_file = folder / writer_id
    lease_file.write_text()
    released = threading.Event()

    def renew() -> None:
        while not released.wait(seconds / 3):
            lease_file.write_text()

    heartbeat_thread = threading.Thread(target=renew, daemon=True)
    heartbeat_thread.start()
    try:
        for other_id in folder.names():
            if (
                other_id != writer_id
                and ((folder / other_id).modified_at() or 0) > time.time() - seconds
            ):
                raise AlreadyRunningError(f"{folder.path} is held by writer {other_id}")
        yield
    finally:
        released.set()
        heartbeat_thread.join()
        lease_file.remove()
