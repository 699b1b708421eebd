"""Fault injection that simulates a cluster outage at a chosen point in a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from touchline.sources.warehouse import Table


@contextmanager
def outage_at(table_name: str) -> Iterator[None]:
    """Inject a failure between writing and publishing a table, and assert that the job raises it."""
    original_publish = Table._publish

    def publish_or_fail(table: Table, *args) -> None:
        if table.name == table_name:
            raise ConnectionError("simulated outage")
        original_publish(table, *args)

    with patch.object(Table, "_publish", publish_or_fail):
        with pytest.raises(Exception, match="simulated outage"):
            yield
