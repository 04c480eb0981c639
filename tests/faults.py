"""Fault injection at commit boundaries, where rows are most likely to be lost or duplicated."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from stallbook.sources.tables import Table
from stallbook.sources.versions import VersionStore


@contextmanager
def stop_at_write(table: Table, committed: bool) -> Iterator[None]:
    """Inject and expect a failure on writing ``table``: just after the commit if ``committed``, else just before."""
    original_publish = VersionStore.publish

    def failing_publish(store: VersionStore, *args) -> None:
        is_target = store.location.endswith(f"/{table.name}")
        if committed or not is_target:
            original_publish(store, *args)
        if is_target:
            raise RuntimeError("stopped by the test")

    with patch.object(VersionStore, "publish", failing_publish), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
