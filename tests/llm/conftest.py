"""Fixtures for the corpus operator tests."""

import pytest

from marketframe.operators import joins


@pytest.fixture
def no_broadcasts(monkeypatch, many_partitions):
    """Simulate a large corpus by treating every lookup table as too large to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
