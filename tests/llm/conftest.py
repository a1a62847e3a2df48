"""Fixtures for the text operator tests."""

import pytest

from quotelab.llm import skew


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Lower the size thresholds so that small tables exercise the salted and tiled joins."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "UNSALTED_BYTES", -1)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 4)
    monkeypatch.setattr(skew, "HOT_KEYS", 20)
    monkeypatch.setattr(skew, "TILE_ROWS", 8)
