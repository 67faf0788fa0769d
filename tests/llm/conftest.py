"""Fixtures that let small inputs exercise the code paths for large, skewed corpora."""

import pytest

from reelrank.llm import salting


@pytest.fixture
def salted(monkeypatch):
    """Lower the salting threshold so that a key with two rows counts as hot."""
    monkeypatch.setattr(salting, "MIN_PART_ROWS", 1)
