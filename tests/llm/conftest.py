import pytest
from hypothesis import settings

from pixelfold.llm import keysets
from pixelfold.operators import joins

settings.register_profile(
    "repeatable", deadline=None, derandomize=True, max_examples=60
)
settings.load_profile("repeatable")


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Force the large-input plan at every size check and treat every repeated key as a hot key."""
    monkeypatch.setattr(keysets, "BROADCAST_KEYS", -1)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 3)
    monkeypatch.setattr(joins, "SALT_ROWS", 1)
