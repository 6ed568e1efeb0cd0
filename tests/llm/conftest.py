import pytest
from hypothesis import settings

from monthfold.llm import repeats, suffix_dedup

settings.register_profile("beside Spark", deadline=None, database=None)
settings.load_profile("beside Spark")


@pytest.fixture
def small_buckets(monkeypatch):
    """Lower the size limits so a few hundred kilobytes span many chunks, runs and buckets, like a large corpus."""
    monkeypatch.setattr(repeats, "BUCKET_TEXT_BYTES", 100_000)
    monkeypatch.setattr(repeats, "CHUNK_OCCURRENCES", 300)
    monkeypatch.setattr(suffix_dedup, "RUN_SUFFIXES", 200)
