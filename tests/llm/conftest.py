import pyarrow.parquet as pq
import pytest

from tallymill.operators import broadcast, skew


@pytest.fixture(scope="session")
def sample_texts(data_dir) -> list[str]:
    return pq.read_table(data_dir / "sf0.001" / "documents.parquet")["text"].to_pylist()


@pytest.fixture
def as_at_scale(shuffled_joins, monkeypatch) -> None:
    """Simulate large inputs by disabling broadcasts and treating keys with a few dozen rows as hot keys."""
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(skew, "MIN_ROWS_PER_PIECE", 4)
