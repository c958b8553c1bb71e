from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from spendcast.llm.queries import load_vocabulary
from spendcast.llm.scratch import BROADCAST_SETTING
from spendcast.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def no_broadcasts(configure) -> None:
    """Disable broadcast joins to force the shuffle joins used for large tables."""
    configure(BROADCAST_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
