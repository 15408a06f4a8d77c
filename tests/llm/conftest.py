from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame

from martwright.llm import fingerprints
from martwright.operators.sizing import local_table


@pytest.fixture(scope="session")
def documents(spark) -> Callable[[Sequence], DataFrame]:
    """Return a factory that builds a multi-partition DataFrame from (id, text) pairs or auto-numbered texts."""

    def make_documents(texts: Sequence) -> DataFrame:
        rows = [
            text if isinstance(text, tuple) else (doc_id, text)
            for doc_id, text in enumerate(texts)
        ]
        return local_table(spark, rows, "doc_id bigint, text string").repartition(3)

    return make_documents


@pytest.fixture
def hot_fingerprints(monkeypatch) -> None:
    """Raise the sampling fraction so that a fingerprint shared by a dozen documents counts as a hot key."""
    monkeypatch.setattr(fingerprints, "SAMPLE_SHARE", 0.7)
