"""Small corpora for testing the corpus operators. All texts are synthetic."""

from __future__ import annotations

import random

import pytest

from stencilmart.llm import batches
from tests.support import get_sample_folder

DOCS_SCHEMA = "doc_id bigint, text string"


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text that shares no long passage with text from any other seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(num_words))


@pytest.fixture(scope="session")
def sample():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def sample_texts(spark, sample):
    documents = spark.read.parquet(f"{sample}/documents.parquet")
    return dict(documents.select("doc_id", "text").collect())


@pytest.fixture
def small_batches(monkeypatch):
    """Reduce the batch size to a few texts so that small corpora cross many batch boundaries."""
    monkeypatch.setattr(batches, "BATCH_BYTES", 2000)
