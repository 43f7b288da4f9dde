import os
from pathlib import Path

import pytest

from dockpulse.llm import corpus, document_model


@pytest.fixture(scope="session")
def tokenizer_dir():
    """Return the directory containing the tokenizer vocabulary files."""
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def sample_model(spark, sample_dir):
    """Train a document model on the labeled sample data."""
    return document_model.fit(
        corpus.documents(spark, sample_dir), corpus.labels(spark, sample_dir)
    )
