import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus_dir(samples: Path) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def small_corpus_dir(samples: Path) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session", autouse=True)
def vocabularies() -> None:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the vocabulary files",
            pytrace=False,
        )
