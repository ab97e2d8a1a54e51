"""Shared fixtures for the training-data operator tests."""

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from catchment.llm.jobs import TOKENIZER_FILE


@pytest.fixture
def dice():
    return random.Random(5)


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))
