import os

import pytest

from emberline.llm.pieces import Vocabulary
from emberline.llm.queries import PIECE_MODEL, tokenizer_path


@pytest.fixture(scope="session")
def small_dir(sample_dir):
    return os.path.join(os.path.dirname(sample_dir), "sf0.001")


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(tokenizer_path(PIECE_MODEL))
