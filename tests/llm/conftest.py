import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_json():
    """Content of a tokenizer file by name, from the folder that TOKENIZER_DIR names."""
    return lambda name: Path(os.environ["TOKENIZER_DIR"], name).read_text()
