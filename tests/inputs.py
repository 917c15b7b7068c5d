"""Where the tests find their input tables."""

import os
from pathlib import Path


def data_dir(name: str) -> str:
    """A folder of input tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
