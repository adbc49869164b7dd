"""Where the tests find the shared tables."""

from __future__ import annotations

import os


def data_dir(scale: str = "sf0.01") -> str:
    """The folder of one scale below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
