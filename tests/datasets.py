"""Where the tests find their tables."""

import os


def data_dir(scale: str) -> str:
    """Folder of one test data scale (``sf0.001``, ``sf0.01``, ``odd`` ...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
