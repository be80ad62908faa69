"""Path resolution for tokenizer vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path


def vocabulary_file(filename: str, directory: str | None = None) -> Path:
    """Return the path to ``filename`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    The file is read on the driver and broadcast, so executors do not need a local copy.
    """
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return Path(directory, filename)
