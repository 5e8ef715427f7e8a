"""Vocabulary files of public tokenizers."""

from __future__ import annotations

import os
from pathlib import Path


def tokenizer_file(path: str | None, name: str) -> bytes:
    """Content of a vocabulary file: ``path``, or ``name`` in the folder TOKENIZER_DIR.

    Read once where the job starts and sent to the executors with the code; such
    files have a few MB at most.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_bytes()
