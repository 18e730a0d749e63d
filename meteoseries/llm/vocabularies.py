"""Locate and read tokenizer files."""

import os
from pathlib import Path

# Vocabularies are broadcast, so executors don't need access to the file.
MAX_VOCABULARY_BYTES = 64 << 20


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of `filename` in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def read_vocabulary(path: str) -> bytes:
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return Path(path).read_bytes()
