"""Locate and read tokenizer vocabulary files."""

import os
from pathlib import Path

from tillroll.errors import InputError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Vocabularies are broadcast, so cap their size. The largest public ones are about 30 MB.
MAX_FILE_BYTES = 128 << 20


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file on the driver. Relative paths are resolved against ``TOKENIZER_DIR``, if set."""
    file_path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
    if not file_path.is_file():
        raise InputError(
            f"There is no vocabulary at {file_path}. Give its full path or set {TOKENIZER_DIR_ENV_VAR}."
        )
    if file_path.stat().st_size > MAX_FILE_BYTES:
        raise InputError(f"{file_path} is too large to be a vocabulary.")
    return file_path.read_bytes()
