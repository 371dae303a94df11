"""Where tokenizer files are found."""

from __future__ import annotations

import os


def byte_level() -> str:
    """The byte-level vocabulary of 50,257 entries in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
