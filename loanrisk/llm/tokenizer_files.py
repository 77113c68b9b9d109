"""Locate and load tokenizer files in the JSON format of the ``tokenizers`` library."""

import os
from pathlib import Path

from tokenizers import Tokenizer


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """Read the tokenizer JSON. The content is sent to executors, so they do not need the file."""
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding; default to one thread so other tasks get CPU."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
