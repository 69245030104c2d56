"""Locate and read public tokenizer files. Only the driver reads them; their contents are shipped with the tasks."""

import base64
import os
from pathlib import Path


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Resolve ``name`` against ``directory``, which defaults to $TOKENIZER_DIR. Absolute paths are returned as is."""
    if Path(name).is_absolute():
        return Path(name)
    if not directory and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "give the vocabulary's folder, or name it in the environment variable TOKENIZER_DIR"
        )
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file into a mapping from token bytes to rank."""
    lines = filter(None, map(bytes.split, path.read_bytes().splitlines()))
    return {
        piece: int(rank)
        for encoded, rank in lines
        if (piece := base64.b64decode(encoded))
    }
