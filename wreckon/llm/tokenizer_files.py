"""Default location of tokenizer files, used when the caller provides no path."""

import os
from pathlib import Path


def default_tokenizer_path(name: str) -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of a tokenizer, or set TOKENIZER_DIR to where {name} is."
        )
    return Path(os.environ["TOKENIZER_DIR"], name)
