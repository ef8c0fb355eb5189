"""Resolve vocabulary file paths for public tokenizers."""

import os

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def vocabulary_path(path: str | os.PathLike | None, default_name: str) -> str:
    """Return ``path`` if given, otherwise ``default_name`` in the directory set by `TOKENIZER_DIR_ENV_VAR`."""
    if path is not None:
        return os.fspath(path)
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"give a vocabulary file, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {default_name}"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
