"""Path resolution for public tokenizer files."""

import os


def tokenizer_file(name: str) -> str:
    """Return the path of `name` in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"pass the path of {name}, or set TOKENIZER_DIR to the folder that holds it"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
