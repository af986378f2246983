"""Locate and load tokenizer files. They are read on the driver and shipped to executors with the tasks."""

import json
import os
from pathlib import Path

import numpy as np

from tallymill.llm.batches import chunk_start_mask

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Synthetic text covering every context of a chunk boundary: letters, digits, marks, capitals and whitespace runs.
_CHUNKING_PROBE_TEXT = (
    " It's a  TEST,\n\n12 3.\tcafé \u0301x\r\n'll of the e.g. Mr. A;b:c?!d... \n "
)


def resolve_tokenizer_path(file: str) -> Path:
    """Resolve a bare file name against ``TOKENIZER_DIR``. A path that includes a directory is used as is."""
    if os.path.dirname(file):
        return Path(file)
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Give the path of {file}, or set {TOKENIZER_DIR_ENV_VAR} to its folder."
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], file)


def read_tokenizer(file: str) -> str:
    """Return the JSON definition from a ``tokenizers`` file, with truncation and padding disabled.

    The operators tokenize each distinct word once, so a context-dependent or non-deterministic tokenizer
    raises ``ValueError``.
    """
    config = json.loads(resolve_tokenizer_path(file).read_text("utf-8")) | {
        "truncation": None,
        "padding": None,
    }
    definition = json.dumps(config)
    tokenizer = load_tokenizer(definition)

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    has_context_dependent_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or len(_chunks(f"a{token['content']}")) > 1
        for token in config["added_tokens"]
    )
    chunked_ids = [
        token_id
        for chunk in _chunks(_CHUNKING_PROBE_TEXT)
        for token_id in encode(chunk)
    ]
    if (
        has_context_dependent_tokens
        or config["model"].get("dropout")
        or chunked_ids != encode(_CHUNKING_PROBE_TEXT)
    ):
        raise ValueError(
            f"{file} does not tokenize each word on its own and always alike."
        )
    return definition


def load_tokenizer(definition: str):
    """Build a ``tokenizers.Tokenizer`` with parallelism disabled by default, since a Spark task should use one core."""
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_str(definition)


def _chunks(text: str) -> list[str]:
    content = np.frombuffer(text.encode(), np.uint8)
    return [
        chunk.tobytes().decode()
        for chunk in np.split(content, np.flatnonzero(chunk_start_mask(content)))
    ]
