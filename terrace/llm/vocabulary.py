"""Read pretrained tokenizer files and split text using their pre-tokenization rules."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

from terrace.sources.storage import Folder

# GPT-2 style pre-tokenization pattern. BPE merges are applied to each pre-token separately.
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
SPLIT_PATTERN = CONTRACTIONS + r"| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

CHUNK_CHARS = 50_000

# The split pattern never matches or looks ahead across a transition from non-whitespace to whitespace, or from
# a letter or digit to punctuation. Chunking at these boundaries yields the same tokens as encoding the full text.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[.,;:!?、。，]")


def safe_chunks(text: str, chunk_chars: int = CHUNK_CHARS) -> Iterator[str]:
    """Split text into chunks at the first safe boundary after every ``chunk_chars`` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """Read a local file or a URI accessible to Spark. The content is serialized with the tasks that use it."""
    if "://" in path:
        folder, _, name = path.rpartition("/")
        return Folder(spark, folder).read_text(name)
    with open(path, encoding="utf-8") as file:
        return file.read()
