"""Tokenizer files on the way from the driver to the tasks.

The driver reads the file, whose size does not depend on the data, and
broadcasts it; executors need no copy of their own.
"""

from __future__ import annotations

import os
from typing import Any, Callable

from pyspark.sql import SparkSession

# Byte-level vocabularies write a byte as the character of that number where this prints, and else from 256 on.
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
ALPHABET = {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*PRINTED}))}
BLANK = chr(ALPHABET[ord(" ")])
# Below this character it is beyond doubt which ones are letters, and none is composed of others.
LATIN_END = "\u0250"

_loaded: dict[tuple[str, int], Any] = {}


def byte_symbols(text: str) -> str:
    """A text in the alphabet of byte-level vocabularies, one character per byte."""
    if text.isascii() and text.isprintable():  # of these bytes, all but the blank stand for themselves
        return text.replace(" ", BLANK)
    return text.encode().decode("latin-1").translate(ALPHABET)


def is_latin_word(text: str) -> bool:
    """Whether a text consists of Latin letters only."""
    return text.isalpha() and (text.isascii() or max(text) < LATIN_END)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default that in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shipped(spark: SparkSession, path: str, load: Callable[[str], Any]) -> Callable[[], Any]:
    """A function for use in tasks that returns `load(text of the file)`,
    built once per worker process."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    sent = spark.sparkContext.broadcast(text)
    key = (load.__qualname__, hash(text))

    def get() -> Any:
        if key not in _loaded:
            _loaded[key] = load(sent.value)
        return _loaded[key]
    return get
