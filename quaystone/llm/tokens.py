"""Token ids of whole texts from a byte-level tokenizer file of the tokenizers
library.

Such a tokenizer cuts text into words by a fixed pattern and merges bytes
within each word only.  It never joins text across a single space between two
other characters, so each worker splits texts at those spaces and keeps the ids
of recent chunks; the library's model is asked only for words not seen lately.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import regex
from tokenizers import Tokenizer

# Chunks whose ids a worker keeps, about 200 bytes each; all go when it is full.
MAX_CACHED = 1_200_000
MAX_RECENT = 20_000

# How byte-level tokenizers split text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE_RUN = re.compile(r" \s|\s ")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def chunks(text: str) -> list[str]:
    """``text`` cut at single spaces between other characters.  Every chunk but
    the first stands for itself with the space before it."""
    return _LONE_SPACE.split(text) if _SPACE_RUN.search(text) else text.split(" ")


def byte_letters() -> dict[int, int]:
    """How byte-level vocabularies write bytes: visible Latin-1 characters stand
    for themselves, the others follow in order from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in visible]
    return {b: 0x100 + i for i, b in enumerate(others)}


class ChunkCache(dict):
    """Encodes texts to ids, given as bytes of little-endian unsigned 32-bit
    numbers, with ``encode_word`` called only for words not seen lately.

    As a dictionary it maps a chunk to the ids of a space followed by the chunk.
    """

    def __init__(self, encode_word: Callable[[str], bytes], pattern: str = WORD_PATTERN):
        super().__init__()
        self.encode_word = encode_word
        # For words that do not follow a space, above all punctuation marks.
        self.encode_recent = lru_cache(maxsize=MAX_RECENT)(encode_word)
        self.words_of = regex.compile(pattern).findall

    def __missing__(self, chunk: str) -> bytes:
        ids = self.encode_word(" " + chunk) if chunk.isalpha() else self._text(" " + chunk)
        self[chunk] = ids
        return ids

    def _text(self, text: str) -> bytes:
        return b"".join([self[w[1:]] if w[0] == " " and w[1:].isalpha() else self.encode_recent(w)
                         for w in self.words_of(text)])

    def encode(self, text: str | None) -> bytes:
        """The ids of one text; NULL counts as empty."""
        if len(self) > MAX_CACHED:
            self.clear()
        head, *rest = chunks(text or "")
        return self._text(head) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def tokenizer_cache(path: str) -> ChunkCache:
    """One encoder per worker process and tokenizer file.  Strings of special
    tokens in a text are ordinary text."""
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        splitter = json.load(file)["pre_tokenizer"]
    if tokenizer.normalizer or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"]:
        raise ValueError(f"{path} is no byte-level tokenizer without a normalizer")
    merge, letters, space = tokenizer.model.tokenize, byte_letters(), chr(byte_letters()[32])

    def encode_word(word: str) -> bytes:
        if word[0] == " " and word.isascii() and word[1:].isalpha():
            written = space + word[1:]
        else:
            written = word.encode().decode("latin-1").translate(letters)
        return array("I", [t.id for t in merge(written)]).tobytes()

    return ChunkCache(encode_word)


def default_path(name: str) -> str:
    """A tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
