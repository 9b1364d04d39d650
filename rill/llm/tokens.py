"""Token ids of long texts, with each distinct word encoded once."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: Characters that Python's ``split`` takes for white space but tokenizers do not.
_ODD_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")
#: The last character of the Latin blocks, in which lower case and composition are simple.
_LATIN_END = "ɏ"
#: Stands for the end of a word; words that hold it are left to the tokenizer itself.
_END = "\x01"
_CACHED_WORDS = 1_000_000


class WordEncoder:
    """Encodes text exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    For tokenizers that drop white space and mark the end of words (``</w>``). Ids come as
    little-endian unsigned 32-bit integers. Latin words are merged by a faster library from
    the same vocabulary; everything else goes to the tokenizer.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self._special = [t["content"] for t in spec.get("added_tokens", [])]
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._parts = regex.compile(pattern)
        self._merges = tiktoken.Encoding(
            os.path.basename(path), pat_str=r"[\s\S]+", mergeable_ranks=_byte_ranks(spec["model"]["vocab"], self._special), special_tokens={}
        )
        self._words: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if any(c in text for c in _ODD_SPACE) or any(s in text for s in self._special):
            return self._plain(text)
        words = text.split()
        if len(self._words) > _CACHED_WORDS:
            self._words.clear()
        known = self._words
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            long = {}
            for word in set(words):
                if word not in known:
                    (known if len(word) <= 64 else long)[word] = self._encode_word(word)
            return b"".join([known[w] if w in known else long[w] for w in words])

    def _plain(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_word(self, word: str) -> bytes:
        if max(word) > _LATIN_END or _END in word or len(word) > 1000:
            return self._plain(word)
        word = word.lower()
        merge = self._merges.encode_ordinary
        parts = (word,) if word.isalpha() else self._parts.findall(word)
        return np.array([i for part in parts for i in merge(part + _END)], "<u4").tobytes()


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes are written as themselves and the others as the characters from 256 on, in
    order.
    """
    printable = {*range(33, 127), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _byte_ranks(vocab: dict[str, int], special: list[str]) -> dict[bytes, int]:
    """The vocabulary as bytes; an entry for the end of a word ends in the byte of ``_END``."""
    byte_of = byte_characters()
    out = {}
    for token, rank in vocab.items():
        if token not in special:
            ends = token.endswith("</w>") and len(token) > 4
            out[bytes(byte_of[c] for c in (token[:-4] if ends else token)) + _END.encode() * ends] = rank
    return out


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once per worker."""
    return WordEncoder(path)
