"""Token ids of whole texts, from a word-level BPE tokenizer file.

Running the tokenizer over every text repeats its normaliser, splitter and
merges for words seen thousands of times.  Here a text of plain Latin
characters is split into the tokenizer's own word pieces with one regular
expression, and the tokenizer's model runs once for each distinct piece of a
task.  Every other text (other scripts, control characters, special-token
strings) goes through the whole tokenizer, as does any text when the file's
rules are not the ones this shortcut stands for.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

# The rules for which the shortcut holds, as tokenizer files state them.
LOWER_CASING = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]
WORD_PATTERN = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"

# Printable ASCII, line ends and tab, and Latin-1 from the inverted exclamation mark on.
PLAIN = bytes([0x09, 0x0A, 0x0D, *range(0x20, 0x7F), *range(0xA1, 0x100)])
LETTERS = "a-zªµºß-öø-ÿ"
NUMBERS = "0-9²³¹¼½¾"
PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^\\s{LETTERS}{NUMBERS}]+")
CACHED_PIECES = 400_000


def _byte_letters() -> dict[int, str]:
    """The visible character that byte-level BPE files write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _Pieces(dict):
    """Little-endian 32-bit ids of each word piece, computed when first asked for."""

    def __init__(self, model):
        super().__init__()
        self.tokenize = model.tokenize
        self.letters = str.maketrans({chr(k): v for k, v in _byte_letters().items()})

    def __missing__(self, piece: str) -> bytes:
        written = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
        ids = np.array([token.id for token in self.tokenize(written)], dtype="<u4").tobytes()
        self[piece] = ids
        return ids


class Encoder:
    """``encode(text)`` gives a text's ids, without special tokens, as little-endian 32-bit bytes."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        split = (rules.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        self.by_piece = ((rules.get("normalizer") or {}).get("normalizers") == LOWER_CASING
                         and (split[0].get("pattern") or {}).get("Regex") == WORD_PATTERN
                         and [x.get("type") for x in split] == ["Split", "ByteLevel"])
        self.special = [x["content"] for x in rules.get("added_tokens", [])]
        self.pieces = _Pieces(self.tokenizer.model)

    def _is_plain(self, text: str) -> bool:
        try:
            odd = text.encode("latin-1").translate(None, PLAIN)
        except UnicodeEncodeError:
            return False
        return not odd and not any(token in text for token in self.special)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.by_piece and self._is_plain(text):
            if len(self.pieces) > CACHED_PIECES:
                self.pieces.clear()
            return b"".join(map(self.pieces.__getitem__, PIECES.findall(text.lower())))
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder for each Python worker, so its pieces are kept from task to task."""
    return Encoder(path)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names; every executor needs the folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
